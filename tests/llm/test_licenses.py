"""Tests for license detection and inheritance. All files and copyright holders are fictional."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hustings.llm import license_matching
from hustings.llm.documents import read_table
from hustings.llm.license_matching import TemplateIndex
from hustings.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    UNKNOWN_LICENSE,
    iter_license_templates,
)
from hustings.llm.licenses import default_templates, scan_licenses
from hustings.operators.frames import create_local_df
from tests.llm.corpus import (
    assert_passed_through,
    sort_rows,
    prose,
    count_column_shuffles,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, get_sample_dir

LICENSE_TEXTS = {
    name: text for name, text, _ in reversed(list(iter_license_templates()))
}
FILE_SCHEMA = "path string, text string"


def _format_as_comment(text: str) -> str:
    return "".join(f"# {line}\n" for line in re.findall(r"\S.{0,60}(?=\s|$)", text))


def test_detects_declared_and_inherited_licenses(spark, no_broadcast):
    mit_text = f"Copyright (c) 2020 Jo Doe\n\n{LICENSE_TEXTS['MIT']}\n\n{prose('disclaimer', 200)}"
    bsd_header = _format_as_comment(
        f"Copyright 2001 Jo Doe. All rights reserved. {LICENSE_TEXTS['BSD-3-Clause']}"
    )
    files = [
        ("r/LICENSE.md", mit_text, "MIT", "license_file"),
        *[("r/a/b/c.py", "print()", "MIT", "inherited")] * 2,
        ("./r//d.py", None, "MIT", "inherited"),
        ("r/license.py", "I lost my driving license in the park.", "MIT", "inherited"),
        ("r/a/bsd.py", f"{bsd_header}import os", "BSD-3-Clause", "header"),
        (
            "r/a/two.c",
            f"/* {LICENSE_TEXTS['BSD-2-Clause']} */",
            "BSD-2-Clause",
            "header",
        ),
        (
            "r/a/gpl.py",
            _format_as_comment(LICENSE_TEXTS["GPL-2.0"]),
            "GPL-2.0",
            "header",
        ),
        ("r/a/id.go", "// SPDX-License-Identifier: MPL-2.0", "MPL-2.0", "header"),
        (
            "r/v/COPYING",
            "GNU GENERAL PUBLIC LICENSE\nVersion 3, 2007",
            "GPL-3.0",
            "license_file",
        ),
        ("r/v/x/y.c", "", "GPL-3.0", "inherited"),
        ("r/vx/z.c", "", "MIT", "inherited"),
        ("r/own/LICENSE", "Ask us first.", UNKNOWN_LICENSE, "license_file"),
        ("r/own/z.c", "", UNKNOWN_LICENSE, "inherited"),
        (
            "s/book",
            f"{prose(1, 50_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
        ),
        (
            "s/closed",
            "Copyright 2020 Jo Doe. All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "header",
        ),
        (
            "s/both",
            "All rights reserved.\nUse it under the MIT licence.",
            "MIT",
            "header",
        ),
        ("s/none", "text", None, None),
        (
            None,
            "Licensed under the Apache License, Version 2.0.",
            "Apache-2.0",
            "header",
        ),
        (None, None, None, None),
    ]
    files_df = create_local_df(spark, [file[:2] for file in files], FILE_SCHEMA)
    scanned_df = scan_licenses(add_conflicting_columns(files_df))
    actual = scanned_df.select("path", "license", "origin").collect()
    assert sort_rows(actual) == sort_rows((path, *rest) for path, _, *rest in files)
    assert scanned_df.filter("path = 'r/v/x/y.c'").first().license_path == "r/v/COPYING"
    assert_passed_through(scanned_df)
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(scanned_df)
    )


def test_sparse_cosine_similarity_matches_dense(spark):
    rng = random.Random(2)
    templates = sorted({" ".join(rng.choices("abcdef", k=8)) for _ in range(12)})
    passages = [
        " ".join(rng.choices("abcdefgh", k=rng.randint(9, 20))) for _ in range(40)
    ]

    def count_terms(text: str) -> Counter:
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def compute_tfidf(text: str) -> Counter:
        weights = {}
        for term, count in count_terms(text).items():
            doc_freq = sum(term in count_terms(template) for template in templates)
            idf = 1 + math.log((1 + len(templates)) / (1 + doc_freq)) if doc_freq else 1
            weights[term] = (1 + math.log(count)) * idf
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    template_vectors = list(map(compute_tfidf, templates))
    expected = [
        max(
            sum(weight * other[term] for term, weight in vector.items())
            for other in template_vectors
        )
        for vector in map(compute_tfidf, passages)
    ]
    templates_df = create_local_df(
        spark, zip(templates, templates), "license string, text string"
    )
    passages_df = create_local_df(
        spark, enumerate(passages), "passage long, text string"
    )
    max_cosines_df = (
        TemplateIndex(templates_df)
        .cosines(passages_df)
        .groupBy("passage")
        .max("cosine")
    )
    assert [
        cosine for _, cosine in collect_sorted_rows(max_cosines_df)
    ] == pytest.approx(expected)


def test_detects_every_template_as_standalone_header(spark):
    headers = [
        *(template[:2] for template in iter_license_templates()),
        ("CC-BY-SA-4.0", "CC-BY-SA 4.0"),
    ]
    files = [
        (f"{n:03}", f"{text}\n{prose(n, 30)}") for n, (_, text) in enumerate(headers)
    ]
    scanned_df = scan_licenses(create_local_df(spark, files, FILE_SCHEMA))
    assert [
        name for _, name in collect_sorted_rows(scanned_df.select("path", "license"))
    ] == [name for name, _ in headers]


@pytest.mark.parametrize("max_key_terms", [10, 1_000])
def test_scan_matches_exhaustive_line_comparison(spark, monkeypatch, max_key_terms):
    monkeypatch.setattr(license_matching, "MAX_KEY_TERMS", max_key_terms)
    rng = random.Random(4)
    words = prose("vocabulary", 150).split()
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 5))) for _ in range(700)]
    templates_df = create_local_df(
        spark, zip(texts[:300], texts), "license string, text string"
    )
    files_df = create_local_df(
        spark, zip(map(str, range(400)), texts[300:]), FILE_SCHEMA
    )
    passages_df = files_df.withColumnRenamed("path", "passage")
    cosines_df = (
        TemplateIndex(templates_df).cosines(passages_df).join(passages_df, "passage")
    )
    grouped_matches = cosines_df.filter(
        "cosine >= IF(length(text) < 24, 0.7, 0.5)"
    ).groupBy("passage")
    expected = collect_sorted_rows(
        grouped_matches.agg(F.expr("max(struct(cosine, shared, license)).license"))
    )
    assert 20 < len(expected) < 380
    assert (
        collect_sorted_rows(
            scan_licenses(files_df, templates_df).select("path", "license").dropna()
        )
        == expected
    )


def test_detects_license_only_when_explicitly_named(spark):
    lgpl_text = (
        "GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nyou must alter all the "
        "notices that refer to this License, so\nthat they refer to the ordinary GNU General "
        "Public License, version 2,\ninstead of to this License."
    )
    files = [
        ("LICENSE", LICENSE_TEXTS["ISC"], "ISC"),
        ("german", "Den mit.", "ISC"),
        ("prose", "The by nd of the work is under the version 4.", "ISC"),
        ("closed", "By nd.\nAll rights reserved.", ALL_RIGHTS_RESERVED),
        ("changelog", "## Version 2.0\n* Faster", "ISC"),
        (
            "proprietary",
            "This work is licensed under a proprietary license",
            UNKNOWN_LICENSE,
        ),
        *(
            (name, f"SPDX-License-Identifier: {name}", UNKNOWN_LICENSE)
            for name in ("BUSL-1.1", "Zlib")
        ),
        ("private.js", "// SPDX-License-Identifier: UNLICENSED", UNKNOWN_LICENSE),
        ("setup.cfg", "license = MIT", "MIT"),
        ("short.rs", "// Licensed under Apache-2.0", "Apache-2.0"),
        ("tool.sh", "# Released under the GNU GPL v3", "GPL-3.0"),
        ("older.c", "Licensed under the Apache License, Version 1.1", UNKNOWN_LICENSE),
        ("stricter", "This work is licensed under CC BY-NC-ND 4.0", UNKNOWN_LICENSE),
        (
            "aside",
            f"All rights reserved.\n{prose(1, 45)} unlike the MIT License",
            ALL_RIGHTS_RESERVED,
        ),
        ("mention", f"{prose(1, 45)} unlike the MIT License", "MIT"),
        (
            "a/LICENSE",
            "MOZILLA PUBLIC LICENSE\nVersion 1.1\n\n2. Source Code License.",
            "MPL-1.1",
        ),
        ("b/COPYING", lgpl_text, "LGPL-2.0"),
        (
            "c/COPYING",
            "GNU Free Documentation License\nVersion 1.3, 3 November 2008",
            "GFDL-1.3",
        ),
        (
            "d/COPYING",
            "GNU GENERAL PUBLIC LICENSE\nVersion 1, February 1989",
            UNKNOWN_LICENSE,
        ),
    ]
    scanned_df = scan_licenses(
        create_local_df(spark, [file[:2] for file in files], FILE_SCHEMA)
    )
    assert dict(collect_sorted_rows(scanned_df.select("path", "license"))) == {
        p: name for p, _, name in files
    }


def test_inherits_license_from_nearest_ancestor_directory(spark):
    rng = random.Random(6)
    license_ids = ["MIT", "ISC", "GPL-3.0", "MPL-2.0"]
    directories = sorted(
        {"/".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(150)}
    )
    # Some directories have two license files with tied match scores.
    licenses_by_path = {
        f"{directory}/{name}": rng.choice(license_ids)
        for directory in rng.sample(directories, 25)
        for name in rng.sample(["LICENSE", "COPYING.txt"], rng.randint(1, 2))
    }
    files = [(path, LICENSE_TEXTS[name]) for path, name in licenses_by_path.items()]
    files += [
        (f"{directory}/code.py", prose(directory, 5)) for directory in directories
    ]

    def resolve_license(directory: str) -> tuple:
        candidates = [
            (name, path)
            for path, name in licenses_by_path.items()
            if path.rpartition("/")[0] == directory
        ]
        return (
            max(candidates)
            if candidates
            else (
                resolve_license(directory.rpartition("/")[0])
                if directory
                else (None, None)
            )
        )

    scanned_df = scan_licenses(create_local_df(spark, files, FILE_SCHEMA)).filter(
        "path LIKE '%.py'"
    )
    assert collect_sorted_rows(
        scanned_df.select("path", "license", "license_path")
    ) == sorted(
        (f"{directory}/code.py", *resolve_license(directory))
        for directory in directories
    )


def test_tied_templates_resolve_to_last_license_by_name(spark):
    templates_df = create_local_df(
        spark, [("A", "x y"), ("B", "x y")], "license string, text string"
    )
    files_df = create_local_df(spark, [("f", "x y")], FILE_SCHEMA)
    assert scan_licenses(files_df, templates_df).first().license == "B"


def test_handles_no_files_or_no_templates(spark):
    assert scan_licenses(create_local_df(spark, [], FILE_SCHEMA)).isEmpty()
    empty_templates_df = create_local_df(spark, [], "license string, text string")
    files_df = create_local_df(spark, [("LICENSE", LICENSE_TEXTS["MIT"])], FILE_SCHEMA)
    assert (
        scan_licenses(files_df, empty_templates_df).first().license == UNKNOWN_LICENSE
    )


def test_sample_licenses_match_embedded_notices(spark, no_broadcast):
    licenses_by_notice = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    files_df = read_table(spark, get_sample_dir("sf0.1"), "documents")
    files_df = files_df.selectExpr("string(doc_id) AS path", "text")
    expected = [
        (path, name)
        for path, text in collect_sorted_rows(files_df)
        for notice, name in licenses_by_notice.items()
        if notice in text
    ]
    scanned_df = scan_licenses(files_df).select("path", "license")
    assert collect_sorted_rows(scanned_df.dropna()) == expected
    assert count_column_shuffles("text", scanned_df) == 0


def test_prefilter_rejects_isolated_words_from_license_names(spark):
    lines = [
        "the nd of mit by cc",
        "license rights",
        "CC BY-ND 4.0",
        "the MIT licence",
        "GPLv3",
    ]
    is_candidate = TemplateIndex(default_templates(spark)).may_reach(F.col("text"), 0.5)
    candidates_df = create_local_df(spark, zip(lines), "text string").filter(
        is_candidate
    )
    assert collect_sorted_rows(candidates_df) == sorted(zip(lines[2:]))

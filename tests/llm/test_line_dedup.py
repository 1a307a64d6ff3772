"""Test the suffix array and line-level deduplication against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

from hustings.llm.line_dedup import remove_duplicate_runs
from hustings.llm.suffix_array import SuffixArray
from hustings.operators.frames import create_local_df
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
)
from tests.support import collect_sorted_rows


def test_suffix_ranks_and_longest_previous_matches_equal_brute_force(spark):
    rng = random.Random(3)
    alphabet = [-(2**63), -5, 7, 2**62]
    sequences = [
        rng.choices(alphabet, [1, 6, 6, 1], k=rng.randint(1, 14)) for _ in range(50)
    ]
    sequences += [[7] * 15, sequences[0], sequences[1][1:] + sequences[2]]
    rows, suffixes = [], []
    for sequence in sequences:
        for offset, symbol in enumerate(sequence):
            rows.append((len(rows), symbol, offset, len(sequence) - offset))
            suffixes.append(sequence[offset:])
    symbols_df = create_local_df(
        spark, rows, "at long, symbol long, before int, remaining int"
    )
    suffix_array = SuffixArray.build(symbols_df)

    sorted_suffixes = sorted(suffixes)
    expected_ranks = [
        (pos, sorted_suffixes.index(suffix)) for pos, suffix in enumerate(suffixes)
    ]
    assert (
        collect_sorted_rows(suffix_array.suffixes.select("at", "rank"))
        == expected_ranks
    )

    matches = collect_sorted_rows(suffix_array.earlier_copies(block_bits=4))
    expected_lengths = [
        (
            pos,
            max(
                (len(commonprefix([suffix, other])) for other in suffixes[:pos]),
                default=0,
            ),
        )
        for pos, suffix in enumerate(suffixes)
    ]
    assert [match[:2] for match in matches] == [
        (pos, length) for pos, length in expected_lengths if length
    ]
    for pos, length, source_pos in matches:
        assert (
            source_pos < pos and suffixes[source_pos][:length] == suffixes[pos][:length]
        )


def test_removes_later_duplicates_of_long_runs(spark, no_broadcast):
    passage = prose("passage", 50)
    cases = [
        (1, f"a\nb\nc\nd\n{passage}\ntail", None),
        (2, "own\n  a\r\n\nb\nc\n\nmore", "own\n\nmore"),
        (3, "a\nb\nbreak\nc\nd", None),
        (4, f"start\n{passage}\ntail\nend", "start\nend"),
        (5, "c\nd\ne", None),
        # Two runs from different documents overlap here.
        (6, "b\nc\nd\ne\nlast", "last"),
        (7, "z\nz\nz\nz\nz", "z"),
        (8, "c\nd\ne", ""),
        (8, "c\nd\ne", ""),
        (None, "a\nb\nc\nno id", "no id"),
    ]
    docs_df = documents(
        spark, [(n, text, "web") for n, text, _ in cases] + make_edge_case_rows()
    )
    result_df = remove_duplicate_runs(docs_df)
    expected = [(n, text if deduped is None else deduped) for n, text, deduped in cases]
    assert sort_rows(result_df.select("doc_id", "text").collect()) == sort_rows(
        expected + [row[:2] for row in make_edge_case_rows()]
    )
    overlap_row = result_df.filter("doc_id = 6").first()
    assert list(map(tuple, overlap_row.repeated_runs)) == [(0, 2, 3, 1), (1, 3, 3, 5)]
    assert overlap_row.n_removed_lines == 4
    assert_passed_through(result_df)


def test_removes_short_duplicate_run_if_whole_document_or_frequent(spark):
    cases = [
        ("one line", None),
        ("one line", ""),
        ("two\nlines", None),
        ("two\n\nlines", ""),
        ("two\nlines\nand more", None),
        *((f"own {n}\nfooter", None) for n in range(4)),
        ("own 4\nfooter\nrare", "own 4\nrare"),
        ("own 5\nfooter\nrare", "own 5\nrare"),
        ("own 5\nfooter\nrare", ""),
    ]
    docs_df = documents(spark, [(n, text, "web") for n, (text, _) in enumerate(cases)])
    rows = remove_duplicate_runs(docs_df).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        text if deduped is None else deduped for text, deduped in cases
    ]
    runs = [list(map(tuple, row.repeated_runs)) for row in rows[-2:]]
    assert runs == [[(1, 1, 1, 5)], [(0, 2, 4, 10)]]


def test_deduplicated_text_matches_brute_force(spark):
    rng = random.Random(5)
    line_pool = ["}", "a", "b", *(prose(n, rng.choice([1, 30, 50])) for n in range(60))]
    weights = [1 / (1 + n) for n in range(len(line_pool))]
    texts = [rng.choices(line_pool, weights, k=rng.randint(1, 7)) for _ in range(120)]

    seen_runs = set()
    line_counts = Counter()
    expected = []
    for lines in texts:
        removed_indices = set()
        for start, line in enumerate(lines):
            runs = [tuple(lines[start:end]) for end in range(start + 1, len(lines) + 1)]
            for run in seen_runs.intersection(runs):
                if len(run) >= min(3, len(lines)) or len(" ".join(run).split()) >= 50:
                    removed_indices.update(range(start, start + len(run)))
            if line_counts[line] >= 4 and line != "}":
                removed_indices.add(start)
            seen_runs.update(runs)
            line_counts[line] += 1
        expected.append(
            "\n".join(line for n, line in enumerate(lines) if n not in removed_indices)
        )

    docs_df = documents(
        spark, [(n, "\n".join(lines), "web") for n, lines in enumerate(texts)]
    )
    assert collect_sorted_rows(
        remove_duplicate_runs(docs_df).select("doc_id", "text")
    ) == list(enumerate(expected))

"""Tests for document quality statistics and boilerplate removal."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from hustings.llm.quality import STATISTICS, apply_quality_rules, evaluate_documents
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    split_words,
)

FOOTER = "Copyright {} Example, all of it. Please do not copy any of these words!"


def _reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_statistics_match_reference(spark):
    repeat_template = f"{prose('a', 5)} {{}} {prose('a', 5)}"
    texts = [
        "a a a a a a",
        "x | y\n\nx | y\n x | y\n \n \n<b>#1 & 2$</b>",
        repeat_template.format(prose("b", 40)),
        repeat_template.format(prose("b", 39)),
        prose("c", 9),
        prose("c", 10),
    ]
    rows = [(n, text, "web") for n, text in enumerate(texts)] + make_edge_case_rows()
    evaluated_df = evaluate_documents(documents(spark, rows))
    actual_df = evaluated_df.select("doc_id", *STATISTICS, "base_failed", "kept")
    expected = [(doc_id, *_reference_statistics(text)) for doc_id, text, _ in rows]
    assert sort_rows(actual_df.collect()) == sort_rows(
        (*row, not row[-1]) for row in expected
    )


def test_removes_per_host_boilerplate_and_drops_documents_left_too_short(
    spark, no_broadcast
):
    bodies = {n: prose(n, 30) for n in range(20)}
    rows = [
        # These footers differ in year and case but normalize to the same line.
        *((n, f"{bodies[n]}\n--\n{FOOTER.format(2000 + n)}", None) for n in range(4)),
        (4, f"{FOOTER.format(1999).upper()}\n{bodies[4]}", None),
        (5, f"{prose(5, 6)}\n{FOOTER.format(2001)}", None),
        # On this host the footer is in only three distinct documents; duplicates count once.
        *((n, f"{bodies[n]}\n{FOOTER.format(2000)}", "few") for n in (6, 7)),
        *((n, f"{bodies[8]}\n{FOOTER.format(2000)}", "few") for n in (8, 8, 9, 10, 11)),
    ]
    docs = documents(spark, rows).withColumn("n_chars", F.lit(0))
    filtered_df = apply_quality_rules(docs)
    expected = [(n, f"{bodies[n]}\n--") for n in range(4)]
    expected += [(4, bodies[4]), *(row[:2] for row in rows[6:])]
    assert sort_rows(
        filtered_df.select("doc_id", "text", "n_chars").collect()
    ) == sort_rows((doc_id, text, len(text)) for doc_id, text in expected)
    assert_passed_through(filtered_df)
    dropped_row = evaluate_documents(docs).filter("doc_id = 5").first()
    assert (dropped_row.base_failed, dropped_row.kept, dropped_row.removed_lines) == (
        False,
        False,
        [1],
    )


def test_keeps_short_line_below_host_frequency_threshold(spark):
    rows = [(n, prose(n, 20) + "\nshared line" * (n < 5), "web") for n in range(500)]
    assert (
        evaluate_documents(documents(spark, rows))
        .filter("n_removed_words > 0")
        .isEmpty()
    )
    assert (
        evaluate_documents(documents(spark, rows[:499]))
        .filter("n_removed_words = 2")
        .count()
        == 5
    )


def test_removes_footer_on_large_host_and_preserves_near_duplicate_content(
    spark, no_broadcast
):
    footer = FOOTER.format(2000)
    texts = [f"{prose(n, 30)}\n{footer}" for n in range(4)] + [footer]
    for n in range(15):
        lines = [
            prose(("story", k), 20) + f" {prose(n, 2)}" * (k == n % 3) for k in range(3)
        ]
        texts.append("\n".join([*lines, footer]))
    texts += [prose(("other", n), 12) for n in range(3_000)]
    evaluated_df = evaluate_documents(
        documents(spark, [(n, text, "web") for n, text in enumerate(texts)])
    )
    changed_df = evaluated_df.filter("n_removed_words > 0 OR NOT kept")
    assert sorted(
        map(tuple, changed_df.select("doc_id", "kept", "removed_lines").collect())
    ) == [
        *((n, True, [1]) for n in range(4)),
        (4, False, [0]),
        *((n, True, [3]) for n in range(5, 20)),
    ]


def test_preserves_near_duplicates_regardless_of_host_size(spark):
    base_lines = [prose(("story", k), 40) for k in range(5)]
    near_duplicates = [
        "\n".join(
            line + f" {prose(n, 2)}" * (k == n % 3) for k, line in enumerate(base_lines)
        )
        for n in range(6)
    ]
    rows = [
        (n, text, f"host of {size}")
        for size in (6, 506, 706)
        for n, text in enumerate(
            [*near_duplicates, *(prose(k, 12) for k in range(size - 6))]
        )
    ]
    assert (
        evaluate_documents(documents(spark, rows))
        .filter("n_removed_words > 0")
        .isEmpty()
    )


def test_removed_lines_match_reference(spark):
    rng = random.Random(3)
    line_pool = [prose(("stock", n), rng.choice([1, 2, 6, 15])) for n in range(60)]
    rows = []
    for n in range(900):
        lines = rng.choices(line_pool, [1 / (k + 1) ** 1.5 for k in range(60)], k=n % 4)
        lines = [rng.choice([line, f"{line.upper()}!"]) for line in lines]
        lines.insert(rng.randint(0, 2), prose(n % 850, rng.choice([0, 5, 12, 40])))
        rows.append((n, "\n".join(lines), rng.choice(["big"] * 6 + ["small", None])))

    def tokenize_lines(text: str) -> list[tuple]:
        return [tuple(re.findall(r"\w+", line.lower())) for line in text.split("\n")]

    def compute_expected(text: str, host: str | None) -> tuple:
        removed_lines = [
            n
            for n, line in enumerate(tokenize_lines(text))
            if line in boilerplate[host]
        ]
        n_remaining_words = sum(
            len(line) for line in tokenize_lines(text) if line not in boilerplate[host]
        )
        n_words, *_, base_failed = _reference_statistics(text)
        return removed_lines, not base_failed and n_remaining_words >= max(
            10, n_words / 4
        )

    boilerplate = {}
    for host in ("big", "small", None):
        texts = [
            tokenize_lines(text)
            for text in {text for _, text, row_host in rows if row_host == host}
        ]
        counts, independent_counts = (
            Counter(line for text in texts for line in set(text)),
            Counter(),
        )
        for text in texts:
            n_original_words = sum(len(line) for line in text if counts[line] <= 3)
            independent_counts.update(
                set(text)
                if n_original_words >= max(10, sum(map(len, text)) / 2)
                else ()
            )
        boilerplate[host] = {
            line
            for line, n in independent_counts.items()
            if line and n > 3 and (len(line) >= 3 or counts[line] > len(texts) / 100)
        }
    evaluated_df = evaluate_documents(documents(spark, rows)).select(
        "doc_id", "removed_lines", "kept"
    )
    assert sorted(map(tuple, evaluated_df.collect())) == [
        (n, *compute_expected(*rest)) for n, *rest in rows
    ]

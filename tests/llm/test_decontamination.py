"""Tests for WAND retrieval and the overlap rules that flag benchmark contamination."""

from __future__ import annotations

import numpy as np
import pytest

from hustings.llm.decontamination import (
    DecontaminationConfig,
    benchmark_contamination,
    drop_contaminated,
    split_question_answer,
    find_skipped_items,
    with_contamination,
)
from hustings.llm.documents import read_table
from hustings.llm.wand import InvertedIndex
from hustings.operators.frames import create_local_df
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    count_column_shuffles,
)
from tests.support import collect_sorted_rows, get_sample_dir

ITEM_SCHEMA = "item_id long, question string, answer string"
# Synthetic benchmark items.
ITEMS = [
    (1, prose("q1", 30), prose("a1", 12)),
    (2, prose("q2", 300), "B"),
    (3, "what is two plus two", "it makes exactly four"),
    (4, "too short", "to tell"),
    (5, None, None),
    (None, prose("q6", 20), None),
    (7, "下列哪一个城市是首都", "北京"),
]


@pytest.mark.parametrize("block_postings", [1, 4, 64])
def test_wand_matches_exhaustive_scoring(block_postings):
    rng = np.random.default_rng(block_postings)
    term_probs = 0.9 / np.arange(1, 201)[:, None] ** 0.6
    impacts = rng.integers(1, 40, (200, 150)) * (rng.random((200, 150)) < term_probs)
    queries = rng.random((400, 200)) < term_probs.T
    terms, entry_ids = impacts.nonzero()
    index = InvertedIndex(
        terms * 7 - 500, entry_ids, impacts[terms, entry_ids], block_postings
    )

    query_ids, query_terms = np.tile(queries.nonzero(), 2)
    term_ids = index.numbers(query_terms * 7 - 500)
    scores = queries.astype(int) @ impacts
    for threshold in (1, 120, 200, 10_000):
        hits = index.search(
            query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold
        )
        expected = [(q, e, scores[q, e]) for q, e in np.argwhere(scores >= threshold)]
        assert sorted(zip(*hits)) == expected


@pytest.mark.parametrize(
    "search", [DecontaminationConfig(), DecontaminationConfig(shard_bytes=2_000)]
)
def test_detects_items_regardless_of_position_and_formatting(spark, search):
    question, answer = ITEMS[0][1:]
    words = question.split()
    item_ids_by_quote = {
        f"{question}? {answer}": [1],
        question.upper().replace(" ", " —\n"): [1],
        " ".join([*words[:12], "changed", *words[13:]]): [1],
        f"{answer}, as to {' '.join([*words[:12], 'x', *words[13:24], 'x', *words[25:]])}": [
            1
        ],
        " ".join(words[5:20]): [1],
        f"{ITEMS[1][1]} and {question}": [1, 2],
        "What is two plus two? It makes exactly four.": [3],
        "问：下列哪一个城市是首都？答：北京。": [7],
        ITEMS[5][1]: [],
        "too short to tell": [4],
        answer: None,
        " ".join([*words[:12], "x", *words[13:24], "x", *words[25:]]): None,
        "what is two plus two": None,
        "too short": None,
        "too short not to tell": None,
        " ".join(words[:12]): None,
        " ".join(reversed(words)): None,
    }
    rows = [
        (n, f"{prose(n, 7 * n)} {quote} {prose(-n, 40 * (n % 2))}", "web")
        for n, quote in enumerate(item_ids_by_quote)
    ]
    docs_df = documents(spark, [*rows, rows[0], *make_edge_case_rows()])
    items_df = create_local_df(spark, ITEMS * 2, ITEM_SCHEMA)
    result_df = with_contamination(docs_df, items_df, search)
    contaminated_df = result_df.filter("contaminated").select("doc_id", "item_ids")
    expected = [
        (n, ids) for n, ids in enumerate(item_ids_by_quote.values()) if ids is not None
    ]
    assert collect_sorted_rows(contaminated_df) == [expected[0], *expected]
    overlaps_df = result_df.filter("doc_id IN (1, 3)").select(
        "question_overlap", "answer_overlap"
    )
    assert collect_sorted_rows(overlaps_df) == [(28 / 30, 1), (1, 0)]
    assert_passed_through(result_df, "Score")

    clean_df = drop_contaminated(docs_df, items_df, search).select(
        "doc_id", "text", "source"
    )
    assert sort_rows(clean_df.collect()) == sort_rows(
        [*rows[len(expected) :], *make_edge_case_rows()]
    )


def test_flags_every_13_gram_overlap_but_no_12_gram_overlap(spark):
    words = prose("long item", 160).split()
    items_df = create_local_df(
        spark, [(1, " ".join(words[:97]), " ".join(words[97:]))], ITEM_SCHEMA
    )
    ngrams = [
        words[start : start + n]
        for n in (12, 13)
        for start in range(len(words) - n + 1)
    ]
    rows = [
        (n, f"{prose(n, n % 70)} before {' '.join(ngram)} after", "web")
        for n, ngram in enumerate(ngrams)
    ]
    result_df = with_contamination(documents(spark, rows), items_df).select(
        "doc_id", "contaminated"
    )
    assert collect_sorted_rows(result_df) == [
        (n, len(ngram) == 13) for n, ngram in enumerate(ngrams)
    ]


def test_short_items_require_exact_word_match(spark):
    # Synthetic benchmark items and documents that quote them.
    short_items = [
        (1, "Capital of Peru?", "Lima"),
        (2, "Yes", None),
        (3, "?", ""),
        (4, "a b", "c"),
    ]
    cases = [
        ("Capital of Peru? Lima", [1]),
        (f"{prose(1, 62)} CAPITAL of peru:\nlima, a b c", [1]),
        ("He said yes and left.", []),
        ("Capital of Peru?", []),
        ("Lima is the capital of Peru", []),
    ]
    docs_df = documents(
        spark, [(n, text, "web") for n, (text, _) in enumerate(cases)]
    ).coalesce(1)
    result_df = with_contamination(
        docs_df, create_local_df(spark, short_items, ITEM_SCHEMA)
    )
    assert [
        ids for _, ids in collect_sorted_rows(result_df.select("doc_id", "item_ids"))
    ] == [ids for _, ids in cases]
    skipped_df = find_skipped_items(create_local_df(spark, short_items, ITEM_SCHEMA))
    assert collect_sorted_rows(skipped_df.select("item_id", "n_words")) == [
        (2, 1),
        (3, 0),
        (4, 3),
    ]


def test_boilerplate_phrases_alone_are_not_flagged(spark):
    # Synthetic benchmark item.
    question = "Which of the following statements is not true about {}?"
    answer = "None of the above answers is the correct one"
    items_df = create_local_df(
        spark, [(1, question.format("mitosis"), answer)], ITEM_SCHEMA
    )
    texts = [
        f"In this quiz, {answer}.",
        question.format("Paris"),
        question.format("mitosis"),
        f"Which of these statements is not true about mitosis? (d) {answer}",
        f"Of the following statements, is not true about mitosis: (d) {answer}",
    ]
    docs_df = documents(spark, [(n, text, "web") for n, text in enumerate(texts)])
    contaminated_df = with_contamination(docs_df, items_df).filter("contaminated")
    assert collect_sorted_rows(contaminated_df.select("doc_id")) == [(2,), (4,)]


def test_empty_benchmark_drops_no_documents(spark):
    docs_df = documents(spark, make_edge_case_rows())
    assert (
        drop_contaminated(docs_df, create_local_df(spark, [], ITEM_SCHEMA)).count()
        == docs_df.count()
    )


def test_split_uses_last_line_or_sentence_as_answer(spark):
    texts = ["Why? Because. \n", "One.\nTwo\nthree", "Just this.", None]
    split_df = split_question_answer(
        create_local_df(spark, enumerate(texts), "item_id long, text string")
    )
    assert [row[1:] for row in collect_sorted_rows(split_df)] == [
        ("Why? ", "Because."),
        ("One.\nTwo\n", "three"),
        ("Just this.", None),
        (None, None),
    ]


def test_sample_contamination_matches_substring_search(spark, no_broadcast):
    sample_dir = get_sample_dir("sf0.01")
    items, docs = (
        read_table(spark, sample_dir, name).collect()
        for name in ("benchmark", "documents")
    )
    expected = [
        (doc.doc_id, [item.item_id for item in items if item.text.casefold() in text])
        for doc in docs
        for text in [doc.text.casefold()]
    ]
    assert sum(bool(ids) for _, ids in expected) > 10
    result_df = benchmark_contamination(spark, sample_dir).select("doc_id", "item_ids")
    assert collect_sorted_rows(result_df) == sorted(expected)
    assert count_column_shuffles("text", result_df) == 0

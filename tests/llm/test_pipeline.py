"""End-to-end pipeline tests, including resuming an interrupted run and handling empty input."""

from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from hustings.llm.decontamination import benchmark_contamination
from hustings.llm.extraction import page_texts
from hustings.llm.licenses import scan_licenses
from hustings.llm.line_dedup import deduplicated_lines
from hustings.llm.mixing import source_mix
from hustings.llm.quality import document_quality
from hustings.llm.simhash import simhash_components
from hustings.llm.token_files import tokenized_documents
from hustings.llm.toxicity import toxicity_scores
from hustings.llm.url_filter import url_verdicts
from hustings.operators.frames import create_local_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    load_reference_tokenizer,
    prose,
    split_words,
)
from tests.support import stopped_at

ITEM = prose("item", 25)


def _write_inputs(spark, folder: Path, rows) -> str:
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = create_local_df(spark, [(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    pages_df = create_local_df(spark, [], "page_id long, url string, html string")
    pages_df.write.parquet(f"{folder}/pages.parquet")
    create_local_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_applies_every_stage_and_resumes_after_interruption(spark, tmp_path):
    rows = [(n, f"{prose(n, 40)}\nRead more on our site", "web") for n in range(10)]
    rows += [
        (10, "too short", "web"),
        # Becomes a duplicate of document 3 only after that document's boilerplate is removed.
        (11, prose(3, 40), "books"),
        (12, f"{prose(12, 30)} {ITEM}", "books"),
        *make_edge_case_rows(),
    ]
    input_dir = _write_inputs(spark, tmp_path, rows)
    output_dir = tmp_path / "out"
    with stopped_at(corpus_pipeline, "mix_sources"):
        corpus_pipeline.run(spark, input_dir, str(output_dir))
    result_df = corpus_pipeline.run(spark, input_dir, str(output_dir))

    def read_stage_rows(stage: str) -> list:
        [attempt_dir] = output_dir.glob(f"{stage}-*")
        stage_df = spark.read.parquet(str(attempt_dir))
        assert stage_df.columns == documents(spark, []).columns
        return stage_df.collect()

    def read_stage_ids(stage: str) -> list:
        return sorted((row.doc_id for row in read_stage_rows(stage)), key=str)

    clean_ids = [*range(10), None, -904, 906, 907, 907]
    assert read_stage_ids("quality_rules") == sorted([*clean_ids, 11, 12, 906], key=str)
    assert read_stage_ids("simhash_near_dedup") == sorted([*clean_ids, 12], key=str)
    assert read_stage_ids("benchmark_decontamination") == sorted(clean_ids, key=str)

    unmixed = read_stage_rows("benchmark_decontamination")
    mixed = read_stage_rows("source_mixing")
    word_counts = [
        sum(len(split_words(row.text)) for row in stage_rows)
        for stage_rows in (unmixed, mixed)
    ]
    assert word_counts[1] == 1.5 * word_counts[0]
    stored_rows = (
        corpus_pipeline.token_files(spark, str(output_dir)).documents().collect()
    )
    assert result_df.count() == len(mixed)
    texts = load_reference_tokenizer().decode_batch(
        [row.token_ids[:-1] for row in stored_rows]
    )
    assert sorted(texts) == sorted(row.text for row in mixed)
    assert not any("Read more" in text for text in texts)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    return _write_inputs(spark, tmp_path_factory.mktemp("empty"), [])


def _make_empty_license_scan(spark, folder):
    return scan_licenses(create_local_df(spark, [], "path string, text string"))


@pytest.mark.parametrize(
    "query",
    [
        tokenized_documents,
        url_verdicts,
        source_mix,
        deduplicated_lines,
        simhash_components,
        toxicity_scores,
        document_quality,
        benchmark_contamination,
        page_texts,
        _make_empty_license_scan,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, empty, query):
    assert query(spark, empty).collect() == []

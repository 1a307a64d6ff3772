"""Build training token files from raw documents: filter, deduplicate, decontaminate, mix, tokenize.

    spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR

The input directory contains ``documents.parquet`` and ``benchmark.parquet``. Each stage writes its
output as Parquet for the next to read, so an interrupted run resumes after its last completed stage.

Every stage processes texts without truncation and returns empty output for empty input. All stages
except the last preserve the input schema.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from hustings.llm.decontamination import drop_contaminated, split_question_answer
from hustings.llm.documents import read_table
from hustings.llm.mixing import cyclic_weights, mix_sources
from hustings.llm.quality import apply_quality_rules
from hustings.llm.simhash import drop_near_duplicates
from hustings.llm.token_files import TokenFiles, write_token_files
from hustings.session import build_session
from hustings.sources.folders import Location
from hustings.sources.workspace import new_shared_path, temporary_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or heavily stripped documents.

    Null and empty texts are dropped. A null source is treated as its own source, and duplicate rows
    are kept or dropped together.
    """
    return apply_quality_rules(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Null ids sort last, ties are broken by content, and duplicate rows collapse to one. Null and
    empty texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or share a word 13-gram with one.

    Null and empty texts are kept, null and empty benchmark items never match, and duplicate rows
    are kept or dropped together.
    """
    return drop_contaminated(
        docs, split_question_answer(read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each source reaches its target share of words.

    The null source sorts last, texts with no words are dropped, and duplicate rows are sampled
    identically.
    """
    return mix_sources(docs, cyclic_weights(docs))


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files to ``folder`` and return each document's position, length and checksum.

    Every row is written, ordered by id with nulls last. A null or empty text is encoded as just the
    end-of-document token.
    """
    return write_token_files(
        docs, folder or new_shared_path(spark, "tokens")
    ).checksums()


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage attempt writes to a new subdirectory of ``output_dir``. The ``STAGE.done`` marker file
    records the successful attempt, and stages that already have a marker are skipped.
    """
    output = Location(spark, output_dir or new_shared_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        done_marker = output / f"{name}.done"
        if not done_marker.exists():
            attempt = f"{name}-{uuid.uuid4().hex}"
            options = (
                {"folder": (output / f"{attempt}-ids").path}
                if stage is tokenize
                else {}
            )
            with temporary_steps():
                stage(spark, docs, sf_dir, **options).write.parquet(
                    (output / attempt).path
                )
            done_marker.create_text(attempt)
        docs = spark.read.parquet((output / done_marker.read_text()).path)
    return docs


def token_files(spark: SparkSession, output_dir: str) -> TokenFiles:
    """Return the token files written to ``output_dir`` by a completed run."""
    output = Location(spark, output_dir)
    attempt = (output / f"{STAGES[-1][0]}.done").read_text()
    return TokenFiles(spark, (output / f"{attempt}-ids").path)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    spark = build_session("corpus")
    manifest_df = run(spark, args.input_dir, args.output_dir)
    n_documents, n_tokens = manifest_df.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    folder = token_files(spark, args.output_dir).folder
    print(f"{n_tokens:,} tokens of {n_documents:,} documents are in {folder}")


if __name__ == "__main__":
    main()

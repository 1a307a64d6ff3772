"""Audit and load legacy post files, which arrive unparsed with sentiment scores from an external tool."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.parsing import parse_id, parse_ids
from hustings.functions.text import hashtags, strip_punctuation
from hustings.operators.frames import run_concurrently
from hustings.plans.loading.posts import (
    POST_COLUMNS,
    normalize_archived_posts,
    deduplicate_archived_posts,
)
from hustings.plans.tags.dictionary import add_tags, open_tag_store
from hustings.sources.inputs import Inputs
from hustings.sources.post_files import (
    STRICT_JSON_OPTIONS,
    ParsedFiles,
    split_json_arrays,
)
from hustings.sources.schemas import to_ddl
from hustings.sources.tables import KeyedTable, TableSet
from hustings.sources.workspace import new_shared_path

SCORED_POST_COLUMNS = (*POST_COLUMNS[:-1], "label", "polarity", "content")

_AUDIT_SCHEMA = {"id": "string", "polarity": "double"}


def build_scored_posts(records: DataFrame) -> DataFrame:
    """Deduplicate posts and strip ASCII punctuation from their text, leaving sentiment unchanged."""
    posts = deduplicate_archived_posts(
        normalize_archived_posts(records), SCORED_POST_COLUMNS
    )
    return posts.withColumn("content", strip_punctuation("content"))


def audit_post_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each post file as ``ok``, ``empty`` or ``broken`` before loading.

    Counts each readable file's records, distinct posts and records with a sentiment score.
    """
    inputs = Inputs(spark, input_dir)
    if folder := inputs.json_folder("legacy_files"):
        file_counts = _count_large_file_records(folder.parsed(_AUDIT_SCHEMA))
    else:
        file_counts = _count_small_file_records(inputs["legacy_files"])
    status_expr = "CASE WHEN n_records > 0 THEN 'ok' WHEN n_records = 0 THEN 'empty' ELSE 'broken' END"
    count_exprs = (f"bigint({name})" for name in file_counts.columns[1:])
    return file_counts.selectExpr("file_name", f"{status_expr} AS status", *count_exprs)


def _count_small_file_records(files: DataFrame) -> DataFrame:
    records = F.transform(
        "elements",
        lambda text: F.from_json(text, to_ddl(_AUDIT_SCHEMA), STRICT_JSON_OPTIONS),
    )
    parsed = split_json_arrays(files).select("file_name", records.alias("records"))
    return parsed.select(
        "file_name",
        F.array_size("records").alias("n_records"),
        F.array_size(F.array_distinct(F.array_compact(parse_ids("records.id")))).alias(
            "n_posts"
        ),
        F.array_size(F.array_compact("records.polarity")).alias("n_scored"),
    )


def _count_large_file_records(files: ParsedFiles) -> DataFrame:
    """Count records, distinct posts and scored records in files that may not fit in a single row."""
    count_exprs = {
        "n_records": F.count("file_pos"),
        "n_posts": F.count_distinct(parse_id("id")),
        "n_scored": F.count("polarity"),
    }
    return files.rows.groupBy("file_name").agg(
        *(
            F.when(~F.max("is_broken"), count).alias(name)
            for name, count in count_exprs.items()
        )
    )


def load_legacy_posts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the legacy posts and hashtags into the stored tables and return the post table.

    Only new rows are inserted, so the job is idempotent. Corrupt files and records without a
    parseable id are quarantined in ``output_dir/set_aside``.
    """
    output_dir = output_dir or new_shared_path(spark, "legacy")
    legacy_files = Inputs(spark, input_dir).parsed_legacy_files().stored()
    records = legacy_files.records()
    post_store = KeyedTable(spark, f"{output_dir}/scored_tweets", ["tweet_id"])
    tags = records.select(F.explode(hashtags("entities")).alias("tag"))
    quarantined = {
        "files": legacy_files.broken_files(),
        "records": records.filter(parse_id("id").isNull()),
    }
    run_concurrently(
        [
            partial(post_store.insert_absent, build_scored_posts(records)),
            partial(add_tags, open_tag_store(spark, output_dir), tags),
            partial(TableSet(spark, f"{output_dir}/set_aside").replace, quarantined),
        ]
    )
    return post_store.read()

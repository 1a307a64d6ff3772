"""Full refresh of the seven database tables from the reference lists and the post archive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.text import hashtags
from hustings.operators.frames import union_all
from hustings.plans.loading.legacy import SCORED_POST_COLUMNS
from hustings.plans.loading.lists import LIST_NAMES, parse_list
from hustings.plans.loading.posts import normalize_archived_posts
from hustings.plans.loading.quarantine import validate_inputs
from hustings.plans.tags.dictionary import build_tag_bridge, assign_tag_ids
from hustings.plans.tags.usage import explode_tags
from hustings.sources.archive import find_archive_folder
from hustings.sources.inputs import Inputs
from hustings.sources.tables import TableSet
from hustings.sources.workspace import checkpoint_rows, new_shared_path, temporary_steps

TABLES = (*LIST_NAMES, "tweets", "tags", "tweets_tags")

# Archive record fields used to build ``tweets``.
_LOADED_FIELDS = (
    "id",
    "text",
    "created_at",
    "author_id",
    "public_metrics",
    "reply_settings",
    "possibly_sensitive",
)


class RefusedInput(ValueError):
    """Raised when a strict load encounters rejected rows or corrupt files."""


def open_database(spark: SparkSession, folder: str) -> TableSet:
    """Open the seven tables in a load's output folder, along with the ``rejected_NAME`` tables."""
    return TableSet(spark, f"{folder}/database", dated={"tweets": "publication_date"})


@temporary_steps()
def load(inputs: Inputs, store: TableSet, strict: bool = False) -> None:
    """Overwrite the stored tables with the accepted rows of the four reference lists and ``posts``.

    Rejected rows and corrupt files are stored alongside them. A ``strict`` load raises
    :class:`RefusedInput` instead and leaves the stored tables unchanged.
    """
    results = validate_inputs(inputs)
    rejected = {name: results[name].rejected() for name in LIST_NAMES}
    # Joining posts to their validation results is the only step that may shuffle the post text.
    tags_col = hashtags("entities").alias("tags")
    accepted, rejected["tweets"] = results["posts"].stored(*_LOADED_FIELDS, tags_col)
    if (corrupt_files := inputs.broken_post_files()) is not None:
        rejected["files"] = corrupt_files
    if strict:
        rejected_counts = (
            count_table_rows(rejected).filter(F.col("n_rows") > 0).collect()
        )
        if rejected_counts:
            raise RefusedInput(
                "refused " + ", ".join(f"{n} of {name}" for name, n in rejected_counts)
            )

    posts = normalize_archived_posts(accepted)
    null_sentiment_cols = {
        "label": F.lit(None).cast("string"),
        "polarity": F.lit(None).cast("double"),
    }
    post_tags = checkpoint_rows(explode_tags(posts))
    tags = assign_tag_ids(post_tags, after=0)
    store.replace(
        {
            "tweets": posts.withColumns(null_sentiment_cols).select(
                *SCORED_POST_COLUMNS
            ),
            "tags": tags,
            "tweets_tags": build_tag_bridge(post_tags, tags),
            **{name: parse_list(name, results[name].accepted()) for name in LIST_NAMES},
            **{f"rejected_{name}": df for name, df in rejected.items()},
        }
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table as ``table_name`` and ``n_rows``."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in tables.items()
    )


def load_database(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    collection_dir: str | None = None,
) -> DataFrame:
    """Load the four lists and the archive into seven validated tables, overwriting any previous load.

    Includes posts collected into ``collection_dir``, which defaults to the output or input folder.
    Returns the number of loaded and rejected rows per table.
    """
    inputs = Inputs(
        spark, input_dir, collection_dir or find_archive_folder(spark, output_dir)
    )
    store = open_database(spark, output_dir or new_shared_path(spark, "load"))
    load(inputs, store, strict)
    tables = store.read()
    loaded_counts = count_table_rows({name: tables[name] for name in TABLES})
    rejected_counts = count_table_rows(
        {name: tables[f"rejected_{name}"] for name in (*LIST_NAMES, "tweets")}
    )
    counts = loaded_counts.selectExpr(
        "table_name", "n_rows AS loaded", "0L AS rejected"
    ).unionByName(
        rejected_counts.selectExpr("table_name", "0L AS loaded", "n_rows AS rejected")
    )
    return counts.groupBy("table_name").agg(
        F.sum("loaded").alias("rows_loaded"), F.sum("rejected").alias("rows_rejected")
    )

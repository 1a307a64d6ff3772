"""Reports on the contents of the archive files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.parsing import archive_account, archive_period, parse_instant
from hustings.operators.joins import with_membership_flag
from hustings.sources.inputs import Inputs


def _count_records_per_file_day(records: DataFrame) -> DataFrame:
    """Count records per file and UTC day; unparseable timestamps are grouped under a null day."""
    timestamps = records.select(
        "file_name", parse_instant("created_at").alias("posted_at")
    )
    return timestamps.groupBy(
        "file_name", F.col("posted_at").cast("date").alias("post_date")
    ).agg(
        F.count("*").alias("n_records"),
        F.min("posted_at").alias("oldest"),
        F.max("posted_at").alias("newest"),
    )


def daily_histogram(
    spark: SparkSession, input_dir: str, collection_dir: str | None = None
) -> DataFrame:
    """Return daily record counts per archive file, to reveal gaps and spikes in the collection."""
    daily_counts = _count_records_per_file_day(
        Inputs(spark, input_dir, collection_dir)["posts"]
    )
    return daily_counts.dropna(subset="post_date").select(
        "file_name", "post_date", "n_records"
    )


def inspect_archive(
    spark: SparkSession, input_dir: str, collection_dir: str | None = None
) -> DataFrame:
    """Return record count, time range and active days per JSON file, including empty files."""
    inputs = Inputs(spark, input_dir, collection_dir)
    file_stats = (
        _count_records_per_file_day(inputs["posts"])
        .groupBy("file_name")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.min("oldest").alias("oldest"),
            F.max("newest").alias("newest"),
            F.count("post_date").alias("active_days"),
        )
    )
    files = (
        inputs["archive_files"]
        .select("file_name")
        .filter(F.col("file_name").endswith(".json"))
    )
    return files.join(file_stats, "file_name", "left").fillna(
        {"n_records": 0, "active_days": 0}
    )


def archive_index(
    spark: SparkSession, input_dir: str, collection_dir: str | None = None
) -> DataFrame:
    """Return each file's account and period, and whether it is current or empty.

    Account and period are null for non-archive files. A file is current if its name still matches
    a roster entry's account, username, surname and first name.
    """
    inputs = Inputs(spark, input_dir, collection_dir)
    files = inputs["archive_files"].withColumn("account", archive_account("file_name"))
    is_archive = F.col("account").isNotNull()
    files = files.withColumns(
        {
            "period": F.when(is_archive, archive_period("file_name")),
            "owner": F.when(
                is_archive, F.regexp_replace("file_name", r"__\d{4}\.json\z", "")
            ),
        }
    )
    owner_columns = ("id_twitter", "username", "nom", "prenom")
    owner_key = F.concat_ws(
        "__", *(F.expr(f"coalesce(string({name}), '')") for name in owner_columns)
    )
    owners = inputs["candidats"].select(owner_key.alias("owner"))
    files = with_membership_flag(files, owners, "is_current", ["file_name"])
    files = with_membership_flag(
        files, inputs["posts"].select("file_name"), "is_used", ["file_name"]
    )
    return files.selectExpr(
        "file_name", "account", "period", "is_current", "NOT is_used AS is_empty"
    )

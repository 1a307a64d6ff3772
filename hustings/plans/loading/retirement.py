"""Report the changes made by a full refresh and reclaim storage from superseded loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.frames import create_local_df, union_all
from hustings.plans.collection.runs import collect
from hustings.plans.loading.database import (
    TABLES,
    open_database,
    load,
    count_table_rows,
)
from hustings.plans.tags.dictionary import join_tag_dictionary
from hustings.sources.inputs import Inputs
from hustings.sources.stages import run_stages
from hustings.sources.tables import TableSet
from hustings.sources.workspace import new_shared_path

_CHANGE_COUNT_CONDITIONS = {
    "rows_before": "before IS NOT NULL",
    "n_added": "before IS NULL",
    "n_removed": "after IS NULL",
    "n_changed": "before != after",
}


def count_load_changes(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``rows_before``, ``n_added``, ``n_removed`` and ``n_changed`` per non-empty table.

    Rows are matched on their first column. Tag ids are reassigned on every load, so tags are
    matched on their text instead. Only keys and SHA-256 hashes are shuffled, never the post text.
    """
    hashes_df = _compute_row_hashes(before, "before").unionByName(
        _compute_row_hashes(after, "after"), True
    )
    # Each key occurs at most once per load, so partial aggregation would only add a needless sort.
    grouped = hashes_df.repartition("key", "table_name").groupBy("key", "table_name")
    matched_df = grouped.agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    count_exprs = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _CHANGE_COUNT_CONDITIONS.items()
    )
    return matched_df.groupBy("table_name").agg(*count_exprs)


def _compute_row_hashes(
    stored_tables: Mapping[str, DataFrame], hash_column: str
) -> DataFrame:
    tables = {
        **stored_tables,
        "tweets_tags": join_tag_dictionary(
            stored_tables["tweets_tags"], stored_tables["tags"]
        ),
    }

    def hash_table_rows(name: str) -> DataFrame:
        df = tables[name].drop("tag_id")
        key_columns = df.columns if name == "tweets_tags" else df.columns[:1]
        row_hash = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
        return df.select(
            F.lit(name).alias("table_name"),
            F.concat_ws(" ", *key_columns).alias("key"),
            # Rows with only key columns can be added or removed but never updated, so skip the hash.
            (F.lit(b"") if key_columns == df.columns else row_hash).alias(hash_column),
        )

    return union_all(map(hash_table_rows, TABLES))


def retire_old_loads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, keep: int = 1
) -> DataFrame:
    """Collect and reload, report per-table changes, and retire all but the latest ``keep`` loads.

    If ``output_dir`` has no tables yet, an initial load runs from the current archive. An
    interrupted run leaves complete tables, and the next run resumes where it stopped.

    A job only deletes data it wrote itself, so a retired load is deleted only if this run created
    it. Older load directories are listed in ``output_dir/retired`` for the storage owner to remove.
    """
    if keep < 1:
        raise ValueError("the current load must be kept")
    output_dir = output_dir or new_shared_path(spark, "refresh")
    inputs = Inputs(spark, input_dir, output_dir)
    tables = open_database(spark, output_dir)
    changes_store, retired_store = (
        TableSet(spark, f"{output_dir}/{name}") for name in ("changes", "retired")
    )

    def compare_loads() -> None:
        changes_store.replace(
            {"changes": count_load_changes(tables.read(age=1), tables.read())}
        )

    def retire_loads() -> None:
        retired_store.replace(
            {"folders": create_local_df(spark, zip(tables.retire(keep)), "path string")}
        )

    if not tables.exists():
        load(inputs, tables)
    stages = {
        "collect": lambda: collect(inputs),
        "load": lambda: load(inputs, tables),
        "compare": compare_loads,
        "retire": retire_loads,
    }
    progress_path = f"{output_dir}/retire_old_loads"
    run_stages(
        spark,
        progress_path,
        stages,
        collect=inputs.archive.version,
        load=tables.version,
    )

    current_tables = tables.read()
    row_counts_df = count_table_rows(
        {name: current_tables[name] for name in TABLES}
    ).toDF("table_name", "rows_after")
    report_df = row_counts_df.join(
        changes_store.read()["changes"], "table_name", "left"
    ).fillna(0)
    return report_df.select(
        "table_name", "rows_before", "rows_after", *list(_CHANGE_COUNT_CONDITIONS)[1:]
    )

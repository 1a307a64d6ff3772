"""Validate input rows and quarantine those that a load rejects.

A row is rejected with the first reason that applies:

``invalid``
    a required value is missing, or a value is too long or unparseable;
``duplicate``
    an earlier row, rejected or not, has the same value for a unique key;
``orphan``
    a foreign key matches no accepted parent row, so rejections cascade to dependent rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.frames import run_concurrently, union_all
from hustings.operators.joins import skew_join, with_membership_flag
from hustings.plans.loading.posts import get_run_ordering
from hustings.plans.loading.rules import VALIDATION_RULES, ValidationRules
from hustings.sources.archive import find_archive_folder
from hustings.sources.delimited import MALFORMED_LINE
from hustings.sources.inputs import Inputs
from hustings.sources.tables import TableSet
from hustings.sources.workspace import (
    new_shared_path,
    materialize,
    materialize_partitioned,
)


@dataclass(frozen=True)
class ValidationResult:
    """An input's original rows plus a rejection ``reason``, which is null for accepted rows."""

    rules: ValidationRules
    rows: DataFrame

    def stored(self, *columns: str | Column) -> tuple[DataFrame, DataFrame]:
        """Materialize and return ``columns`` of the accepted rows and all columns of the rejected rows.

        The join between rows and reasons runs once, however often the results are read. The output
        is partitioned by ``reason``, so reading one result does not scan the other.
        """
        rejected_struct = F.when(F.col("reason").isNotNull(), F.struct("*")).alias(
            "refused"
        )
        result = replace(
            self,
            rows=materialize_partitioned(
                self.rows.select(*columns, rejected_struct, "reason"), "reason"
            ),
        )
        return result.accepted().drop("refused"), result.rejected().select("refused.*")

    def accepted(self) -> DataFrame:
        return self.rows.filter("reason IS NULL").drop("reason")

    def rejected(self) -> DataFrame:
        return self.rows.filter("reason IS NOT NULL")


def validate_inputs(inputs: Inputs) -> dict[str, ValidationResult]:
    """Validate the four reference lists and the posts.

    Validation shuffles only keys and flags. Results are joined back on the unique row identifier,
    so text columns are never shuffled by a potentially skewed key such as author or post id.
    """
    results: dict[str, ValidationResult] = {}
    parent_rules = [rules for rules in VALIDATION_RULES if not rules.foreign_keys]
    child_rules = [rules for rules in VALIDATION_RULES if rules.foreign_keys]
    for tier in (parent_rules, child_rules):
        tier_results = run_concurrently(
            partial(_validate_input, rules, inputs[rules.table], results)
            for rules in tier
        )
        results |= {result.rules.table: result for result in tier_results}
    return results


def _validate_input(
    rules: ValidationRules, rows: DataFrame, parents: Mapping[str, ValidationResult]
) -> ValidationResult:
    if MALFORMED_LINE in rows.columns and rules.identity != ("id",):
        required = rules.required + rules.identity
        unique = rules.unique + rules.identity
        rules = replace(rules, identity=("id",), required=required, unique=unique)
    keys_df = rows.select(
        *rules.identity,
        F.struct(*get_run_ordering(rows), *rules.identity).alias("place"),
        F.when(_is_invalid(rules, rows), "invalid").alias("reason"),
        *(rules.stored_value(name).alias(f"{name}_key") for name in rules.unique),
        *(rules.value(name).alias(f"{name}_key") for name in rules.foreign_keys),
    )
    validated = keys_df
    for name in rules.unique:
        validated = _reject_duplicates(
            validated, keys_df, f"{name}_key", rules.identity
        )
    for name, parent in rules.foreign_keys.items():
        parent_keys = (
            parents[parent.table]
            .accepted()
            .select(F.col(parent.column).alias(f"{name}_key"))
        )
        validated = _reject_orphans(validated, parent_keys, rules.identity)
    rejections = validated.filter(F.col("reason").isNotNull()).select(
        *rules.identity, "reason"
    )
    return ValidationResult(
        rules, rows.join(materialize(rejections), list(rules.identity), "left")
    )


def _is_invalid(rules: ValidationRules, rows: DataFrame) -> Column:
    violations = [
        *(rules.value(name).isNull() for name in rules.required),
        *(rules.length(name) > limit for name, limit in rules.max_lengths.items()),
        *(rules.is_unreadable(name) for name in rules.formats),
    ]
    if MALFORMED_LINE in rows.columns:
        violations.append(F.col(MALFORMED_LINE).isNotNull())
    return reduce(or_, violations)


def _reject_where(rows: DataFrame, condition: Column, reason: str) -> DataFrame:
    return rows.withColumn("reason", F.coalesce("reason", F.when(condition, reason)))


def _reject_duplicates(
    rows: DataFrame, keys_df: DataFrame, key_col: str, id_cols: tuple[str, ...]
) -> DataFrame:
    grouped = keys_df.dropna(subset=key_col).groupBy(key_col)
    key_stats = grouped.agg(
        F.min("place").alias("first"), F.count("*").alias("holders")
    )
    duplicate_keys = key_stats.filter(F.col("holders") > 1).select(key_col, "first")
    joined = skew_join(rows, duplicate_keys, [key_col], "left", id_cols)
    return _reject_where(joined, F.expr("place != first"), "duplicate").drop("first")


def _reject_orphans(
    rows: DataFrame, parent_keys: DataFrame, id_cols: tuple[str, ...]
) -> DataFrame:
    (key_col,) = parent_keys.columns
    flagged = with_membership_flag(rows, parent_keys, "is_known", id_cols)
    return _reject_where(
        flagged, F.col(key_col).isNotNull() & ~F.col("is_known"), "orphan"
    ).drop("is_known")


def quarantine_rows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    collection_dir: str | None = None,
) -> DataFrame:
    """Dry-run the load: store the rows it would reject and list them with their rejection reason."""
    store = TableSet(
        spark, f"{output_dir or new_shared_path(spark, 'quarantine')}/rejected"
    )
    results = validate_inputs(
        Inputs(
            spark, input_dir, collection_dir or find_archive_folder(spark, output_dir)
        )
    )
    store.replace({name: result.rejected() for name, result in results.items()})
    rejected = store.read()
    return union_all(
        rejected[rules.table].select(*rules.row_label(), "reason")
        for rules in VALIDATION_RULES
    )

"""Data quality reports that list every rule violation in the inputs, for the files' maintainers.

Each row is checked regardless of whether other rows pass. See ``quarantine`` for how a load
handles violations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.frames import union_all
from hustings.operators.joins import skew_join
from hustings.plans.loading.rules import (
    VALIDATION_RULES,
    ForeignKeyTarget,
    ValidationRules,
)
from hustings.sources.inputs import Inputs


def _build_violation(is_violated: Column, column: str, **details: Column) -> Column:
    fields = (detail.alias(name) for name, detail in details.items())
    return F.when(is_violated, F.struct(F.lit(column).alias("column_name"), *fields))


def _collect_row_violations(
    inputs: Inputs, build_checks: Callable[[ValidationRules], list[Column]]
) -> DataFrame:
    """Return one row per violation, scanning each input once and without a shuffle."""
    return union_all(
        inputs[rules.table].select(
            *rules.row_label(), F.inline(F.array_compact(F.array(checks)))
        )
        for rules in VALIDATION_RULES
        if (checks := build_checks(rules))
    )


def check_required_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report missing names, party codes and post ids, one row per missing value."""

    def build_checks(rules: ValidationRules) -> list[Column]:
        return [
            _build_violation(rules.value(column).isNull(), column)
            for column in rules.required
        ]

    return _collect_row_violations(Inputs(spark, input_dir), build_checks)


def check_text_lengths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report strings that exceed the maximum length of their target column."""

    def build_checks(rules: ValidationRules) -> list[Column]:
        return [
            _build_violation(
                length > limit, column, actual_length=length, max_length=F.lit(limit)
            )
            for column, limit in rules.max_lengths.items()
            for length in [rules.length(column)]
        ]

    return _collect_row_violations(Inputs(spark, input_dir), build_checks)


def check_formats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report strings that cannot be parsed as the expected date, boolean, number or timestamp."""

    def build_checks(rules: ValidationRules) -> list[Column]:
        return [
            _build_violation(
                rules.is_unreadable(column), column, bad_value=F.col(column)
            )
            for column in rules.formats
        ]

    return _collect_row_violations(Inputs(spark, input_dir), build_checks)


def check_unique_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate accounts, usernames, election dates and post ids, comparing raw values."""
    inputs = Inputs(spark, input_dir)

    def find_duplicates(rules: ValidationRules, column: str) -> DataFrame:
        values = inputs[rules.table].select(rules.value(column).alias("value")).dropna()
        duplicate_counts = values.groupBy("value").count().filter(F.col("count") > 1)
        return duplicate_counts.select(
            F.lit(rules.table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("value").cast("string").alias("key_value"),
            F.col("count").alias("n_rows"),
        )

    return union_all(
        find_duplicates(rules, column)
        for rules in VALIDATION_RULES
        for column in rules.unique
    )


def check_foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report posts and candidacies that reference an unknown account, person, election or party."""
    inputs = Inputs(spark, input_dir)

    def find_orphans(
        rules: ValidationRules, column: str, parent: ForeignKeyTarget
    ) -> DataFrame:
        child_keys = inputs[rules.table].select(
            *rules.identity, rules.value(column).alias("value")
        )
        parent_keys = (
            inputs[parent.table].select(F.col(parent.column).alias("value")).distinct()
        )
        non_null_keys = child_keys.dropna(subset="value")
        return skew_join(
            non_null_keys, parent_keys, ["value"], "left_anti", rules.identity
        ).select(
            *rules.row_label(),
            F.lit(column).alias("column_name"),
            F.col("value").cast("string").alias("missing_value"),
        )

    return union_all(
        find_orphans(rules, column, parent)
        for rules in VALIDATION_RULES
        for column, parent in rules.foreign_keys.items()
    )

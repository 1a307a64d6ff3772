"""Feature encoding: one-hot encode categorical columns and pass numeric columns through."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.frames import unpivot_columns, create_local_df
from hustings.operators.joins import skew_join
from hustings.operators.ordering import with_row_number
from hustings.plans.features.candidacies import candidacy_view
from hustings.plans.modelling.frame import (
    MODEL_INPUTS,
    TEST_YEAR,
    model_frame,
    filter_training_rows,
    add_split_and_label,
)
from hustings.sources.tables import KeyedTable
from hustings.sources.workspace import new_shared_path, materialize

CATEGORICAL_COLUMNS = ("nom_derniere_election", "sexe")

_ENCODING_SCHEMA = (
    "position int, feature_name string, source_column string, category string"
)


@dataclass(frozen=True)
class FeatureEncoding:
    """Feature vector layout: one-hot training categories, then the numeric columns in ``numbers``.

    ``table`` has each feature's ``position``, ``feature_name``, ``source_column`` and ``category``.
    The first category of each column is dropped and encodes as all zeros, as does any value unseen
    in training. ``column_indicators`` holds the number of one-hot features per categorical column.
    """

    table: DataFrame
    column_indicators: tuple[int, ...]
    numbers: tuple[str, ...]

    @classmethod
    def fit(
        cls, train_df: DataFrame, input_columns: Sequence[str] = MODEL_INPUTS
    ) -> FeatureEncoding:
        categories_df = (
            unpivot_columns(train_df, CATEGORICAL_COLUMNS, "{}")
            .toDF("source_column", "category")
            .distinct()
        )
        sort_columns = ["source_column", F.col("category").asc_nulls_last()]
        indexed_df = with_row_number(categories_df, sort_columns, "place")
        column_spans = (
            indexed_df.groupBy("source_column")
            .agg(F.min("place"), F.count("*"))
            .collect()
        )
        first_indices = [first_index for _, first_index, _ in column_spans]
        n_dropped = sum(
            (F.col("place") > first_index).cast("int") for first_index in first_indices
        )
        indicators_df = indexed_df.filter(~F.col("place").isin(first_indices)).select(
            (F.col("place") - 1 - n_dropped).cast("int").alias("position"),
            F.expr(
                "concat(source_column, '_', coalesce(category, 'nan')) AS feature_name"
            ),
            "source_column",
            "category",
        )
        feature_counts = {column: count - 1 for column, _, count in column_spans}
        numeric_columns = tuple(
            column
            for column in sorted(input_columns)
            if column not in CATEGORICAL_COLUMNS
        )
        numeric_rows = [
            (position, name, name, None)
            for position, name in enumerate(
                numeric_columns, sum(feature_counts.values())
            )
        ]
        encoding_df = indicators_df.union(
            create_local_df(train_df.sparkSession, numeric_rows, _ENCODING_SCHEMA)
        )
        return cls(
            materialize(encoding_df),
            tuple(feature_counts.get(name, 0) for name in CATEGORICAL_COLUMNS),
            numeric_columns,
        )

    @classmethod
    def from_table(cls, encoding_df: DataFrame) -> FeatureEncoding:
        column_spans = (
            encoding_df.groupBy("source_column")
            .agg(F.min("position"), F.count("*"))
            .collect()
        )
        feature_counts = {
            column: count
            for column, _, count in sorted(column_spans, key=lambda span: span[1])
        }
        numeric_columns = tuple(
            column for column in feature_counts if column not in CATEGORICAL_COLUMNS
        )
        return cls(
            encoding_df,
            tuple(feature_counts.get(name, 0) for name in CATEGORICAL_COLUMNS),
            numeric_columns,
        )

    def __len__(self) -> int:
        return sum(self.column_indicators) + len(self.numbers)

    def encode_sparsely(self, df: DataFrame) -> DataFrame:
        """Add ``numbers`` (numeric values) and ``indicators`` (one-hot index per categorical column).

        Row size is independent of category cardinality. Missing entries are null.
        """
        joined_df = df
        for column in CATEGORICAL_COLUMNS:
            positions_df = self.table.filter(F.col("source_column") == column).select(
                _to_null_safe_key("category").alias("_category"),
                F.col("position").alias(f"_{column}"),
            )
            joined_df = joined_df.withColumn("_category", _to_null_safe_key(column))
            joined_df = skew_join(
                joined_df, positions_df, ["_category"], "left", ["candidacy_id"]
            )
        indicators_sql = ", ".join(f"_{column}" for column in CATEGORICAL_COLUMNS)
        numbers_sql = ", ".join(f"double({name})" for name in self.numbers)
        return joined_df.selectExpr(
            *df.columns,
            f"array({indicators_sql}) AS indicators",
            f"CAST(array({numbers_sql}) AS array<double>) AS numbers",
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``features``, a dense array of doubles with nulls for missing numeric values."""
        zeros_sql = f"array_repeat(0, {sum(self.column_indicators)})"
        is_set_sql = "array_contains(indicators, place) IS TRUE"
        features_sql = f"concat(transform({zeros_sql}, (_, place) -> double({is_set_sql})), numbers)"
        return self.encode_sparsely(df).selectExpr(
            *df.columns, f"{features_sql} AS features"
        )


def _to_null_safe_key(column: str) -> Column:
    """Convert a categorical column to a null-safe join key, so that null matches null."""
    return F.coalesce(F.concat(F.lit("="), column), F.lit(""))


def _fit_encoding(
    spark: SparkSession, input_dir: str, test_year: int
) -> FeatureEncoding:
    """Fit the encoding without reading posts, as all categories come from the reference tables."""
    candidacies_df = add_split_and_label(candidacy_view(spark, input_dir), test_year)
    return FeatureEncoding.fit(filter_training_rows(candidacies_df))


def fit_categories(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Fit the encoding on the training rows, then store and return its feature layout.

    Pass the result to :meth:`FeatureEncoding.from_table` to encode other rows.
    """
    store = KeyedTable(
        spark, f"{output_dir or new_shared_path(spark, 'model')}/encoding", ["position"]
    )
    store.replace(_fit_encoding(spark, input_dir, test_year).table)
    return store.read()


def encode_features(
    spark: SparkSession, input_dir: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Encode training and test rows as numeric arrays, using the training categories."""
    encoded_df = _fit_encoding(spark, input_dir, test_year).encode(
        model_frame(spark, input_dir, test_year)
    )
    return encoded_df.select("candidacy_id", "split", "label", "features")


def encoded_input_profile(
    spark: SparkSession, input_dir: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Profile each encoded feature's null count and range per split, as a pre-training check.

    This reveals features that are constant in one split, such as a party that no longer runs.
    """
    encoding = _fit_encoding(spark, input_dir, test_year)
    encoded_df = encoding.encode(model_frame(spark, input_dir, test_year))
    exploded_df = encoded_df.select(
        "split", F.posexplode("features").alias("position", "value")
    )
    aggregations = {
        "n_rows": F.count("*"),
        "n_missing": F.count_if(F.isnull("value")),
        "minimum": F.min("value"),
        "maximum": F.max("value"),
    }
    profile_df = exploded_df.groupBy("split", "position").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    named_profile_df = profile_df.join(encoding.table, "position")
    return named_profile_df.select("split", "position", "feature_name", *aggregations)

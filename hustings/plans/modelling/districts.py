"""Final forecasts: the winner of each district and the seat count of each party."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.copies import keep_first
from hustings.operators.joins import skew_join
from hustings.plans.features.table import build_features
from hustings.plans.modelling.frame import TEST_YEAR
from hustings.plans.modelling.models import forecast
from hustings.sources.workspace import checkpoint_rows

DISTRICT_COLUMN = "code_circonscription"


def get_district_favourites(scored_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each district's highest-``probability`` candidacy, breaking ties by lowest id.

    The result includes the district's ``n_candidacies`` and any ``extra_aggs``.
    """
    return keep_first(
        scored_df.withColumn("place", -F.col("probability")),
        [DISTRICT_COLUMN],
        ["place", "candidacy_id"],
        ["candidacy_id", "probability", "label"],
        F.count("*").alias("n_candidacies"),
        *extra_aggs,
    )


def forecast_party_seats(scored_df: DataFrame) -> DataFrame:
    """Return each party's number of district favourites, expected seats and actual seats won.

    Each district's seat is split among its candidacies in proportion to ``probability``, or evenly
    if all are zero. Shares are summed as decimals so that totals do not depend on row order.
    """
    districts_df = get_district_favourites(
        scored_df, F.expr("sum(CAST(probability AS decimal(16, 15))) AS total")
    )
    districts_df = districts_df.selectExpr(
        DISTRICT_COLUMN, "candidacy_id AS favourite", "n_candidacies AS n", "total"
    )
    seat_share_sql = "coalesce(try_divide(probability, total), 1 / n)"
    return (
        skew_join(scored_df, districts_df, [DISTRICT_COLUMN], "inner", ["candidacy_id"])
        .groupBy("nom_derniere_election")
        .agg(
            F.expr("count(*) AS n_candidacies"),
            F.expr("count_if(candidacy_id = favourite) AS n_favourites"),
            F.expr(
                f"double(sum(CAST({seat_share_sql} AS decimal(28, 15)))) AS expected_seats"
            ),
            F.expr("count_if(label = 1) AS n_won"),
        )
    )


def _score_district_candidacies(
    spark: SparkSession, input_dir: str, test_year: int
) -> DataFrame:
    scored_df = forecast(
        build_features(spark, input_dir, DISTRICT_COLUMN), test_year, DISTRICT_COLUMN
    )
    return scored_df.dropna(subset=DISTRICT_COLUMN).select(
        DISTRICT_COLUMN, "candidacy_id", "nom_derniere_election", "probability", "label"
    )


def predict_district_winners(
    spark: SparkSession, input_dir: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Predict each district's winner with a random forest trained on the other years.

    Every district gets exactly one winner, even if no candidacy's probability exceeds 0.5.
    """
    favourites_df = get_district_favourites(
        _score_district_candidacies(spark, input_dir, test_year)
    )
    return favourites_df.select(
        DISTRICT_COLUMN, "n_candidacies", "candidacy_id", "probability", "label"
    )


def party_seat_forecast(
    spark: SparkSession, input_dir: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Forecast each party's expected seats in parliament, alongside the seats it actually won.

    Counting only favourites would give no seats to a party that is a close second everywhere.
    """
    return forecast_party_seats(
        checkpoint_rows(_score_district_candidacies(spark, input_dir, test_year))
    )

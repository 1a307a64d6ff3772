"""The end-to-end pipeline as one resumable job: collect, load, extract, predict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hustings.plans.collection.runs import collect
from hustings.plans.features.table import build_features, get_feature_export
from hustings.plans.loading.database import open_database, load
from hustings.plans.modelling.frame import TEST_YEAR
from hustings.plans.modelling.models import forecast
from hustings.sources.inputs import Inputs
from hustings.sources.stages import run_stages
from hustings.sources.tables import KeyedTable
from hustings.sources.workspace import new_shared_path

PREDICTION_COLUMNS = (
    "candidacy_id",
    "id_candidat",
    "nb_tweets_elec_period",
    "sum_likes_reserve_period",
    "label",
    "probability",
    "prediction",
)


def refresh_end_to_end(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Archive the landed posts, reload the tables, export the features and refresh the forecast.

    Each stage reads the previous stage's output from ``output_dir``. An interrupted run resumes
    after its last completed stage; once all four complete, the next run starts from the beginning.
    """
    output_dir = output_dir or new_shared_path(spark, "refresh")
    inputs = Inputs(spark, input_dir, output_dir)
    features_table = get_feature_export(spark, output_dir)
    predictions_table = KeyedTable(spark, f"{output_dir}/predictions", ["candidacy_id"])

    def predict() -> None:
        scored_df = forecast(features_table.read(), test_year, "id_candidat")
        predictions_table.replace(scored_df.select(*PREDICTION_COLUMNS))

    stages = {
        "collect": lambda: collect(inputs),
        "load": lambda: load(inputs, open_database(spark, output_dir)),
        "extract": lambda: features_table.replace(build_features(spark, output_dir)),
        "predict": predict,
    }
    run_stages(spark, f"{output_dir}/refresh", stages, collect=inputs.archive.version)
    return predictions_table.read()

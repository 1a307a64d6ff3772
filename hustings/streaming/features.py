"""Streaming jobs that incrementally update post aggregates and forecasts."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hustings.operators.frames import create_local_df
from hustings.operators.joins import skew_join
from hustings.plans.features.candidacies import CAMPAIGN_KEY, join_candidacies
from hustings.plans.features.incremental import AggregateStore
from hustings.plans.features.table import AGGREGATE_COLUMNS
from hustings.plans.loading.typed import TypedTables
from hustings.plans.modelling.frame import (
    PERSONAL_INPUTS,
    TEST_YEAR,
    prepare_model_frame,
    filter_training_rows,
)
from hustings.plans.modelling.models import Learner, Model
from hustings.plans.modelling.settings import DEFAULT_FOREST
from hustings.sources.inputs import Inputs
from hustings.sources.schemas import INPUT_SCHEMAS, to_ddl
from hustings.sources.tables import KeyedTable, TableSet
from hustings.sources.workspace import checkpoint_rows, new_shared_path, materialize
from hustings.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_AGGREGATES_STRUCT_SQL = f"struct({', '.join(AGGREGATE_COLUMNS)})"
_REPORTED_AGGREGATES = ("nb_tweets_elec_period", "sum_likes_elec_period")
# Columns retained from the initial forecast, so that it can be rescored and compared.
_BASELINE_COLUMNS = (
    "candidacy_id",
    *CAMPAIGN_KEY,
    *PERSONAL_INPUTS,
    "original",
    "probability_before",
)


def stream_window_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the 42 aggregates per person and election as archive records arrive.

    The four reference tables are treated as static. Each batch recomputes only the affected days.
    """
    inputs = Inputs(spark, input_dir)
    reference_tables = TypedTables(spark, input_dir)
    aggregates = AggregateStore(
        spark, reference_tables, output_dir or new_shared_path(spark, "aggregates")
    )
    aggregates.start_from(create_local_df(spark, [], to_ddl(INPUT_SCHEMAS["posts"])))

    def process_batch(batch: DataFrame) -> None:
        aggregates.apply(aggregates.update_for_records(batch))

    if feed := inputs.post_feed(pace.files_per_batch):
        feed.deliver_hidden(process_batch)
        run_stream(
            feed.files, aggregates.table, pace, partial(feed.deliver, process_batch)
        )
    else:
        run_stream(
            inputs.stream("posts", pace.files_per_batch),
            aggregates.table,
            pace,
            process_batch,
        )
    return aggregates.read()


def stream_rescore_candidates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    test_year: int = TEST_YEAR,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the test year's win probabilities as fetched posts arrive.

    A random forest is trained once on the archive, saved, and reloaded on restart. Each batch
    rescores the candidacies of the affected accounts. Returns each candidacy's probability before
    and after, and a ``changed`` flag that is true if any of its aggregates changed.
    """
    inputs = Inputs(spark, input_dir)
    reference_tables = TypedTables(spark, input_dir)
    output_dir = output_dir or new_shared_path(spark, "rescoring")
    aggregates = AggregateStore(spark, reference_tables, f"{output_dir}/rescoring")
    model_store = TableSet(spark, f"{output_dir}/rescoring/model")
    forecasts = KeyedTable(
        spark,
        f"{output_dir}/rescoring/forecasts",
        ["candidacy_id"],
        sorted_by="id_candidat",
    )
    aggregates.start_from(inputs["posts"])
    if forecasts.exists():
        model = Model.load(model_store)
    else:
        candidacies = join_candidacies(reference_tables)
        features = skew_join(
            candidacies, aggregates.read(), CAMPAIGN_KEY, "inner", ["candidacy_id"]
        )
        model_df = prepare_model_frame(features, *CAMPAIGN_KEY, test_year=test_year)
        model = _initialize_forecast(model_df, model_store, forecasts)

    def process_batch(batch: DataFrame) -> None:
        update = aggregates.update_for_fetch(batch)
        update = replace(update, aggregates=materialize(update.aggregates))
        baseline = forecasts.around(update.aggregates).select(*_BASELINE_COLUMNS)
        affected = skew_join(
            baseline, update.aggregates, CAMPAIGN_KEY, "inner", ["candidacy_id"]
        )
        forecasts.upsert(
            _select_forecast_columns(model.predict(checkpoint_rows(affected)))
        )
        aggregates.apply(update)

    run_stream(
        inputs.stream("fetched_posts", pace.files_per_batch),
        forecasts,
        pace,
        process_batch,
    )
    return forecasts.read().select(
        "candidacy_id",
        *_REPORTED_AGGREGATES,
        "changed",
        "probability_before",
        "probability_after",
    )


def _initialize_forecast(
    model_df: DataFrame, model_store: TableSet, forecasts: KeyedTable
) -> Model:
    model_df = checkpoint_rows(model_df)
    if model_store.exists():
        model = Model.load(model_store)
    else:
        model = Learner(filter_training_rows(model_df)).fit(DEFAULT_FOREST)
        model.save(model_store)
    predictions = model.predict(model_df.filter("split = 'test'")).selectExpr(
        "*",
        f"{_AGGREGATES_STRUCT_SQL} AS original",
        "probability AS probability_before",
    )
    forecasts.replace(_select_forecast_columns(predictions))
    return model


def _select_forecast_columns(predictions: DataFrame) -> DataFrame:
    return predictions.selectExpr(
        *_BASELINE_COLUMNS,
        *_REPORTED_AGGREGATES,
        f"{_AGGREGATES_STRUCT_SQL} != original AS changed",
        "probability AS probability_after",
    )

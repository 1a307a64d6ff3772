"""The wide feature table: 17 candidacy columns and 42 post aggregates."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hustings.operators.joins import skew_join
from hustings.plans.features.candidacies import (
    CANDIDACY_SCHEMA,
    get_distinct_campaigns,
    join_candidacies,
)
from hustings.plans.features.concerns import get_posts_with_concern_flags
from hustings.plans.features.windows import (
    ACCOUNT_ELECTION_KEY,
    WINDOWS,
    PostWindow,
    compute_long_format_stats,
    compute_window_totals,
    get_covered_years,
)
from hustings.plans.loading.posts import COUNTERS
from hustings.plans.loading.typed import TypedTables
from hustings.sources.archive import find_archive_folder
from hustings.sources.delimited import CsvExport
from hustings.sources.workspace import new_shared_path

FEATURE_COUNTERS = {metric: COUNTERS[metric] for metric in ("likes", "retweets")}
# Post columns required by the aggregates, in addition to the concern flags.
FACT_COLUMNS = ("author_id", "publication_date", *FEATURE_COUNTERS.values())


class AggregateSpec(NamedTuple):
    """A feature column's name, data type and SQL expression over the window totals."""

    name: str
    kind: str
    formula: str


def _iter_aggregate_specs() -> Iterator[AggregateSpec]:
    for window in WINDOWS:
        yield AggregateSpec(
            f"nb_tweets_{window.name}", "bigint", f"posts_{window.name}"
        )
    for metric in FEATURE_COUNTERS:
        for window in WINDOWS:
            suffix = f"{metric}_{window.name}"
            yield AggregateSpec(f"sum_{suffix}", "bigint", f"sum_{suffix}")
            yield AggregateSpec(f"max_{suffix}", "int", f"max_{suffix}")
            yield AggregateSpec(
                f"avg_{suffix}",
                "double",
                f"round(try_divide(sum_{suffix}, n_{suffix}))",
            )


AGGREGATE_COLUMNS = tuple(spec.name for spec in _iter_aggregate_specs())
FEATURE_SCHEMA = CANDIDACY_SCHEMA | {
    spec.name: spec.kind for spec in _iter_aggregate_specs()
}


def add_aggregates(df: DataFrame, posts: DataFrame, elections: DataFrame) -> DataFrame:
    """Add the 42 aggregates by ``id_twitter`` and ``annee_election``, using 0 if there are no posts.

    The first column of ``df`` should identify its rows, as it is used for the skew join.
    """
    return join_aggregates_from_totals(
        df, compute_window_totals(posts, elections, WINDOWS, FEATURE_COUNTERS), "left"
    )


def join_aggregates_from_totals(
    df: DataFrame, totals: DataFrame, how: str
) -> DataFrame:
    """Join ``df`` to the window ``totals`` and derive the 42 aggregates from them."""
    joined = skew_join(df, totals, ACCOUNT_ELECTION_KEY, how, df.columns[:1])
    feature_exprs = (
        f"coalesce({formula}, 0) AS {name}"
        for name, _, formula in _iter_aggregate_specs()
    )
    return joined.selectExpr(*df.columns, *feature_exprs)


def add_post_features(candidacies: DataFrame, tables: TypedTables) -> DataFrame:
    """Add the 42 aggregates computed from the posts in ``tables``."""
    posts = get_posts_with_concern_flags(
        tables, *FACT_COLUMNS, years=get_covered_years(tables.elections)
    )
    return add_aggregates(candidacies, posts, tables.elections)


def build_features(
    spark: SparkSession, folder: str, *further: str, collection_dir: str | None = None
) -> DataFrame:
    """Build the feature table from raw inputs or loaded tables, adding ``further`` candidacy columns."""
    tables = TypedTables(spark, folder, collection_dir)
    return add_post_features(join_candidacies(tables, *further), tables)


def get_feature_export(spark: SparkSession, folder: str) -> CsvExport:
    """Return the ``;``-delimited CSV export of the feature table in an extraction's output folder."""
    return CsvExport(spark, f"{folder}/feature_table", FEATURE_SCHEMA, ";")


def load_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported feature table if it exists, otherwise build it from the data in ``folder``."""
    export = get_feature_export(spark, folder)
    return export.read() if export.exists() else build_features(spark, folder)


def extract_feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    collection_dir: str | None = None,
) -> DataFrame:
    """Export every candidacy with its post counts, likes and reposts by time window and concern.

    ``input_dir`` contains raw inputs or loaded tables. Raw inputs include the posts collected into
    ``collection_dir``, which defaults to the output or input folder. Writes ``;``-delimited CSV
    files to ``output_dir/feature_table`` and returns the data read back from them.
    """
    export = get_feature_export(spark, output_dir or new_shared_path(spark, "features"))
    collection_dir = collection_dir or find_archive_folder(spark, output_dir)
    export.replace(build_features(spark, input_dir, collection_dir=collection_dir))
    return export.read()


def window_features_long(
    spark: SparkSession,
    input_dir: str,
    windows: Sequence[PostWindow] = WINDOWS,
    counters: Mapping[str, str] = COUNTERS,
) -> DataFrame:
    """Return count, sum, max and mean in long format, one row per campaign, window and counter."""
    tables = TypedTables(spark, input_dir)
    columns = dict.fromkeys([*FACT_COLUMNS, *COUNTERS.values(), *counters.values()])
    campaigns = get_distinct_campaigns(join_candidacies(tables))
    posts = get_posts_with_concern_flags(
        tables, *columns, years=get_covered_years(tables.elections, windows)
    )
    return compute_long_format_stats(
        campaigns, posts, tables.elections, windows, counters
    )

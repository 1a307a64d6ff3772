"""Single-pass post aggregation by account and election, for arbitrary windows and counters.

Posts are never joined to candidates. They are joined only to the small elections table and then
partially aggregated per account within each task, so a high-volume account shuffles one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.dates import years_spanned
from hustings.operators.joins import skew_join
from hustings.plans.features.concerns import CONCERN_FLAGS

# Length of the official campaign period, in days before election day.
CAMPAIGN_DAYS = 21
ACCOUNT_ELECTION_KEY = ("id_twitter", "annee_election")


@dataclass(frozen=True)
class PostWindow:
    """A named filter on posts, relative to an election.

    ``condition`` is a SQL predicate over a post's date, counters, concern flags,
    ``in_election_year`` and ``days_before`` (days until election day). ``reach`` is the lookback in
    days from election day, needed when the window can extend outside the election year.
    """

    name: str
    condition: str
    reach: int = 0

    @classmethod
    def election_year(cls, name: str) -> PostWindow:
        return cls(name, "in_election_year")

    @classmethod
    def before_poll(cls, name: str, days: int) -> PostWindow:
        """Create a window from ``days`` days before the election through election day, inclusive."""
        return cls(name, f"days_before BETWEEN 0 AND {days}", reach=days)

    @classmethod
    def concern(cls, name: str, rank: int) -> PostWindow:
        """Create a window of election-year posts about the voters' first, second or third concern."""
        return cls(name, f"in_election_year AND {CONCERN_FLAGS[rank]}")


TIME_WINDOWS = (
    PostWindow.election_year("elec_period"),
    PostWindow.before_poll("reserve_period", CAMPAIGN_DAYS),
    PostWindow.before_poll("last_week", 7),
)
CONCERN_WINDOWS = (
    PostWindow.concern("1st_concern", 1),
    PostWindow.concern("2nd_concern", 2),
    PostWindow.concern("3rd_concern", 3),
)
WINDOWS = TIME_WINDOWS + CONCERN_WINDOWS


def get_covered_years(
    elections: DataFrame, windows: Sequence[PostWindow] = WINDOWS
) -> DataFrame:
    """Return the calendar years whose posts can fall into any of the ``windows``."""
    return _build_election_calendar(
        elections, max(window.reach for window in windows)
    ).select("_year")


def _build_election_calendar(elections: DataFrame, lookback_days: int) -> DataFrame:
    date_col = "date_premier_tour"
    years = F.array_union(
        F.array("annee"), years_spanned(f"{date_col} - {lookback_days}", date_col)
    )
    return elections.select(F.explode(years).alias("_year"), "annee", date_col)


def join_posts_to_elections(
    posts: DataFrame, elections: DataFrame, lookback_days: int, id_col: str = "tweet_id"
) -> DataFrame:
    """Join each post to every election in the same year or up to ``lookback_days`` days after it.

    Adds ``id_twitter``, ``annee_election``, ``in_election_year`` and ``days_before``. ``id_col``
    names the column that identifies a post.
    """
    calendar = _build_election_calendar(elections, lookback_days)
    posts_with_year = posts.dropna(subset="author_id").selectExpr(
        "*", "bigint(year(publication_date)) AS _year"
    )
    joined = skew_join(
        posts_with_year, calendar, ["_year"], "inner", [id_col]
    ).selectExpr(
        "*",
        "author_id AS id_twitter",
        "annee AS annee_election",
        "_year = annee AS in_election_year",
        "datediff(date_premier_tour, publication_date) AS days_before",
    )
    return joined.filter(
        f"in_election_year OR days_before BETWEEN 0 AND {lookback_days}"
    )


def compute_window_totals(
    posts: DataFrame,
    elections: DataFrame,
    windows: Sequence[PostWindow],
    counters: Mapping[str, str],
    *extra_keys: str,
) -> DataFrame:
    """Compute the base totals for all statistics, grouped by account, election and ``extra_keys``.

    ``counters`` maps metric names to columns. The result has ``posts_W`` for each window W, and
    ``n_M_W``, ``sum_M_W`` and ``max_M_W`` over the non-null values of each metric M.
    """
    agg_exprs = []
    for window in windows:
        filter_clause = f"FILTER (WHERE {window.condition})"
        agg_exprs.append(f"count(*) {filter_clause} AS `posts_{window.name}`")
        agg_exprs += [
            f"{agg_func}({column}) {filter_clause} AS `{prefix}_{metric}_{window.name}`"
            for metric, column in counters.items()
            for prefix, agg_func in (("n", "count"), ("sum", "sum"), ("max", "max"))
        ]
    joined = join_posts_to_elections(
        posts, elections, max(window.reach for window in windows)
    )
    return joined.groupBy(*ACCOUNT_ELECTION_KEY, *extra_keys).agg(
        *map(F.expr, agg_exprs)
    )


def roll_up_window_totals(partial_totals: DataFrame, *extra_keys: str) -> DataFrame:
    """Roll up :func:`compute_window_totals` output over ``extra_keys`` to account and election level."""
    total_cols = partial_totals.drop(*ACCOUNT_ELECTION_KEY, *extra_keys).columns
    agg_exprs = (
        f"{'max' if c.startswith('max_') else 'sum'}(`{c}`) AS `{c}`"
        for c in total_cols
    )
    return partial_totals.groupBy(*ACCOUNT_ELECTION_KEY).agg(*map(F.expr, agg_exprs))


def compute_long_format_stats(
    campaigns: DataFrame,
    posts: DataFrame,
    elections: DataFrame,
    windows: Sequence[PostWindow],
    counters: Mapping[str, str],
) -> DataFrame:
    """Return one row of statistics per campaign, window and metric, omitting windows with no posts."""
    totals = compute_window_totals(posts, elections, windows, counters)
    stat_structs = (
        F.struct(
            F.lit(window.name).alias("window_name"),
            F.lit(metric).alias("metric"),
            F.expr(f"`posts_{window.name}` AS n_posts"),
            F.expr(f"`n_{suffix}` AS n_values"),
            F.expr(f"`sum_{suffix}` AS total"),
            F.expr(f"`max_{suffix}` AS maximum"),
        )
        for window in windows
        for metric in counters
        for suffix in [f"{metric}_{window.name}"]
    )
    campaign_totals = skew_join(
        campaigns, totals, ACCOUNT_ELECTION_KEY, "inner", ["id_candidat"]
    )
    long_df = campaign_totals.select(
        "id_candidat", "annee_election", F.inline(F.array(*stat_structs))
    )
    return long_df.filter("n_posts > 0").withColumn(
        "mean", F.try_divide("total", "n_values")
    )

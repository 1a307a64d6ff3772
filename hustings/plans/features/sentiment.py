"""Campaign sentiment metrics, computed from the polarity scores in the legacy post files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.plans.features.candidacies import (
    CAMPAIGN_KEY,
    get_distinct_campaigns,
    join_candidacies,
)
from hustings.plans.features.windows import ACCOUNT_ELECTION_KEY
from hustings.plans.loading.posts import (
    normalize_archived_posts,
    deduplicate_archived_posts,
)
from hustings.plans.loading.typed import TypedTables
from hustings.sources.inputs import Inputs

_SENTIMENT_AGG_EXPRS = {
    "n_posts": "count(*)",
    "n_scored": "count(polarity)",
    "n_positive": "count_if(polarity > 0)",
    "n_negative": "count_if(polarity < 0)",
    "mean_polarity": "avg(polarity)",
}


def campaign_sentiment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the sentiment scores of each candidate's posts in the election year.

    Returns one row per candidate and election with a post in the legacy files. Compare ``n_scored``
    with ``n_posts`` to see how many posts the mean covers. Non-finite scores are treated as null.
    """
    legacy_files = Inputs(spark, input_dir).parsed_legacy_files()
    normalized_posts = normalize_archived_posts(legacy_files.records())
    posts = deduplicate_archived_posts(
        normalized_posts, ["author_id", "publication_date", "polarity"]
    ).selectExpr(
        "author_id AS id_twitter",
        "bigint(year(publication_date)) AS annee_election",
        "IF(abs(polarity) < double('inf'), polarity, NULL) AS polarity",
    )
    sentiment_stats = posts.groupBy(*ACCOUNT_ELECTION_KEY).agg(
        *(
            F.expr(f"{agg_expr} AS {name}")
            for name, agg_expr in _SENTIMENT_AGG_EXPRS.items()
        )
    )
    campaigns = get_distinct_campaigns(join_candidacies(TypedTables(spark, input_dir)))
    scored_campaigns = skew_join(
        campaigns, sentiment_stats, ACCOUNT_ELECTION_KEY, "inner", CAMPAIGN_KEY
    )
    return scored_campaigns.select(*CAMPAIGN_KEY, *_SENTIMENT_AGG_EXPRS)

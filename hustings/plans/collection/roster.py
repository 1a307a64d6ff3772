"""Roster queries for collection: which people have an account and which periods to collect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.operators.ordering import with_row_number
from hustings.plans.loading.lists import get_roster_accounts, parse_list
from hustings.sources.inputs import Inputs

# A target is one account's posts in one period: the unit of collection and archiving.
TARGET_KEY = ("account", "period")
BATCH_SIZE = 1000


def filter_roster_targets(roster: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the distinct targets whose account is on the roster."""
    distinct_targets = targets.select(*TARGET_KEY).distinct()
    return skew_join(
        distinct_targets,
        get_roster_accounts(roster),
        ["account"],
        "left_semi",
        ["period"],
    )


def assign_batches(roster: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Assign each account holder a 1-based ``position`` in roster order and a 1-based ``batch``."""
    account_holders = roster.selectExpr("id AS id_candidat", "id_twitter").dropna()
    numbered = with_row_number(account_holders, ["id_candidat"], "position")
    return numbered.withColumn("batch", F.expr(f"(position - 1) DIV {size} + 1"))


def find_untargeted_people(roster: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the people whose account is not in the target list of any period."""
    people = parse_list("candidats", roster).dropna(subset="id_twitter")
    target_accounts = targets.selectExpr("account AS id_twitter").distinct()
    untargeted = skew_join(people, target_accounts, ["id_twitter"], "left_anti", ["id"])
    return untargeted.selectExpr(
        "id AS id_candidat", "id_twitter", "username", "prenom", "nom"
    )


def roster_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row with counts of people, accounts, targets, and targets not on the roster."""
    inputs = Inputs(spark, input_dir)
    people = inputs["candidats"].selectExpr(
        "id_twitter AS account", "true AS is_person"
    )
    targets = inputs["collection_targets"].select(*TARGET_KEY).distinct()
    account_counts = (
        people.unionByName(targets.selectExpr("account", "false AS is_person"))
        .groupBy("account")
        .agg(
            F.expr("count_if(is_person) AS people"),
            F.expr("count_if(NOT is_person) AS targets"),
        )
    )
    return account_counts.selectExpr(
        "sum(people) AS n_people",
        "sum(people) FILTER (WHERE account IS NOT NULL) AS n_with_account",
        "count(account) FILTER (WHERE people > 0) AS n_accounts",
        "sum(targets) FILTER (WHERE people > 0) AS n_targets",
        "sum(targets) FILTER (WHERE people = 0) AS n_unknown_targets",
    ).fillna(0)


def roster_batches(
    spark: SparkSession, input_dir: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Number the account holders and split them into batches, one per collection run."""
    return assign_batches(Inputs(spark, input_dir)["candidats"], size)


def untargeted_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the people whose account is never collected because it is in no target list."""
    inputs = Inputs(spark, input_dir)
    return find_untargeted_people(inputs["candidats"], inputs["collection_targets"])

"""Detect duplicate candidates in the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.frames import unpivot_columns
from hustings.operators.joins import skew_join
from hustings.plans.loading.lists import read_candidates


def _normalize_name_sql(column: str) -> str:
    return rf"nullif(regexp_replace(upper({column}), r'[^\p{{L}}\p{{N}}]', ''), '')"


# Rows that share any match key are the same person. A key is null if any of its components is null.
MATCH_KEY_EXPRS = {
    "account": "string(id_twitter)",
    "username": "upper(username)",
    "name_and_birth": f"concat({_normalize_name_sql('prenom')}, ' ', {_normalize_name_sql('nom')}, ' ', date_naissance)",
}


def duplicate_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return roster rows that duplicate an earlier row, with the match key and the first row's id.

    The load rejects only exact duplicates of an account or username. A person entered twice without
    an account, or with different case, whitespace or hyphens, passes validation and has their
    history split across ids.
    """
    match_keys = read_candidates(spark, input_dir).selectExpr(
        "id AS id_candidat",
        *(f"{key_expr} AS {name}" for name, key_expr in MATCH_KEY_EXPRS.items()),
    )
    key_cols = ["column_name", "value"]
    unpivoted = unpivot_columns(
        match_keys, list(MATCH_KEY_EXPRS), "{}", "id_candidat"
    ).dropna()
    key_stats = unpivoted.groupBy(key_cols).agg(
        F.min("id_candidat").alias("first_id"), F.count("*").alias("n")
    )
    matches = skew_join(
        unpivoted, key_stats.filter("n > 1"), key_cols, "inner", ["id_candidat"]
    )
    duplicates = matches.filter("id_candidat > first_id")
    return duplicates.selectExpr("id_candidat", "column_name AS matched_on", "first_id")

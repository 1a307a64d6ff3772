"""Equi-joins that tolerate skewed or frequently null join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.frames import estimate_source_bytes

# Number of salt buckets per key when adaptive skew join handling is disabled.
SALT_BUCKETS = 32

_SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Run ``left.join(right, on, how)``, spreading hot keys in ``left`` across multiple tasks.

    If the sources of ``right`` fit within the session's broadcast threshold, this is a plain join
    and Spark checks the size and broadcasts it. Otherwise a salt is added to the join key, hashed
    from ``salt_cols``, which should distinguish rows that share a key:

    * Rows with a null key never match, so they are spread over all partitions.
    * Adaptive query execution (AQE) splits a skewed partition into tasks according to its size, but
      only if both sides are shuffled solely for this join. It skips the split when ``right`` comes
      from an aggregation on the join key, which is the usual case here. The salt prevents that.
    * When AQE is disabled, every key is salted and ``right`` is replicated once per salt bucket.
    """
    if how not in _SALTABLE_JOIN_TYPES:
        raise ValueError(f"a {how} join cannot be spread")
    spark = left.sparkSession
    if estimate_source_bytes(right) <= _broadcast_threshold(spark):
        return left.join(right, list(on), how)

    aqe_enabled = all(spark.conf.get(name).lower() == "true" for name in _SKEW_SETTINGS)
    n_buckets = 1 if aqe_enabled else SALT_BUCKETS
    has_null_key = " OR ".join(f"{name} IS NULL" for name in on)
    salt_hash = f"hash({', '.join(salt_cols)})"
    salted = left.selectExpr(
        "*", f"IF({has_null_key}, {salt_hash}, pmod({salt_hash}, {n_buckets})) AS _salt"
    )
    replicated = right.selectExpr(
        "*", f"explode(sequence(0, {n_buckets - 1})) AS _salt"
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def with_membership_flag(
    df: DataFrame, members: DataFrame, flag_col: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Add ``flag_col``, true if the row matches ``members`` on all columns of ``members``."""
    flagged = members.distinct().withColumn(flag_col, F.lit(True))
    joined = skew_join(df, flagged, members.columns, "left", salt_cols)
    return joined.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()

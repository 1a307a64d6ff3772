"""Exact item co-occurrence counts, without enumerating every pair in a large basket.

Baskets are never joined to each other, so popular items add no extra cost, and identical baskets
are merged into one weighted basket. Items that co-occur too rarely to be in any result are pruned
first. Within a large basket, pairs are generated only among items that are frequent enough across
large baskets. A pair with any other item must also occur in a small basket to qualify, so it is
generated there and then looked up in the large baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.session import get_fixed_partition_count
from hustings.sources.workspace import checkpoint_rows, materialize

# Baskets with more items than this are treated as large.
MAX_SMALL_BASKET_SIZE = 64


def find_frequent_pairs(
    baskets: DataFrame, items_col: str, min_count: int
) -> DataFrame:
    """Return pairs ``a`` < ``b`` that co-occur in at least ``min_count`` ``items_col`` arrays.

    ``n_both`` counts the baskets containing both items. ``n_a`` and ``n_b`` count the baskets
    containing ``a`` and ``b`` respectively.
    """
    itemset = F.array_sort(F.array_distinct(items_col)).alias("items")
    weighted_baskets = (
        baskets.filter(F.size(items_col) > 0)
        .groupBy(itemset)
        .agg(F.count("*").alias("weight"))
    )
    weighted_baskets = checkpoint_rows(
        weighted_baskets.selectExpr(
            "*", "size(items) AS size", "monotonically_increasing_id() AS basket"
        )
    )
    basket_items = weighted_baskets.selectExpr(
        "basket", "weight", "size", "explode(items) AS item"
    )
    item_counts = materialize(
        basket_items.groupBy("item")
        .agg(
            F.expr("sum(weight) AS n"),
            F.expr("sum(IF(size > 1, weight, 0)) AS in_company"),
            F.expr(f"sum(IF(size > {MAX_SMALL_BASKET_SIZE}, weight, 0)) AS in_long"),
        )
        .filter(f"in_company >= {min_count}")
    )
    basket_items = skew_join(
        basket_items.filter("size > 1"), item_counts, ["item"], "inner", ["basket"]
    )
    needs_lookup = F.expr(f"size > {MAX_SMALL_BASKET_SIZE} AND in_long < {min_count}")
    pairs = _sum_pair_weights(_generate_pairs(basket_items.filter(~needs_lookup)))
    if not weighted_baskets.filter(f"size > {MAX_SMALL_BASKET_SIZE}").isEmpty():
        skipped_pairs = _look_up_skipped_pairs(
            pairs,
            basket_items.filter(needs_lookup),
            basket_items.filter(f"size > {MAX_SMALL_BASKET_SIZE}"),
        )
        pairs = _sum_pair_weights(pairs.unionByName(skipped_pairs))

    pairs = pairs.filter(f"weight >= {min_count}")
    for key_col, other_col in ("ab", "ba"):
        totals = item_counts.selectExpr(f"item AS {key_col}", f"n AS n_{key_col}")
        pairs = skew_join(pairs, totals, [key_col], "inner", [other_col])
    return pairs.selectExpr("a", "b", "weight AS n_both", "n_a", "n_b")


def _sum_pair_weights(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _generate_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate the item pairs in each basket, splitting large baskets across several tasks."""
    return (
        basket_items.groupBy("basket", "weight")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
        .filter("size(items) > 1")
        .selectExpr(
            "*",
            f"explode(sequence(1, size(items) - 1, {MAX_SMALL_BASKET_SIZE})) AS first",
        )
        .repartition(
            get_fixed_partition_count(basket_items.sparkSession), "basket", "first"
        )
        .selectExpr(
            "*",
            f"posexplode(slice(items, first, {MAX_SMALL_BASKET_SIZE})) AS (place, a)",
        )
        .selectExpr(
            "a", "explode(slice(items, first + place + 1, size(items))) AS b", "weight"
        )
    )


def _look_up_skipped_pairs(
    pairs: DataFrame, skipped_items: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return each pair once per basket that has both items, at least one in ``skipped_items``."""
    directed_pairs = pairs.selectExpr(
        "a", "b", "stack(2, a, b, b, a) AS (item, partner)"
    )
    candidates = skew_join(
        directed_pairs, skipped_items, ["item"], "inner", ["partner"]
    )
    partner_items = basket_items.selectExpr("basket", "item AS partner")
    matches = skew_join(
        candidates, partner_items, ["basket", "partner"], "left_semi", ["item"]
    )
    return matches.select("a", "b", "basket", "weight").distinct().drop("basket")

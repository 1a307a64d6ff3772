"""Key lookups in sorted Parquet files using predicate pushdown and page skipping.

Parquet stores min/max statistics for every page. When the keys are pushed down as a filter, the
reader skips non-matching pages in every column, however sparse the keys are.

A filter cannot list every key of a large batch, but most keys are recent and densely clustered, so
range predicates cover them without extra reads. IN lists are reserved for the sparse keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hustings import session
from hustings.operators.ordering import with_row_number

# Keep pages small, since a lookup reads one page per key.
WRITE_OPTIONS = {"parquet.block.size": 16 << 20, "parquet.page.row.count.limit": 256}
# Dictionary filtering decodes the row group's dictionary again for every key, and is less
# selective than page statistics.
READ_OPTIONS = {"parquet.filter.dictionary.enabled": False}

LOOKUP_SETTINGS = {
    session.IN_FILTER_THRESHOLD_KEY: session.SETTINGS[session.IN_FILTER_THRESHOLD_KEY]
}
# Maximum number of IN lists per filter, which bounds the keys collected to the driver.
MAX_TERMS = 128

# A predicate's lower bound and the predicate itself, both as SQL.
FilterTerm = tuple[str, str]


def build_pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a filter that matches every value in the single-column ``keys_df``.

    The filter is exact if the keys fit in ``MAX_TERMS`` IN lists (25,600 keys with
    ``LOOKUP_SETTINGS``). Otherwise it lists that many keys from the sparsest regions and covers
    the rest with range predicates, which may also match other values.
    """
    [column], keys = keys_df.columns, keys_df.toDF("key").dropna().distinct()
    name = f"`{column}`"
    list_size = max(
        2, int(keys_df.sparkSession.conf.get(session.IN_FILTER_THRESHOLD_KEY))
    )
    smallest_keys = keys.sort("key").limit(MAX_TERMS * list_size + 1)
    literals = (
        smallest_keys.selectExpr(_to_sql_literal(keys, "key")).toArrow()[0].to_pylist()
    )
    if len(literals) <= MAX_TERMS * list_size:
        offsets = range(0, len(literals), list_size)
        terms = [
            _build_in_term(name, literals[offset : offset + list_size])
            for offset in offsets
        ]
    else:
        terms = _build_list_and_range_terms(name, keys, literals[0], list_size)
    return F.expr(_build_binary_search_predicate(name, terms))


def _build_list_and_range_terms(
    name: str, keys: DataFrame, min_key: str, list_size: int
) -> list[FilterTerm]:
    """Build IN terms for the widest :func:`_split_key_ranges` and range terms for the other keys."""
    ranges_df = (
        _split_key_ranges(keys, list_size)
        .orderBy(F.desc("width"), "run")
        .limit(MAX_TERMS)
        .sort("run")
    )
    widest_ranges = ranges_df.selectExpr(
        f"transform(run, key -> {_to_sql_literal(keys, 'key')})"
    ).toArrow()[0]
    [max_key] = keys.selectExpr(_to_sql_literal(keys, "max(key)")).first()
    terms, lower_bound = [], min_key
    for range_keys in [*widest_ranges.to_pylist(), [max_key]]:
        if range_keys[0] != lower_bound:
            terms.append(
                (lower_bound, f"{name} >= {lower_bound} AND {name} < {range_keys[0]}")
            )
        terms.append(_build_in_term(name, range_keys))
        lower_bound = range_keys[-1]
    return terms


def _split_key_ranges(keys: DataFrame, range_size: int) -> DataFrame:
    """Split the sorted keys into ``run`` arrays of up to ``range_size`` keys.

    Adjacent ranges share a boundary key, so every gap between two keys counts toward the ``width``
    of one range.
    """
    numbered_keys = with_row_number(keys, ["key"], "place")
    range_ids = f"array_distinct(array(place DIV {range_size - 1}, (place - 1) DIV {range_size - 1}))"
    keys_by_range = numbered_keys.selectExpr("key", f"explode({range_ids}) AS number")
    # Map non-integer keys to numbers using the first eight bytes of their string form.
    numeric_key = (
        "key" if _is_integral(keys) else "conv(rpad(hex(string(key)), 16, '0'), 16, 10)"
    )
    numeric_key = F.expr(numeric_key).cast("decimal(20)")
    range_keys = F.sort_array(F.collect_list("key"))
    width = F.max(numeric_key) - F.min(numeric_key)
    return keys_by_range.groupBy("number").agg(
        range_keys.alias("run"), width.alias("width")
    )


def _build_in_term(name: str, literals: Sequence[str]) -> FilterTerm:
    return literals[0], f"{name} IN ({', '.join(literals)})"


def _is_integral(keys: DataFrame) -> bool:
    return isinstance(keys.schema["key"].dataType, IntegralType)


def _to_sql_literal(keys: DataFrame, value: str) -> str:
    """Return a SQL expression that formats ``value``, one of the ``keys``, as a SQL literal."""
    if _is_integral(keys):
        return f"concat({value}, 'L')"
    key_type = keys.schema["key"].dataType.simpleString()
    return f"""concat("CAST(string(X'", hex(string({value})), "') AS {key_type})")"""


def _build_binary_search_predicate(name: str, terms: Sequence[FilterTerm]) -> str:
    """OR the terms as a binary search on their lower bounds, so each row evaluates only one."""
    if len(terms) <= 1:
        return terms[0][1] if terms else "false"
    mid = len(terms) // 2
    lower = _build_binary_search_predicate(name, terms[:mid])
    upper = _build_binary_search_predicate(name, terms[mid:])
    return f"{name} < {terms[mid][0]} AND ({lower}) OR {name} >= {terms[mid][0]} AND ({upper})"

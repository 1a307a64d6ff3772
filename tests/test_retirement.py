"""Tests for detecting changes between two database loads."""

from __future__ import annotations

import re

from hustings.operators.frames import create_local_df
from hustings.plans.loading.lists import LIST_NAMES
from hustings.plans.loading.retirement import count_load_changes
from tests.support import get_physical_plan, collect_sorted_rows


def _make_load_tables(spark, tweets: list, tags: list, tweets_tags: list) -> dict:
    return {
        **{
            name: create_local_df(spark, [], "id bigint, value string")
            for name in LIST_NAMES
        },
        "tweets": create_local_df(spark, tweets, "tweet_id bigint, content string"),
        "tags": create_local_df(spark, tags, "tag_id bigint, tag string"),
        "tweets_tags": create_local_df(
            spark, tweets_tags, "tweet_id bigint, tag_id bigint"
        ),
    }


def test_change_counts_handle_nulls_duplicates_and_empty_strings(spark):
    tweets = [(1, None), (2, None), (3, "a"), (3, "a"), (4, "b"), (None, "c")]
    before = _make_load_tables(
        spark, tweets, [(1, "A"), (2, "")], [(1, 1), (1, 1), (2, 2), (3, None)]
    )
    tweets = [(1, None), (2, ""), (3, "a"), (5, "b"), (None, "d")]
    after = _make_load_tables(
        spark, tweets, [(1, "B"), (2, "A")], [(1, 2), (2, 1), (3, 1)]
    )
    assert collect_sorted_rows(count_load_changes(before, after)) == [
        ("tags", 2, 1, 1, 0),
        ("tweets", 5, 1, 1, 2),
        ("tweets_tags", 2, 2, 1, 0),
    ]


def test_plan_sorts_once_and_skips_hashing_for_key_only_tables(spark, tmp_path):
    tables = {}
    for name, df in _make_load_tables(spark, [(1, "a")], [(1, "A")], [(1, 1)]).items():
        df.write.parquet(str(tmp_path / name))
        tables[name] = spark.read.parquet(str(tmp_path / name))
    plan = get_physical_plan(count_load_changes(tables, tables))
    assert plan.count("sha2(") == 2 * len([*LIST_NAMES, "tweets"])
    assert len(re.findall(r"\bSort \[", plan)) == 1

"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from hustings.plans.collection.planning import assign_period
from hustings.plans.collection.runs import collect_posts
from hustings.plans.features.concerns import concern_posts
from hustings.plans.features.table import build_features, window_features_long
from hustings.plans.loading.checks import (
    check_formats,
    check_required_values,
    check_text_lengths,
)
from hustings.plans.loading.database import load_database
from hustings.plans.loading.legacy import audit_post_files
from hustings.plans.tags.authors import top_tags_by_party
from hustings.plans.tags.usage import post_tag_lists
from tests.support import get_physical_plan, get_sample_dir


def _get_shuffled_columns(df, capsys) -> set[str]:
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


@pytest.mark.parametrize("query", [build_features, window_features_long, concern_posts])
def test_posts_are_scanned_once_and_text_is_not_shuffled(spark, capsys, query):
    df = query(spark, get_sample_dir("sf0.001"))
    plan = get_physical_plan(df)
    assert len(re.findall(r"FileScan parquet \[[^\]]*file_pos", plan)) == 1
    assert not re.search("Python|Arrow|Expand|NestedLoop|Cartesian", plan)
    assert not re.search(r"partial_min_by\(.*\b(content|text)#", plan)
    shuffled_columns = _get_shuffled_columns(df, capsys)
    assert "tweet_id" in shuffled_columns and not shuffled_columns & {"text", "content"}


@pytest.mark.parametrize(
    "query",
    [check_required_values, check_text_lengths, check_formats, audit_post_files],
)
def test_row_level_checks_do_not_shuffle(spark, query):
    assert "Exchange" not in get_physical_plan(query(spark, get_sample_dir("sf0.001")))


def test_loading_collected_and_original_posts_shuffles_text_once(
    spark, capsys, tmp_path, no_broadcast
):
    sample_dir = get_sample_dir("sf0.001")
    collect_posts(spark, sample_dir, str(tmp_path))
    original_write = DataFrameWriter.parquet
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as write_spy:
        load_database(spark, sample_dir, str(tmp_path))
    for call in write_spy.call_args_list:
        call.args[0]._df.explain("formatted")
    shuffles = re.findall(r"\(\d+\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum(bool(re.search(r"\b(text|content)#", shuffle)) for shuffle in shuffles) == 1
    )


def test_nested_schema_pruning_reads_only_hashtags_from_entities(spark, capsys):
    post_tag_lists(spark, get_sample_dir("sf0.001")).explain("formatted")
    assert (
        "entities:struct<hashtags:array<struct<tag:string>>>" in capsys.readouterr().out
    )


def test_range_join_uses_equi_join_key(spark, no_broadcast):
    assert not re.search(
        "NestedLoop|Cartesian",
        get_physical_plan(assign_period(spark, get_sample_dir("sf0.001"))),
    )


def test_top_n_limit_is_applied_before_shuffle(spark):
    plan = get_physical_plan(top_tags_by_party(spark, get_sample_dir("sf0.001")))
    assert re.search(r"WindowGroupLimit .* Partial", plan)

"""Tests for fetching, collecting and compacting posts across multiple runs."""

from __future__ import annotations

import json
from contextlib import suppress
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest

from hustings.plans.collection.archive import compact_archive, read_archive
from hustings.plans.collection.coverage import collection_coverage
from hustings.plans.collection.fetching import fetch_timelines, timeline_requests
from hustings.plans.collection.files import inspect_archive
from hustings.plans.collection.loading import collect_and_load
from hustings.plans.collection.pages import follow_page_chains
from hustings.plans.collection.planning import collection_plan
from hustings.plans.collection.repairs import backfill_late_posts
from hustings.plans.collection.replay import replay_timelines
from hustings.plans.collection.runs import collect_posts, collection_report
from hustings.plans.features.table import extract_feature_table
from hustings.plans.loading.database import load_database
from hustings.sources import archive
from hustings.sources.archive import ArchiveStore
from hustings.sources.inputs import Inputs
from hustings.sources.schemas import POST_RECORD_SCHEMA
from hustings.sources.service import Service
from hustings.streaming.monitoring import stream_high_water_marks
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    collect_sorted_rows,
    get_sample_dir,
)

WINDOW_START = datetime(2022, 4, 11)


def test_compacted_archive_round_trips_nested_fields(spark, tmp_path):
    sample_dir = get_sample_dir("sf0.001")
    with mock.patch.object(archive, "BYTES_PER_BUCKET", 30_000):
        assert_matches_sql(
            compact_archive(spark, sample_dir, str(tmp_path)),
            "compact_archive",
            sample_dir,
        )
    posts_df = Inputs(spark, sample_dir)["posts"]
    counts_by_file = collect_sorted_rows(
        posts_df.groupBy("file_name").count().select("count", "file_name")
    )
    file_name = counts_by_file[len(counts_by_file) // 2][1]
    store = ArchiveStore(spark, str(tmp_path))
    account = int(file_name.split("__")[0])
    period = file_name[-9:-5]
    expected_df = posts_df.filter(posts_df.file_name == file_name).select(
        *POST_RECORD_SCHEMA
    )
    assert_tables_equal(read_archive(store, account, period), expected_df)
    assert read_archive(store, account, "1900").isEmpty()
    assert read_archive(store, 5, period).isEmpty()
    assert len(list(tmp_path.glob(f"archive/*/posts/period={period}/bucket=*"))) > 1


def _make_fake_service(offset_seconds: list[int], order: int = -1) -> Service:
    """Build a fake paginated service that returns posts for account 1 only.

    Post ``n`` is created ``offset_seconds[n]`` seconds after ``WINDOW_START``. By default, posts
    are returned in reverse order (newest first for ascending offsets).
    """
    timestamps = [
        (WINDOW_START + timedelta(seconds=offset)).isoformat()
        for offset in offset_seconds
    ]

    def service(account: int, params: dict) -> str:
        posts = [
            {"id": str(n), "author_id": "1", "created_at": f"{timestamp}.000Z"}
            for n, timestamp in enumerate(timestamps if account == 1 else [])
            if params["start_time"] <= f"{timestamp}Z" <= params["end_time"]
        ][::order]
        start = int(params.get("pagination_token", 0))
        end = start + int(params["max_results"])
        page = posts[start:end]
        meta = {"result_count": len(page)} | (
            {"next_token": str(end)} if end < len(posts) else {}
        )
        return json.dumps({"data": page, "meta": meta} if page else {"meta": meta})

    return service


def _make_failing_service(delegate: Service, failing_token: str) -> Service:
    def service(account: int, params: dict) -> str:
        should_fail = params.get("pagination_token") == failing_token
        return '{"errors": []}' if should_fail else delegate(account, params)

    return service


def test_response_log_replay_matches_live_fetch(spark, tmp_path):
    sample_dir = get_sample_dir("sf0.01")
    responses = {}
    log_df = Inputs(spark, sample_dir)["service_responses"]
    for row in log_df.sort("fetched_at", "response_id").collect():
        with suppress(ValueError):
            if row.http_status == 200 and "meta" in json.loads(row.body):
                time_range = (
                    f"{row.start_time.isoformat()}Z",
                    f"{row.end_time.isoformat()}Z",
                )
                responses.setdefault(
                    (row.account, *time_range, row.page_token), row.body
                )

    def service(account: int, params: dict) -> str:
        return responses[
            account, *map(params.get, ("start_time", "end_time", "pagination_token"))
        ]

    live_dir = str(tmp_path / "live")
    replay_dir = str(tmp_path / "replayed")
    headers_df = replay_timelines(spark, sample_dir, replay_dir)
    assert_tables_equal(
        headers_df.drop("error"),
        fetch_timelines(spark, sample_dir, live_dir, service).drop("error"),
    )
    post_dfs = [
        Inputs(spark, path)["fetched_posts"].drop("fetched_at")
        for path in (live_dir, replay_dir)
    ]
    assert_tables_equal(*post_dfs)
    assert post_dfs[0].count() > 100
    assert 0 < headers_df.dropna(subset="error").count() < headers_df.count() / 2

"""Test that streaming output is the same regardless of arrival order, batching or interruptions."""

from __future__ import annotations

import json
import random
import time
from pathlib import Path

import pytest

from hustings.plans.features.table import build_features
from hustings.plans.loading.legacy import audit_post_files
from hustings.streaming.features import (
    stream_rescore_candidates,
    stream_window_features,
)
from hustings.streaming.ingest import stream_ingest_posts, stream_tag_tables
from hustings.streaming.monitoring import (
    stream_daily_counts,
    stream_high_water_marks,
    stream_page_audit,
)
from tests.support import (
    settings,
)


def test_stream_with_no_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "fetched_posts.parquet").mkdir()
    assert stream_daily_counts(spark, str(tmp_path)).count() == 0

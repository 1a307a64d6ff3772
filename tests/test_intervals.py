"""Tests for interval operations, checked against Python sets of individual seconds."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby

from hustings.operators.frames import create_local_df
from hustings.operators.intervals import difference
from tests.support import collect_sorted_rows


def test_difference_matches_set_difference_and_merges_intervals(spark):
    rng = random.Random(8)
    intervals, exclusions = (
        [
            (key, n := rng.randrange(60), n + rng.randrange(-2, 12))
            for key in [*range(40)] * k
        ]
        for k in (6, 3)
    )

    def expand_to_seconds(rows: list[tuple]) -> set[tuple]:
        return {(key, n) for key, start, end in rows for n in range(start, end + 1)}

    def to_timestamps(rows: list[tuple]) -> list[tuple]:
        return [
            (key, *(datetime(2022, 1, 1) + timedelta(0, n) for n in offsets))
            for key, *offsets in rows
        ]

    remaining = enumerate(
        sorted(expand_to_seconds(intervals) - expand_to_seconds(exclusions))
    )
    runs = (
        [s for _, s in run]
        for _, run in groupby(remaining, lambda e: (e[1][0], e[1][1] - e[0]))
    )
    schema = "key int, start_time timestamp_ntz, end_time timestamp_ntz"
    dfs = (
        create_local_df(spark, to_timestamps(rows), schema)
        for rows in (intervals, exclusions)
    )
    assert collect_sorted_rows(difference(*dfs, ["key"])) == to_timestamps(
        [(*run[0], run[-1][1]) for run in runs]
    )

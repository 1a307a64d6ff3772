"""Replay logged responses into the landing directory without calling the service again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.copies import keep_first
from hustings.operators.paths import find_shortest_paths
from hustings.plans.collection.fetching import write_responses, build_requests
from hustings.plans.collection.gaps import SPAN_COLUMNS
from hustings.sources.inputs import Inputs
from hustings.sources.post_files import STRICT_JSON_OPTIONS
from hustings.sources.workspace import new_shared_path, materialize

_REQUEST_KEY = ["account", "start_time", "end_time"]


def replay_responses(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Rebuild the pages of ``requests`` from logged ``responses``, in the format of a live fetch.

    Each call uses its first valid response: status 200 with a complete JSON page. A call that the
    pagination chain requires but that has no valid response yields a row with an ``error``.
    """

    def build_call_key(token_column: str) -> str:
        return f"to_json(struct({', '.join(SPAN_COLUMNS)}, {token_column} AS token))"

    # Parsing as a map is all-or-nothing, so a page truncated at any point has a null meta.
    body_fields = F.from_json("body", "map<string, string>", STRICT_JSON_OPTIONS)
    meta = F.when(F.col("http_status") == 200, body_fields["meta"])
    valid_responses = (
        responses.join(requests, _REQUEST_KEY)
        .withColumn("meta", meta)
        .filter("meta IS NOT NULL")
    )
    pages = keep_first(
        valid_responses.selectExpr(
            "*", "nullif(get_json_object(meta, '$.next_token'), '') AS next_token"
        ),
        [*SPAN_COLUMNS, "page_token"],
        ["fetched_at", "response_id"],
        ["next_token", "body", "fetched_at"],
    )
    pages = materialize(
        pages.selectExpr("*", f"{build_call_key('page_token')} AS node")
    )

    initial_calls = requests.selectExpr(
        *SPAN_COLUMNS, "string(NULL) AS page_token", "string(NULL) AS via"
    )
    continuation_calls = pages.dropna(subset="next_token").select(
        *SPAN_COLUMNS, "next_token", "node"
    )
    calls = initial_calls.union(continuation_calls).selectExpr(
        "*", f"{build_call_key('page_token')} AS node", "0 AS origin"
    )
    reachable_calls = (
        calls.drop("via", "origin").distinct().join(find_shortest_paths(calls), "node")
    )
    return reachable_calls.join(
        pages.select("node", "body", "fetched_at"), "node", "left"
    ).selectExpr(
        *SPAN_COLUMNS,
        "int(length - 1) AS number",
        "page_token",
        "body",
        "fetched_at",
        "IF(body IS NULL, 'no usable response', NULL) AS error",
    )


def replay_timelines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Write each target's missing pages from the logged ``service_responses``, as a fetch would.

    Use this to recover a landing directory or import a session recorded by another tool. Returns
    the headers of the pages written, and an ``error`` for each target with incomplete pagination.
    """
    output_dir = output_dir or new_shared_path(spark, "landing")
    inputs = Inputs(spark, input_dir, output_dir)
    requests = materialize(build_requests(inputs, batch))
    return write_responses(
        materialize(replay_responses(inputs["service_responses"], requests)), output_dir
    )

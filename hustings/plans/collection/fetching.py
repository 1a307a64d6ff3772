"""Fetch each target's missing posts and write the responses to the landing directory."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hustings.functions.parsing import parse_id, parse_instant, truncate_to_second
from hustings.operators.joins import skew_join
from hustings.operators.ordering import with_row_number
from hustings.plans.collection.archive import build_catalog
from hustings.plans.collection.gaps import (
    SPAN_COLUMNS,
    GapState,
    get_earliest_fetched_times,
)
from hustings.plans.collection.planning import plan_targets
from hustings.plans.collection.roster import TARGET_KEY
from hustings.sources.folders import Location
from hustings.sources.inputs import Inputs
from hustings.sources.schemas import INPUT_SCHEMAS, API_POST_SCHEMA, to_ddl
from hustings.sources.service import Service, fetch_pages
from hustings.sources.workspace import materialize

_RESPONSE_SCHEMA = (
    "account bigint, period string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "number int, page_token string, body string, fetched_at timestamp_ntz, error string"
)
_PAGE_SCHEMA = f"data array<struct<{to_ddl(API_POST_SCHEMA)}>>, meta struct<result_count int, next_token string>"
_PAGES_PER_BATCH = 200


def build_requests(
    inputs: Inputs, batch: int | None = None, spans: int = 1
) -> DataFrame:
    """Split each target's missing time ranges, in whole seconds, into ``spans`` requests each.

    Pagination is sequential, so adding spans is the only way to fetch one timeline in parallel.
    """
    plan = plan_targets(inputs, build_catalog(inputs), batch).where(
        "resume_from <= end_time"
    )
    time_ranges = plan.select(
        *TARGET_KEY, truncate_to_second("resume_from"), truncate_to_second("end_time")
    )
    step_seconds_expr = f"bigint(end_time - start_time) DIV {spans} + 1"
    return (
        GapState.of(inputs)
        .lacking(time_ranges.toDF(*SPAN_COLUMNS))
        .selectExpr("*", f"make_dt_interval(0, 0, 0, {step_seconds_expr}) AS step")
        .selectExpr("*", f"explode(sequence(0, {spans - 1})) AS n")
        .selectExpr(
            *TARGET_KEY,
            "start_time + step * n AS start_time",
            "least(start_time + step * (n + 1) - INTERVAL 1 SECOND, end_time) AS end_time",
        )
        .where("start_time <= end_time")
    )


def fetch_responses(
    service: Service, requests: DataFrame, connections: int
) -> DataFrame:
    """Fetch every page of ``requests`` using the given number of parallel ``connections``.

    A failed request ends with a row holding its ``error``. Responses are materialized before they
    are read, so a downstream failure or retry never calls the service again.
    """
    fields = list(API_POST_SCHEMA)
    schema = to_arrow_schema(StructType.fromDDL(_RESPONSE_SCHEMA))

    def iter_responses(request: dict) -> Iterator[dict]:
        start = request["start_time"]
        end = request["end_time"]
        pages = fetch_pages(service, request["account"], start, end, fields)
        # Use the call's start time, as a response may omit posts created while it was in flight.
        requested_at = datetime.now(timezone.utc)
        try:
            for page_index, (token, body) in enumerate(pages):
                yield {
                    "number": page_index,
                    "page_token": token,
                    "body": body,
                    "fetched_at": requested_at,
                }
                requested_at = datetime.now(timezone.utc)
        except Exception as exc:
            yield {"error": f"{type(exc).__name__}: {exc}", "fetched_at": requested_at}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = (
            request | response
            for batch in batches
            for request in batch.to_pylist()
            for response in iter_responses(request)
        )
        while chunk := list(islice(responses, _PAGES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return materialize(
        requests.repartition(connections).mapInArrow(fetch_partition, _RESPONSE_SCHEMA)
    )


def write_responses(responses: DataFrame, landing_dir: str) -> DataFrame:
    """Append responses to ``fetch_pages`` and ``fetched_posts``; return the new page headers.

    A failed request is written to ``fetch_failures`` and included in the result with its ``error``.
    Its successful pages are still written, and the unfetched range stays in :class:`GapState`.

    Every span is tracked as a gap until its posts are stored, so an interruption loses no data.
    Headers are written before posts so that page ids are never reused.
    """
    spark = responses.sparkSession
    max_page_id = 0
    if Location(spark, f"{landing_dir}/fetch_pages.parquet").exists():
        max_page_id = (
            Inputs(spark, landing_dir)["fetch_pages"].agg(F.max("page_id")).first()[0]
            or 0
        )
    failures = responses.where("error IS NOT NULL").select(
        *SPAN_COLUMNS, "fetched_at", "error"
    )
    failures.write.parquet(f"{landing_dir}/fetch_failures.parquet", mode="append")
    numbered_pages = with_row_number(
        responses.where("error IS NULL"), [*SPAN_COLUMNS, "number"], "position"
    )
    parsed_pages = numbered_pages.withColumns(
        {
            "page_id": F.col("position") + max_page_id,
            "page": F.from_json("body", _PAGE_SCHEMA),
        }
    )
    headers = parsed_pages.select("*", "page.meta.*").fillna({"result_count": 0})
    posts = parsed_pages.select(
        *SPAN_COLUMNS, "page_id", "fetched_at", F.posexplode("page.data")
    )
    created_at = parse_instant(
        r"regexp_replace(created_at, r'T(.{8})(\.\d+)?Z', ' $1+00:00')"
    )
    posts = posts.select("*", "col.*").withColumns(
        {"id": parse_id("id"), "created_at": created_at}
    )
    posts = posts.dropna(subset="id")

    gap_state = GapState(spark, landing_dir)
    coverage = _summarize_request_coverage(responses, posts)
    gap_state.open(coverage)
    for table_name, df in (("fetch_pages", headers), ("fetched_posts", posts)):
        cast_exprs = (
            f"try_cast({column} AS {data_type})"
            for column, data_type in INPUT_SCHEMAS[table_name].items()
        )
        df.selectExpr(*cast_exprs).write.parquet(
            f"{landing_dir}/{table_name}.parquet", mode="append"
        )
    gap_state.close(coverage.withColumn("start_time", F.col("whole_from")))
    written_pages = headers.select(
        "page_id", *TARGET_KEY, "page_token", "next_token", "result_count"
    )
    return written_pages.unionByName(
        failures.select(*TARGET_KEY, "error"), allowMissingColumns=True
    )


def _summarize_request_coverage(responses: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each request's span, capped at its fetch time.

    ``whole_from`` is the start of the part of the span that was fetched completely.
    """
    requests = responses.groupBy(*SPAN_COLUMNS).agg(
        F.min("fetched_at").alias("asked_at"), F.expr("count(error) > 0 AS has_failed")
    )
    failed_spans = responses.dropna(subset="error").select(*SPAN_COLUMNS)
    earliest_times = get_earliest_fetched_times(
        skew_join(posts, failed_spans, SPAN_COLUMNS, "left_semi", ["page_id"])
    )
    coverage = requests.join(earliest_times, list(SPAN_COLUMNS), "left").select(
        *(*TARGET_KEY, "start_time"),
        F.least("end_time", truncate_to_second("asked_at")).alias("end_time"),
        F.expr("IF(has_failed, reached + INTERVAL 1 SECOND, start_time) AS whole_from"),
    )
    return materialize(coverage)


def timeline_requests(
    spark: SparkSession,
    input_dir: str,
    collection_dir: str | None = None,
    batch: int | None = None,
    spans: int = 1,
) -> DataFrame:
    """Return the requests that a fetch into ``collection_dir`` would send (a dry run)."""
    return build_requests(Inputs(spark, input_dir, collection_dir), batch, spans)


def fetch_timelines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    service: Service,
    batch: int | None = None,
    spans: int = 1,
    connections: int = 8,
) -> DataFrame:
    """Fetch each target's missing posts, 100 per page, and write the pages to ``output_dir``.

    A target's resume point takes into account collection runs in the same output directory. Returns
    the headers of the pages written, and an ``error`` for each request that left a gap. The next
    fetch requests that gap without refetching the pages around it.
    """
    requests = timeline_requests(spark, input_dir, output_dir, batch, spans)
    return write_responses(fetch_responses(service, requests, connections), output_dir)

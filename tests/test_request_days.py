"""Daily request counts from a stream: late requests, restarts and the fixed catalog; the requests are made up."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict
from datetime import date, datetime, timezone

import pytest

from tests.test_streaming import _drop_file
from trackscope.operators.layers import complete_cases
from trackscope.plans import catalog, streams
from trackscope.schema import REQUESTS_SCHEMA
from trackscope.streaming.jobs import request_days

KINDS = ["answered", "incomplete", "unknown", "unnamed"]


def _at(day: int, hour: int) -> datetime:
    return datetime(2026, 4, day, hour, 59, 59, tzinfo=timezone.utc)


def test_restarts_and_late_requests_count_once(spark):
    work = tempfile.mkdtemp(prefix="requests-", dir="/tmp")
    os.makedirs(work + "/in")
    tracks = spark.createDataFrame([("a", True), ("b", False)], "track_id string, complete boolean")
    assert request_days(spark, work + "/in", tracks, work + "/job").count() == 0
    _drop_file(spark, [(1, "a", 5, _at(1, 23)), (2, " a", 5, _at(2, 0)), (3, None, None, _at(2, 1))], REQUESTS_SCHEMA, work + "/in", "0.parquet")
    _drop_file(spark, [(4, "b", 0, _at(2, 5)), (5, "a", 5, _at(2, 5))], REQUESTS_SCHEMA, work + "/in", "1.parquet")
    first = request_days(spark, work + "/in", tracks, work + "/job", files_per_batch=1)
    assert sorted(map(tuple, first.collect())) == [(date(2026, 4, 1), 1, 1, 0, 0, 0, 0.0), (date(2026, 4, 2), 4, 1, 1, 1, 1, 0.75)]
    _drop_file(spark, [(6, "A", 5, _at(1, 0)), (6, "a", 5, _at(1, 0))], REQUESTS_SCHEMA, work + "/in", "2.parquet")
    for _ in range(2):  # the second start finds nothing new
        days = request_days(spark, work + "/in", tracks.limit(0), work + "/job")
        assert sorted(map(tuple, days.collect()))[0] == (date(2026, 4, 1), 3, 2, 0, 1, 0, 1 / 3)


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_days_of_the_request_log(spark, request, scale):
    folder = request.getfixturevalue(scale)
    bronze = catalog.load_bronze(spark, folder)
    known = {r.track_id for r in bronze.select("track_id").collect()}
    complete = {r.track_id for r in complete_cases(bronze).select("track_id").collect()}
    days = defaultdict(Counter)
    for r in spark.read.parquet(folder + "/track_requests.parquet").selectExpr("track_id", "date_format(requested_at, 'yyyy-MM-dd') d").collect():
        kind = "unnamed" if r.track_id is None else "answered" if r.track_id in complete else "incomplete" if r.track_id in known else "unknown"
        days[r.d][kind] += 1
    found = streams.request_monitor_stream(spark, folder).collect()
    assert {str(r.day): tuple(r[2:6]) for r in found} == {d: tuple(n[k] for k in KINDS) for d, n in days.items()}
    assert all(r.requests == sum(r[2:6]) and r.fallback_share == (r.requests - r.answered) / r.requests for r in found)

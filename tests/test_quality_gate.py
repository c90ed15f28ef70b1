"""Row rules before ingest: reasons in order, and nothing lost between the tables that the job writes."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duckdb_result
from trackscope.operators.quality_gate import QUALITY_GATE_SQL, RULES, judge_rows
from trackscope.plans import catalog
from trackscope.schema import RAW_COLUMNS, RAW_SCHEMA
from trackscope.session import job_root
from trackscope.sources.versions import newest_version


def test_every_reason_is_given_in_order(spark):
    sound = {name: 0.5 for name in RAW_COLUMNS if RAW_SCHEMA[name].dataType.typeName() == "double"}
    sound |= dict(track_id="t", track_name="n", artists="a", popularity=0, duration_ms=1)
    cases = [
        ({}, []),
        ({"popularity": 101, "duration_ms": 0, "tempo": 0.0, "valence": -0.1, "track_name": "  "}, RULES),
        ({"popularity": None, "tempo": float("nan"), "energy": 1.5}, ["missing", "feature"]),
        ({"artists": "", "popularity": -1}, ["missing", "popularity"]),
        ({"liveness": 1.0, "danceability": 0.0, "popularity": 100, "loudness": -60.0}, []),
        ({"duration_ms": None}, ["missing"]),
    ]
    rows = [tuple((sound | {"src_pos": k} | change).get(name) for name in RAW_COLUMNS) for k, (change, _) in enumerate(cases)]
    judged = judge_rows(spark.createDataFrame(rows, RAW_SCHEMA)).orderBy("src_pos").collect()
    assert [r.problems for r in judged] == [reasons for _, reasons in cases]


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_rows_are_split_whole(spark, request, scale):
    folder = request.getfixturevalue(scale)
    bad = catalog.quality_gate(spark, folder)
    assert_same(bad, duckdb_result(folder, QUALITY_GATE_SQL))
    root = job_root(spark, "quality_gate")
    sound = spark.read.parquet(newest_version(spark, root + "/sound"))
    given = catalog.read_track_rows(spark, folder)
    assert sound.columns == given.columns and sound.count() + bad.count() == given.count()
    report = {r.rule: r.rows for r in spark.read.parquet(newest_version(spark, root + "/report")).collect()}
    assert report == {rule: bad.where(f"array_contains(problems, '{rule}')").count() for rule in RULES}

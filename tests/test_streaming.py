"""Streaming upserts: restarts, late lower-order rows and deletes, on rows built by the tests."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from trackscope.operators.layers import bronze_tracks, latest_per_key
from trackscope.plans import catalog, store, streams
from trackscope.schema import RAW_COLUMNS, RAW_SCHEMA, STORE_WRITES_SCHEMA
from trackscope.streaming.jobs import bronze_stream, store_state_stream
from trackscope.streaming.upsert import append_batch, read_latest


def _drop_file(spark, rows, schema, folder, name):
    """Write rows as one parquet file placed directly in the arrival folder."""
    staging = tempfile.mkdtemp(prefix="file-", dir="/tmp")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    part = glob.glob(staging + "/out/part-*.parquet")[0]
    shutil.copy(part, os.path.join(folder, name))


def _raw_row(pos, tid, pop):
    values = {c: None for c in RAW_COLUMNS}
    values.update(src_pos=pos, track_id=tid, popularity=pop, danceability=float("nan"), track_name=f"n{pos}")
    return tuple(values[c] for c in RAW_COLUMNS)


def test_bronze_stream_restart_and_late_rows(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    src, root = work + "/in", work + "/bronze_job"
    os.makedirs(src)
    batches = [
        [_raw_row(5, "a", 1), _raw_row(6, "b", 2)],
        [_raw_row(9, "a", 3)],
        [_raw_row(2, "a", 99), _raw_row(1, "c", 4)],  # arrives late with a lower src_pos for "a"
    ]
    for i, rows in enumerate(batches[:2]):
        _drop_file(spark, rows, RAW_SCHEMA, src, f"part{i}.parquet")
    first = bronze_stream(spark, src, root, files_per_batch=1)
    assert {r["track_id"]: r["src_pos"] for r in first.collect()} == {"a": 9, "b": 6}
    _drop_file(spark, batches[2], RAW_SCHEMA, src, "part2.parquet")
    # A restart from the checkpoint picks up only the new file.
    final = bronze_stream(spark, src, root, files_per_batch=1)
    got = {r["track_id"]: (r["src_pos"], r["popularity"], r["danceability"]) for r in final.collect()}
    assert got == {"a": (9, 3, None), "b": (6, 2, None), "c": (1, 4, None)}
    again = bronze_stream(spark, src, root, files_per_batch=1)
    assert again.count() == 3


def test_bronze_stream_equals_batch_bronze(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    raw = spark.read.parquet(small_dir + "/track_rows.parquet").select(*RAW_COLUMNS)
    # Rows arrive in four files in an order unrelated to src_pos.
    os.makedirs(work + "/in")
    for i in range(4):
        rows = raw.where(F.pmod(F.xxhash64("track_name"), F.lit(4)) == i).collect()
        _drop_file(spark, rows, RAW_SCHEMA, work + "/in", f"rows{i}.parquet")
    streamed = bronze_stream(spark, work + "/in", work + "/job", files_per_batch=1)
    batch = bronze_tracks(raw)
    assert _same_rows(streamed, batch)


def test_store_state_stream_deletes_and_order(spark):
    from datetime import datetime

    work = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    t = datetime(2026, 3, 1)
    parts = [
        [(1, "tracks:a", "{}", t), (2, "tracks:b", "{}", t)],
        [(5, "tracks:a", None, t)],  # delete
        [(3, "tracks:a", '{"late": 1}', t), (4, "tracks:b", '{"v": 2}', t)],  # older write to a arrives late
    ]
    os.makedirs(work + "/in")
    for i, rows in enumerate(parts):
        _drop_file(spark, rows, STORE_WRITES_SCHEMA, work + "/in", f"p{i}.parquet")
        state = store_state_stream(spark, work + "/in", work + "/job")
    assert {(r["key"], r["value"], r["seq"]) for r in state.collect()} == {("tracks:b", '{"v": 2}', 4)}


def _same_rows(a, b):
    return not a.exceptAll(b).take(1) and not b.exceptAll(a).take(1)


@pytest.mark.parametrize("as_folder", [False, True])
def test_registered_streams_read_a_file_or_a_folder_and_resume(spark, small_dir, as_folder):
    source = small_dir
    if as_folder:
        source = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
        for name in ("track_rows", "store_writes", "track_csv_lines"):
            spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{source}/{name}.parquet")
    for _ in range(2):  # the second run resumes and finds nothing new
        assert _same_rows(streams.bronze_stream_upsert(spark, source), catalog.bronze_ingest(spark, small_dir))
        state = store.store_current_state(spark, small_dir).select("key", "value", "seq")
        assert _same_rows(streams.store_state_stream(spark, source), state)
        rows = store.csv_scan(spark, small_dir).select(*RAW_COLUMNS)
        assert _same_rows(streams.csv_stream_ingest(spark, source), latest_per_key(rows, "track_id", "src_pos", repeats=True))


def test_appended_batches_leave_earlier_files_and_snapshots_keep_the_result(spark):
    path = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    schema = "k string, n bigint, v string"
    batches = [[("a", 1, "x"), ("b", 2, "y")], [("a", 3, "z")], [("b", 1, "late")], [("c", 4, None)], [("a", 5, "w")]]
    for i, rows in enumerate(batches):
        before = {f: os.stat(f).st_mtime_ns for f in glob.glob(path + "/changes/*/*")}
        append_batch(spark.createDataFrame(rows, schema), path, "k", "n", i, snapshot_every=2)
        assert before.items() <= {f: os.stat(f).st_mtime_ns for f in glob.glob(path + "/changes/*/*")}.items()
    append_batch(spark.createDataFrame(batches[-1], schema), path, "k", "n", len(batches) - 1, snapshot_every=2)  # replayed
    got = read_latest(spark, path, spark.createDataFrame([], schema).schema, "k", "n").collect()
    assert sorted(map(tuple, got)) == [("a", 5, "w"), ("b", 2, "y"), ("c", 4, None)]


def test_incremental_silver_equals_one_pass(spark, small_dir):
    assert _same_rows(streams.silver_incremental_merge(spark, small_dir, 3), catalog.silver_clean(spark, small_dir))

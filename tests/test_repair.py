"""Restored store records against Python's JSON reader; the log's damaged values are made up for the test."""

from __future__ import annotations

import json

import pytest

from trackscope.operators.repair import damaged_records
from trackscope.plans import store
from trackscope.session import job_root
from trackscope.sources.versions import newest_version


def is_record(value: str) -> bool:
    try:
        return isinstance(json.loads(value), dict)
    except ValueError:
        return False


def replayed(writes) -> dict:
    """Per damaged key: the last write, and the sound write that restores it."""
    last, sound = {}, {}
    for seq, key, value in sorted(writes, key=lambda w: w[0]):
        last[key] = (seq, value)
        if value is None:
            sound.pop(key, None)
        elif is_record(value):
            sound[key] = (seq, value)
    return {k: (seq, *sound.get(k, (None, None))) for k, (seq, value) in last.items() if value is not None and not is_record(value)}


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_stored_records(spark, request, scale):
    folder = request.getfixturevalue(scale)
    found = {r.key: tuple(r)[1:] for r in store.store_repair(spark, folder).collect()}
    writes = spark.read.parquet(f"{folder}/store_writes.parquet").select("seq", "key", "value").collect()
    assert found == replayed(map(tuple, writes)) and found
    root = job_root(spark, "store_repair")
    before = {r.key: r.value for r in store.store_current_state(spark, folder).collect()}
    after = {r.key: r.value for r in spark.read.parquet(newest_version(spark, root + "/store")).collect()}
    assert after == before | {key: value for key, (_, seq, value) in found.items() if seq is not None}
    restored = sum(seq is not None for _, seq, _ in found.values())
    assert [tuple(r) for r in spark.read.parquet(newest_version(spark, root + "/report")).collect()] == [(restored, len(found) - restored)]


def test_what_counts_as_damage(spark):
    good = '\n {"a": NaN, "a": 2}\t'
    writes = [(1, "cut", good), (2, "cut", '{"a": 1'), (3, "list", good), (4, "list", "[]"), (5, "gone", good), (6, "gone", None), (7, "gone", ""),
              (8, "never", "null"), (9, "sound", "{bad"), (10, "sound", "{}"), (11, "deleted", "42"), (12, "deleted", None), (13, "cut", "{} {}")]
    found = damaged_records(spark.createDataFrame(writes, "seq long, key string, value string"))
    assert {r.key: tuple(r)[1:] for r in found.collect()} == replayed(writes)
    assert set(replayed(writes)) == {"cut", "list", "gone", "never"}

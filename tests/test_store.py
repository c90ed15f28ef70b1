"""Key-value store jobs: current state and counts against SQL, decoding against Python's json module."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest
from trackscope.plans import store as store_jobs


def _current(folder):
    latest = {}
    for r in pq.read_table(folder + "/store_writes.parquet").to_pylist():
        if r["key"] not in latest or r["seq"] > latest[r["key"]]["seq"]:
            latest[r["key"]] = r
    return {k: r["value"] for k, r in latest.items() if r["value"] is not None}


def _fits(value, kind):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if kind in ("bigint", "int"):
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            return None
        return int(value) if float(value).is_integer() else None
    if kind == "double":
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    if kind == "boolean":
        return value if isinstance(value, bool) else None
    if kind == "string":
        return value if isinstance(value, str) else None
    if kind == "array<string>":
        return value if isinstance(value, list) else None
    return value


def _reference_decode(folder, layer):
    out = {}
    for key, value in _current(folder).items():
        is_silver = key.startswith("tracks:clean:")
        is_bronze = key.startswith("tracks:") and not is_silver and not key.startswith("tracks:gold:")
        if (layer == "silver" and not is_silver) or (layer == "bronze" and not is_bronze):
            continue
        try:
            rec = json.loads(value)
        except ValueError:
            continue
        if isinstance(rec, dict):
            out[key] = rec
    return out


@pytest.mark.parametrize("scale", ["mid", "odd"])
def test_decode_bronze_matches_json(spark, mid_dir, odd_dir, scale):
    folder = mid_dir if scale == "mid" else odd_dir
    expected = _reference_decode(folder, "bronze")
    got = {r["record_key"]: r for r in store_jobs.store_decode_bronze(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, rec in expected.items():
        row = got[key]
        assert row["src_pos"] == _fits(rec.get("Unnamed: 0"), "bigint")
        assert row["popularity"] == _fits(rec.get("popularity"), "bigint")
        assert row["track_name"] == _fits(rec.get("track_name"), "string")
        assert row["explicit"] == _fits(rec.get("explicit"), "boolean")
        tempo = _fits(rec.get("tempo"), "double")
        assert (row["tempo"] is None and tempo is None) or math.isclose(row["tempo"], tempo)


@pytest.mark.parametrize("scale", ["mid", "odd"])
def test_decode_silver_matches_json(spark, mid_dir, odd_dir, scale):
    folder = mid_dir if scale == "mid" else odd_dir
    expected = _reference_decode(folder, "silver")
    got = {r["record_key"]: r for r in store_jobs.store_decode_silver(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, rec in expected.items():
        row = got[key]
        assert row["artists"] == _fits(rec.get("artists"), "array<string>")
        assert row["release_year"] == _fits(rec.get("release_year"), "int")
        assert row["id"] == _fits(rec.get("id"), "string")


@pytest.mark.parametrize("scale", ["mid", "odd"])
def test_top_stored_artists_match_json(spark, mid_dir, odd_dir, scale):
    folder = mid_dir if scale == "mid" else odd_dir
    records = []
    for key, value in _current(folder).items():
        if not key.startswith("tracks:gold:artist_popularity:"):
            continue
        try:
            rec = json.loads(value)
        except ValueError:
            continue
        if not isinstance(rec, dict) or not isinstance(rec.get("artists"), str):
            continue
        count = _fits(rec.get("track_count"), "bigint")
        if count is None:
            continue
        records.append((rec["artists"], count, _fits(rec.get("avg_popularity"), "double")))
    expected = sorted(records, key=lambda r: (-r[1], r[0]))[:15]
    got = [(r["artists"], r["track_count"], r["avg_popularity"]) for r in store_jobs.store_top_artists(spark, folder).collect()]
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    for g, e in zip(got, expected):
        assert (g[2] is None and e[2] is None) or math.isclose(g[2], e[2])


def test_silver_refresh_keeps_smallest_key_per_track(spark, odd_dir):
    decoded = store_jobs.store_decode_bronze(spark, odd_dir).where("track_id IS NOT NULL").collect()
    smallest = {}
    for r in decoded:
        if r["track_id"] not in smallest or r["record_key"] < smallest[r["track_id"]]:
            smallest[r["track_id"]] = r["record_key"]
    refreshed = store_jobs.store_silver_refresh(spark, odd_dir).collect()
    assert sorted(r["id"] for r in refreshed) == sorted(smallest)
    by_key = {r["record_key"]: r for r in decoded}
    for r in refreshed:
        assert r["record_key"] == "tracks:clean:" + r["id"]
        source = by_key[smallest[r["id"]]]
        assert r["src_pos"] == source["src_pos"] and r["track_name"] == source["track_name"]
        assert r["artists"] == (None if source["artists"] is None else source["artists"].split(", "))
        assert r["release_year"] == 2020

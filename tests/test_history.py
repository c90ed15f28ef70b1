"""Record versions against reference SQL and a replay of the log; small logs are made up for the tests."""

from __future__ import annotations

import random

import pytest

from tests.oracle import assert_same, duckdb_result
from trackscope.operators.history import STORE_HISTORY_SQL, record_versions
from trackscope.plans import store


@pytest.mark.parametrize("width", [1, 3, 7, 1 << 20])
def test_replay_gives_the_store_after_every_write(spark, width):
    draw = random.Random(width)
    writes = [(seq, draw.choice("kkkkab"), draw.choice([None, "x", "x", "x", "y", ""])) for seq in range(5, 165)]
    log = spark.createDataFrame(writes, "seq long, key string, value string").repartition(3)
    found = record_versions(log, range_width=width).collect()
    state: dict[str, str] = {}
    for seq, key, value in writes:
        state[key] = value
        if value is None:
            del state[key]
        held = {r.key: r.value for r in found if r.valid_from <= seq and (r.valid_to is None or r.valid_to > seq)}
        assert held == state, seq
    for key in "kab":
        versions = sorted((r.valid_from, r.version) for r in found if r.key == key)
        assert [v for _, v in versions] == list(range(1, len(versions) + 1))
    assert sum(r.writes for r in found) == sum(value is not None for _, _, value in writes)


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_stored_history(spark, request, scale):
    folder = request.getfixturevalue(scale)
    history = store.store_history(spark, folder)
    assert_same(history, duckdb_result(folder, STORE_HISTORY_SQL))
    current = store.store_current_state(spark, folder).select("key", "value")
    assert sorted(map(tuple, history.where("valid_to is null").select("key", "value").collect())) == sorted(map(tuple, current.collect()))

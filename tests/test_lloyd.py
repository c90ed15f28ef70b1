"""K-means rounds against plain NumPy; the points are made up for the test."""

from __future__ import annotations

import numpy as np

from trackscope.operators import lloyd
from trackscope.operators.lloyd import fixed_point, lloyd_rounds, nearest_labels


def test_all_sets_move_together_and_the_last_rounds_end_at_a_fixed_point(spark, monkeypatch):
    draw = np.random.default_rng(2)
    rows = draw.uniform(size=(3000, 2))
    points = spark.createDataFrame([tuple(map(float, r)) for r in rows], "x double, y double").repartition(3).cache()
    sets = [rows[:3], rows[3:7]]
    passes = []
    collect = type(points).collect
    monkeypatch.setattr(type(points), "collect", lambda df: passes.append(1) or collect(df))
    found = lloyd_rounds(points, sets, tol=0.0, max_rounds=4)
    assert len(passes) == 4  # one pass a round, whatever the number of sets
    for (cost, centers), start in zip(found, sets):
        for _ in range(3):
            label = ((rows[:, None] - start) ** 2).sum(axis=2).argmin(axis=1)
            start = np.array([rows[label == j].mean(axis=0) for j in range(len(start))])
        assert np.allclose(centers, start)
        assert np.isclose(cost, ((rows[:, None] - start) ** 2).sum(axis=2).min(axis=1).sum())
    _, centers = fixed_point(points, found[1][1])
    label = ((rows[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose(centers, [rows[label == j].mean(axis=0) for j in range(4)], rtol=0, atol=1e-9)
    labels = nearest_labels(points, ["x", "y"], {"k4": centers}).toPandas()
    assert (labels["k4"].to_numpy() == ((labels[["x", "y"]].to_numpy()[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)).all()


def test_slow_rounds_read_few_rows_and_change_nothing(spark, monkeypatch):
    draw = np.random.default_rng(6)
    rows = draw.normal(size=(6000, 2)) + np.repeat([[0, 0], [3, 0], [0, 3]], 2000, axis=0)
    points = spark.createDataFrame([tuple(map(float, r)) for r in rows], "x double, y double").repartition(3).cache()
    sets = [rows[[0, 2000, 4000]], rows[[5, 2005]], rows[:1]]
    whole = []
    one_pass = lloyd.add_up
    monkeypatch.setattr(lloyd, "add_up", lambda df, *given: whole.append(df is points) or one_pass(df, *given))
    found = lloyd_rounds(points, sets, tol=1e-7)
    assert 0 < sum(whole) < len(whole)
    for (cost, centers), start in zip(found, sets):
        while True:
            label = ((rows[:, None] - start) ** 2).sum(axis=2).argmin(axis=1)
            means = np.array([rows[label == j].mean(axis=0) for j in range(len(start))])
            if np.abs(means - start).max() < 1e-7:
                break
            start = means
        assert np.allclose(centers, start, rtol=0, atol=1e-9)
        assert np.isclose(cost, ((rows[:, None] - start) ** 2).sum(axis=2).min(axis=1).sum())

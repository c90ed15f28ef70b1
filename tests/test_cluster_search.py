"""Clusterings of different sizes against NumPy; the groups of points are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from trackscope.operators.cluster_search import compare_cluster_counts
from trackscope.plans import catalog, models
from trackscope.schema import FEATURES


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    away = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    values = []
    for i, own in enumerate(labels):
        same = labels == own
        if same.sum() == 1:
            values.append(0.0)
            continue
        a = away[i, same].sum() / (same.sum() - 1)
        b = min(away[i, labels == other].mean() for other in set(labels) - {own})
        values.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return float(np.mean(values))


def test_counts_on_the_catalog(spark, small_dir):
    found = models.cluster_count_search(spark, small_dir).collect()
    rows = catalog.load_bronze(spark, small_dir).select(*FEATURES).toPandas().dropna().to_numpy(float)
    z = (rows - rows.mean(axis=0)) / rows.std(axis=0)
    assert sorted(r.k for r in found) == list(range(2, 11))
    assert [r.k for r in found if r.is_best] == [max(found, key=lambda r: (r.silhouette, -r.k)).k]
    for r in found:
        centers = np.array(r.centers)
        squares = ((z[:, None] - centers[None]) ** 2).sum(axis=2)
        labels = squares.argmin(axis=1)
        assert r.n_samples == len(z) and len(centers) == r.k == len(set(labels))
        assert np.isclose(r.cost, squares.min(axis=1).sum())
        assert all(np.abs(z[labels == j].mean(axis=0) - centers[j]).max() < 0.01 for j in range(r.k))
        assert abs(r.silhouette - silhouette(z, labels)) < 1e-6
    costs = [r.cost for r in sorted(found)]
    assert costs == sorted(costs, reverse=True)


def test_three_groups_are_found_from_a_sample_of_the_rows(spark):
    draw = np.random.default_rng(5)
    groups = np.repeat([[0, 0], [9, 0], [0, 9]], 100, axis=0) + draw.normal(size=(300, 2))
    rows = [(str(i), float(x), float(y)) for i, (x, y) in enumerate(groups)]
    found = compare_cluster_counts(spark.createDataFrame(rows, "id string, x double, y double"), range(2, 6), ["x", "y"], start_rows=150)
    assert [r.k for r in found.collect() if r.is_best] == [3]


@pytest.mark.parametrize("values, expected", [([0.5] * 120, []), ([0.0, 1.0, 2.0] * 40, [2, 3]), ([0.0, 1.0], [])])
def test_few_distinct_or_too_few_rows(spark, values, expected):
    rows = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "id string, x double")
    assert sorted(r.k for r in compare_cluster_counts(rows, features=["x"]).collect()) == expected

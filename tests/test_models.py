"""Similarity search, silhouette and clustering against NumPy brute force on made-up points."""

from __future__ import annotations

import numpy as np
import pytest
from trackscope.operators.clustering import fit_clusters

COLS = ["a", "b", "c"]


def _points(spark, n=300, seed=3, dup=True):
    rng = np.random.default_rng(seed)
    centers = np.array([[0, 0, 0], [5, 5, 0], [0, 5, 5], [5, 0, 5], [9, 9, 9]], dtype=float)
    pts = centers[rng.integers(0, 5, n)] + rng.normal(0, 0.7, (n, 3))
    if dup:
        pts[1] = pts[0]  # two ids with the same vector
        pts[2] = pts[0]
    rows = [(f"t{i:04d}", *map(float, p)) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "id string, a double, b double, c double"), pts


def _brute_knn(pts, ids, k):
    out = {}
    for i in range(len(pts)):
        d = np.sqrt(((pts - pts[i]) ** 2).sum(axis=1))
        order = sorted((d[j], ids[j]) for j in range(len(pts)) if j != i)[:k]
        out[ids[i]] = order
    return out


def _brute_silhouette(pts, labels):
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2))
    out = []
    for i in range(len(pts)):
        own = labels == labels[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return np.array(out)


def test_clustering_is_a_valid_k_means_fixed_point(spark):
    df, pts = _points(spark, n=400, dup=False)
    cl = fit_clusters(df, COLS, k=5, min_rows=100)
    assert cl is not None
    rows = cl.assigned.select("id", "cluster", "z_a", "z_b", "z_c").toPandas()
    z = rows[["z_a", "z_b", "z_c"]].to_numpy()
    lab = rows["cluster"].to_numpy()
    assert sorted(set(lab.tolist())) == [0, 1, 2, 3, 4]
    means = np.array([z[lab == c].mean(axis=0) for c in range(5)])
    nearest = ((z[:, None, :] - means[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == lab).all()
    assert fit_clusters(df.limit(50), COLS, k=5, min_rows=100) is None


def test_genre_cluster_mix_shares(spark):
    from pyspark.sql import functions as F

    from trackscope.operators.clustering import genre_cluster_mix

    df, _ = _points(spark, n=400, dup=False)
    # Made-up genres: one per planted group, plus a few empty labels that are left out.
    df = df.withColumn("track_genre", F.when(F.col("a") > 2.5, F.lit("loud")).when(F.col("b") > 2.5, F.lit("soft")).otherwise(F.lit("")))
    cl = fit_clusters(df, COLS, k=5, min_rows=100)
    rows = genre_cluster_mix(cl, spark).collect()
    assert {r["genre"] for r in rows} == {"loud", "soft"}
    for g in ("loud", "soft"):
        shares = [r["share_pct"] for r in rows if r["genre"] == g]
        assert abs(sum(shares) - 100.0) < 1e-9
    labelled = cl.assigned.where("track_genre <> ''").count()
    assert sum(r["track_count"] for r in rows) == labelled

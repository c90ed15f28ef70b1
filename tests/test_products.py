"""Saved models, exports and embedding jobs, each against its input and plain NumPy."""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from trackscope.operators.layers import complete_cases
from trackscope.plans import catalog, exports, models
from trackscope.schema import FEATURES
from trackscope.session import job_root
from trackscope.sources.sinks import read_csv, read_json_lines


def _zscores(points):
    return (points - points.mean(axis=0)) / points.std(axis=0)


def _distances(a, b):
    return np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2))


def test_song_clusters_report_and_saved_model(spark, small_dir):
    report = models.song_clusters(spark, small_dir).toPandas()
    rows = complete_cases(catalog.load_silver(spark, small_dir), FEATURES)
    saved = PipelineModel.load(job_root(spark, "song_clusters") + "/models/kmeans_audio_clusters/model")
    labelled = saved.transform(rows).select("cluster", *FEATURES).toPandas()
    labels, points = labelled["cluster"].to_numpy(), labelled[FEATURES].to_numpy(dtype=float)
    distances = _distances(_zscores(points), _zscores(points))
    means = np.stack([distances[:, labels == c].sum(axis=1) for c in range(5)], axis=1)
    sizes = np.bincount(labels, minlength=5)
    every = np.arange(len(labels))
    own = means[every, labels] / (sizes[labels] - 1)
    means = means / sizes
    means[every, labels] = np.inf
    other = means.min(axis=1)
    assert set(report["n_samples"]) == {len(labelled)}
    assert np.allclose(report["silhouette"], ((other - own) / np.maximum(own, other)).mean(), atol=1e-6)
    expected = labelled.groupby("cluster")[FEATURES].mean().to_numpy()
    assert np.allclose(report[FEATURES].to_numpy(dtype=float), expected)


def test_saved_models_score_like_the_fitted_ones(spark, small_dir):
    rows = {r.model_name: r for r in models.model_persist(spark, small_dir).collect()}
    assert set(rows) == {"kmeans_audio_clusters", "popularity_predictor"}
    assert all(r.reload_matches and r.n_features == len(r.features) for r in rows.values())


def _comparable(rows):
    def plain(value):
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    return {r["id"]: {k: plain(v) for k, v in r.asDict().items()} for r in rows}


def test_exports_read_back_as_the_table(spark, small_dir):
    silver = catalog.load_silver(spark, small_dir)
    expected = _comparable(silver.collect())
    assert exports.silver_export_csv(spark, small_dir).first().rows == len(expected)
    assert exports.json_lines_export(spark, small_dir).first().rows == len(expected)
    csv = read_csv(spark, job_root(spark, "silver_export_csv") + "/silver_csv", silver.schema)
    lines = read_json_lines(spark, job_root(spark, "json_lines_export") + "/silver_jsonl", silver.schema)
    assert _comparable(lines.collect()) == expected
    # An empty text and a missing one are the same empty field in CSV.
    expected = {i: {k: None if v == "" else v for k, v in row.items()} for i, row in expected.items()}
    assert _comparable(csv.collect()) == expected


def test_encoded_records_hold_every_field(spark, small_dir):
    silver = {r.id: r for r in catalog.load_silver(spark, small_dir).collect()}
    records = exports.silver_encode_records(spark, small_dir).collect()
    assert len(records) == len(silver)
    for record in records:
        row, value = silver[record.key.removeprefix("tracks:clean:")], json.loads(record.value)
        assert set(value) == set(row.asDict())
        assert (value["name"], value["artists"], value["popularity"]) == (row.name, row.artists, row.popularity)


def test_embedding_jobs_match_numpy(spark, odd_dir):
    usable = models.load_usable_embeddings(spark, odd_dir).toPandas().drop_duplicates("vec_id").set_index("vec_id")
    points = np.stack(usable["embedding"])
    place = {v: i for i, v in enumerate(usable.index)}

    scored = models.embedding_standardize(spark, odd_dir).toPandas().drop_duplicates("vec_id").set_index("vec_id")
    z = np.stack(scored.loc[usable.index, "z"])
    slope = np.polyfit(points[:, 0], z[:, 0], 1)[0]
    assert np.allclose(z[:, 0] - slope * points[:, 0], (z[:, 0] - slope * points[:, 0])[0]) and slope > 0

    distances = _distances(points, points)
    for row in models.embedding_neighbors(spark, odd_dir).where("rank = 1").collect():
        own = place[row.vec_id]
        nearest = np.delete(distances[own], own).min()
        assert row.neighbor_id != row.vec_id and abs(row.distance - nearest) < 1e-6

    assert len(usable) < 1000 and models.embedding_clusters(spark, odd_dir).count() == 0  # too few to cluster


def test_approximate_quartiles_have_a_small_rank_error(spark, small_dir):
    silver = catalog.load_silver(spark, small_dir)
    described = {r[0]: r for r in catalog.describe_numeric_approx(spark, small_dir).collect()}
    values = np.sort([r[0] for r in silver.select("popularity").where(F.col("popularity").isNotNull()).collect()])
    low, high = np.searchsorted(values, described["popularity"]["median"], "left"), np.searchsorted(
        values, described["popularity"]["median"], "right"
    )
    assert low - 1 <= len(values) / 2 <= high + 1

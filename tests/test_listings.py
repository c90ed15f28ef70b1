"""Genres of all listings, drift of an export and out-of-fold predictions against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.oracle import assert_same, duckdb_result
from trackscope.operators.drift import column_drift
from trackscope.plans import catalog, models, releases, store
from trackscope.session import job_root
from trackscope.sources.versions import newest_version


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_every_listed_genre(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(catalog.track_genres(spark, folder), duckdb_result(folder, catalog.TRACK_GENRES_SQL))
    raw = pd.read_parquet(f"{folder}/track_rows.parquet")
    last = raw.sort_values("src_pos").drop_duplicates("track_id", keep="last").set_index("track_id")
    pairs = raw[raw.track_genre.fillna("") != ""][["track_id", "track_genre"]].drop_duplicates()
    expected = pairs.join(last[["popularity", "energy"]], on="track_id").groupby("track_genre")
    written = spark.read.parquet(newest_version(spark, job_root(spark, "track_genres") + "/genre_analysis")).toPandas().set_index("genres")
    assert written.track_count.to_dict() == expected.size().to_dict()
    assert np.allclose(written.avg_energy.sort_index().astype(float), expected.energy.mean().sort_index(), equal_nan=True)


def shifts(old: pd.DataFrame, new: pd.DataFrame) -> dict:
    out = {}
    for c in [*releases.ORDERED_COLUMNS, *releases.LABEL_COLUMNS]:
        a, b = old[c].dropna(), new[c].dropna()
        if not len(a) or not len(b):
            shift = None
        elif c in releases.LABEL_COLUMNS:
            shift = a.astype(str).value_counts(normalize=True).sub(b.astype(str).value_counts(normalize=True), fill_value=0).abs().sum() / 2
        else:
            a, b = np.sort(a.astype(float)), np.sort(b.astype(float))
            at = np.union1d(a, b)
            shift = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        out[c] = (old[c].isna().mean() if len(old) else None, new[c].isna().mean() if len(new) else None, shift)
    return out


def close(found, expected) -> bool:
    return all((x is None and y is None) or (x is not None and y is not None and abs(x - y) < 1e-9) for x, y in zip(found, expected, strict=True))


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_drift_of_the_export(spark, request, scale):
    folder = request.getfixturevalue(scale)
    found = {r.column_name: tuple(r)[1:] for r in releases.export_drift(spark, folder).collect()}
    export = store.csv_scan(spark, folder).toPandas().dropna(subset=["track_id"])
    export = export.sort_values(["src_pos", "file_name", "line_no"], na_position="first").drop_duplicates("track_id", keep="last")
    expected = shifts(catalog.load_bronze(spark, folder).toPandas(), export)
    assert found.keys() == expected.keys() and len(found) == 16
    assert [c for c in found if not close(found[c], expected[c])] == []


def test_drift_without_values(spark):
    schema = "x double, l string"
    old = spark.createDataFrame([(1.0, "a"), (float("nan"), None)], schema)
    nothing = spark.createDataFrame([], schema)
    blank = spark.createDataFrame([(None, None)], schema)
    assert sorted(map(tuple, column_drift(old, nothing, ["x"], ["l"]).collect())) == [("l", 0.5, None, None), ("x", 0.5, None, None)]
    assert sorted(map(tuple, column_drift(old, blank, ["x"], ["l"]).collect())) == [("l", 0.5, 1.0, None), ("x", 0.5, 1.0, None)]
    assert sorted(map(tuple, column_drift(nothing, nothing, ["x"], ["l"]).collect())) == [("l", None, None, None), ("x", None, None, None)]


def test_surprises(spark, mid_dir):
    found = models.popularity_surprises(spark, mid_dir).toPandas()
    known = catalog.load_bronze(spark, mid_dir).where("popularity is not null").toPandas()
    assert sorted(found.id) == sorted(known.track_id)
    assert found.fold.value_counts(normalize=True).between(0.17, 0.23).all() and found.fold.nunique() == 5
    assert found.prediction.between(known.popularity.min(), known.popularity.max()).all()
    assert np.allclose(found.surprise, found.popularity - found.prediction)
    assert 1 - (found.surprise**2).sum() / ((found.popularity - found.popularity.mean()) ** 2).sum() > 0.05

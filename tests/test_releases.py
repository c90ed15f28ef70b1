"""Models applied to tracks that they were not fitted on."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from trackscope.operators import genres
from trackscope.plans import catalog, releases, store
from trackscope.schema import FEATURES
from trackscope.session import job_root
from trackscope.sources.versions import newest_version


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_new_releases(spark, request, scale):
    folder = request.getfixturevalue(scale)
    known = catalog.load_bronze(spark, folder).toPandas()
    export = store.csv_scan(spark, folder).toPandas().dropna(subset=["track_id"])
    export = export.sort_values(["src_pos", "file_name", "line_no"], na_position="first").drop_duplicates("track_id", keep="last")
    export = export[~export.track_id.isin(known.track_id)].set_index("track_id")
    found = {r.id: r for r in releases.new_release_scoring(spark, folder).collect()}
    assert found.keys() == set(export.index)

    complete = known.dropna(subset=FEATURES).sort_values("track_id")
    mean, std = complete[FEATURES].mean(), complete[FEATURES].std(ddof=0)
    vectors, ids = ((complete[FEATURES] - mean) / std).to_numpy(float), complete.track_id.to_numpy()
    for track, row in export.iterrows():
        assert 0 <= found[track].prediction <= 100
        assert found[track].popularity == (None if np.isnan(row.popularity) else row.popularity)
        if row[FEATURES].isna().any():
            assert found[track].similar_ids is None
            continue
        away = np.sqrt(((vectors - ((row[FEATURES] - mean) / std).to_numpy(float)) ** 2).sum(axis=1))
        nearest = np.sort(away)[:5]
        got = [away[np.searchsorted(ids, x)] for x in found[track].similar_ids]
        assert np.allclose(got, nearest, rtol=1e-9) and len(set(found[track].similar_ids)) == 5


def test_genres_are_told_better_than_by_the_commonest(spark, mid_dir):
    found = releases.genre_classifier(spark, mid_dir).collect()
    complete = catalog.load_bronze(spark, mid_dir).dropna(subset=FEATURES).select("track_id", "track_genre").collect()
    labelled = {r.track_id: r.track_genre for r in complete if r.track_genre}
    tested = [r for r in found if r.track_genre]
    assert 0.19 < len(tested) / len(labelled) < 0.21
    assert {r.id for r in found if not r.track_genre} == {r.track_id for r in complete if not r.track_genre}
    assert all(r.predicted_genre in labelled.values() for r in found)
    accuracy = np.mean([r.track_genre == r.predicted_genre for r in tested])
    assert accuracy >= 1.5 * Counter(r.track_genre for r in tested).most_common(1)[0][1] / len(tested)
    scores = {r.genre: r for r in spark.read.parquet(newest_version(spark, job_root(spark, "genre_classifier") + "/scores")).collect()}
    assert scores[None].test_tracks == len(tested) and np.isclose(scores[None].recall, accuracy)


def test_genre_scores(spark):
    rows = [("1", "a", "a"), ("2", "a", "b"), ("3", "b", "b"), ("4", "c", "a"), ("5", None, "a"), ("6", "", "b")]
    scores = genres.genre_scores(spark.createDataFrame(rows, genres.PREDICTIONS_SCHEMA)).collect()
    assert {r.genre: tuple(r)[1:] for r in scores} == {"a": (2, 0.5, 0.5), "b": (1, 0.5, 1.0), "c": (1, None, 0.0), None: (4, 0.5, 0.5)}


def test_no_training_tracks(spark):
    tracks = spark.createDataFrame([("1", None, *[0.5] * 9)], "id string, track_genre string, " + ", ".join(f"{f} double" for f in FEATURES))
    assert genres.fit_genre_model(tracks) is None

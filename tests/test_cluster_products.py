"""Values of the tables derived from an audio clustering, of recommendations and of exported gold."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from trackscope.operators import clustering
from trackscope.plans import catalog, models, refresh
from trackscope.schema import FEATURES
from trackscope.sources.sinks import read_csv


@pytest.fixture(scope="module")
def clustered(spark, mid_dir):
    found = models.audio_clustering(spark, mid_dir)
    tracks = found.assigned.select("id", "cluster").toPandas().merge(catalog.load_silver(spark, mid_dir).toPandas(), on="id")
    return found, tracks


def test_cluster_tables(spark, clustered):
    found, tracks = clustered
    groups = tracks.groupby("cluster")
    counts = {r.cluster: r[1] for r in clustering.cluster_counts(found, spark).collect()}
    assert counts == groups.size().to_dict() and len(counts) == 5

    profile = clustering.cluster_profile(found, spark)
    rows = profile.toPandas().set_index("cluster")
    names = ["popularity", "danceability", "energy", "acousticness", "valence", "tempo"]
    means = groups[names].mean().add_prefix("avg_")
    assert np.allclose(rows.loc[means.index, means.columns].astype(float), means)
    assert rows.cluster_size.to_dict() == counts

    matrix = clustering.cluster_profile_matrix(profile, 5).toPandas()
    matrix = matrix.set_index(matrix.columns[0])
    assert set(matrix.index) == set(means.columns)
    assert np.allclose(matrix.loc[means.columns].to_numpy(float), means.sort_index().T)

    centers = clustering.cluster_centers(found, spark)
    wide = centers.toPandas().set_index("cluster")[FEATURES]
    z = (tracks[FEATURES] - tracks[FEATURES].mean()) / tracks[FEATURES].std(ddof=0)
    assert np.allclose(wide.sort_index(), z.groupby(tracks.cluster).mean(), atol=0.01)
    long = clustering.cluster_centers_long(centers).toPandas().pivot(index="cluster", columns="feature", values="value")
    assert np.allclose(long[FEATURES].sort_index(), wide.sort_index())


def test_cluster_segment_crosstab(spark, clustered):
    found, tracks = clustered
    labels = ["Very Low", "Low", "Medium", "High", "Very High"]
    segments = pd.cut(tracks.popularity.astype(float), [0, 20, 40, 60, 80, 100], labels=labels)
    expected = pd.crosstab(segments, tracks.cluster, dropna=False).reindex(index=labels, columns=range(5), fill_value=0)
    table = clustering.cluster_segment_crosstab(found, spark).toPandas()
    table = table.set_index(table.columns[0])
    assert (table.loc[labels].to_numpy() == expected.to_numpy()).all()


def test_exported_gold_reads_back(spark, small_dir):
    manifest = {r[0]: r for r in refresh.gold_export_csv(spark, small_dir).collect()}
    expected = catalog.genre_analysis(spark, small_dir)
    row = manifest["genre_analysis"].asDict()
    path = next(str(v) for v in row.values() if "/" in str(v))
    back = read_csv(spark, path, expected.schema)
    assert back.count() == expected.count() in row.values()
    order = expected.columns[0]
    assert np.allclose(
        back.orderBy(order).toPandas().iloc[:, 1:].astype(float), expected.orderBy(order).toPandas().iloc[:, 1:].astype(float)
    )

"""Choosing the number of clusters: K-means for several counts, compared on one set of distances.

Each start of each count is one task on a bounded sample of the rows.  The best
start of a count is then refined over all rows, so centres, costs and labels
are those of the whole table and only the choice between starts rests on the
sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackscope.operators.layers import complete_cases
from trackscope.operators.lloyd import START_ROWS, lloyd_rounds, nearest_labels, settled_starts
from trackscope.operators.silhouette import mean_silhouettes
from trackscope.operators.standardize import standardize
from trackscope.schema import FEATURES
from trackscope.sources.materialize import materialize

#: The refined centres are the means of their clusters up to about this, in z-scores.
CENTRE_TOLERANCE = 1e-3

CLUSTER_COUNTS_SCHEMA = "k int, n_samples bigint, centers array<array<double>>, cost double, silhouette double, is_best boolean"


def compare_cluster_counts(
    df: DataFrame,
    counts: Sequence[int] = range(2, 11),
    features: Sequence[str] = FEATURES,
    n_init: int = 10,
    seed: int = 42,
    min_rows: int = 100,
    start_rows: int = START_ROWS,
) -> DataFrame:
    """One row per number of clusters: its centres, cost and mean silhouette; ``is_best`` marks the highest.

    Complete rows of ``df`` (with ``id``) are z-scored first.  Counts above the
    number of distinct rows are left out; fewer than ``min_rows`` complete rows
    give no result.
    """
    spark, features = df.sparkSession, list(features)
    z, stats = standardize(complete_cases(df, features).select("id", *features), features)
    if stats.count < min_rows:
        return spark.createDataFrame([], CLUSTER_COUNTS_SCHEMA)
    points = materialize(z, "cluster_search")
    cached = points.select(*features).persist()
    try:
        starts = settled_starts(cached, stats.count, counts, n_init, seed, start_rows)
        best = {k: min(found, key=lambda start: start[0])[1] for k, found in starts.items()}
        # A count has fewer centres only where there are fewer different rows.
        best = {k: centers for k, centers in best.items() if len(centers) == k}
        if not best:
            return spark.createDataFrame([], CLUSTER_COUNTS_SCHEMA)
        fits = dict(zip(best, lloyd_rounds(cached, list(best.values()), CENTRE_TOLERANCE, 1000)))
    finally:
        cached.unpersist()

    labelled = materialize(nearest_labels(points, features, {f"k{k}": centers for k, (_, centers) in fits.items()}), "cluster_search_labels")
    scores = mean_silhouettes(labelled, features, {f"k{k}": k for k in fits})
    best = max(fits, key=lambda k: (scores[f"k{k}"], -k))
    rows = [(k, stats.count, centers.tolist(), cost, scores[f"k{k}"], k == best) for k, (cost, centers) in fits.items()]
    return spark.createDataFrame(rows, CLUSTER_COUNTS_SCHEMA)

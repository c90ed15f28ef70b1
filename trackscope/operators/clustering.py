"""Audio-feature clustering with K-means and the tables built on a clustering.

Features of complete rows are z-scored with population statistics inside a
pipeline stage.  ``n_init`` starts go through all rows together and the lowest
cost wins.  The winning start is refined with Lloyd rounds until its assignment
is a fixed point, so every row is nearest the mean of its own cluster.  Cluster
numbers follow the sorted centres, so they do not depend on which start won.
The fitted pipeline (z-scores, then nearest centre) assigns the labels, so a
saved model reproduces them exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.functions.segments import popularity_segment
from trackscope.operators.gold import segment_table
from trackscope.operators.layers import complete_cases
from trackscope.operators.lloyd import fixed_point, lloyd_rounds, settled_starts
from trackscope.operators.standardize import ScaleStats, scale_stats
from trackscope.schema import FEATURES
from trackscope.sources.materialize import materialize

ROWS_PER_PARTITION = 250_000

PROFILE_METRICS = ["avg_popularity", "avg_danceability", "avg_energy", "avg_acousticness", "avg_valence", "avg_tempo"]


class Clustering(NamedTuple):
    """A fitted clustering: labelled rows, the model that labels them, and its statistics."""

    assigned: DataFrame
    model: PipelineModel
    stats: ScaleStats
    centers: list[list[float]]
    cost: float
    k: int
    features: list[str]


def z_column(f: str) -> str:
    return "z_" + f


def zscore_stage(stats: ScaleStats) -> SQLTransformer:
    """Pipeline stage adding ``z_<feature>`` columns with the given statistics baked in."""
    exprs = []
    for c, m, s in zip(stats.columns, stats.means, stats.stds):
        if s:
            exprs.append(f"(CAST(`{c}` AS DOUBLE) - ({m!r})) / ({s!r}) AS `{z_column(c)}`")
        else:
            exprs.append(f"CASE WHEN `{c}` IS NULL THEN NULL ELSE 0.0D END AS `{z_column(c)}`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


def _sq_distance_sql(cols: Sequence[str], center: Sequence[float]) -> str:
    return " + ".join(f"POW(`{c}` - ({v!r}), 2)" for c, v in zip(cols, center))


def assign_stage(cols: Sequence[str], centers: Sequence[Sequence[float]], out: str = "cluster") -> SQLTransformer:
    """Pipeline stage labelling each row with its nearest centre (ties to the lower label) as ``out``."""
    k = len(centers)
    inner = ", ".join(f"{_sq_distance_sql(cols, c)} AS `__d{j}`" for j, c in enumerate(centers))
    best = "LEAST(" + ", ".join(f"`__d{j}`" for j in range(k)) + ")" if k > 1 else "`__d0`"
    cases = " ".join(f"WHEN `__d{j}` = {best} THEN {j}" for j in range(k))
    drop = ", ".join(f"`__d{j}`" for j in range(k))
    return SQLTransformer(
        statement=(
            f"SELECT * EXCEPT ({drop}), CAST(CASE {cases} END AS INT) AS `{out}` "
            f"FROM (SELECT *, {inner} FROM __THIS__)"
        )
    )


def fit_clusters(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    k: int = 5,
    n_init: int = 10,
    seed: int = 42,
    min_rows: int = 1000,
    max_iter: int = 300,
    tol: float = 1e-4,
) -> Clustering | None:
    """Cluster the complete rows of ``df`` on z-scored ``features``; None below ``min_rows`` complete rows."""
    features = list(features)
    # Complete rows are read for the statistics, the fits and the labels: cut their lineage once.
    complete = materialize(complete_cases(df, features), "cluster_input")
    stats = scale_stats(complete, features)
    if stats.count < min_rows or stats.count < k:
        return None
    scaler = zscore_stage(stats)
    zcols = [z_column(f) for f in features]
    points = scaler.transform(complete.select(*features)).select(*zcols)
    # Each round is a job over these rows: partitions of about ROWS_PER_PARTITION
    # rows keep per-task overhead low on small inputs and grow with large ones.
    points = points.repartition(max(2, -(-stats.count // ROWS_PER_PARTITION))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        starts = [centers for _, centers in settled_starts(points, stats.count, [k], n_init, seed)[k]]
        _, best = min(lloyd_rounds(points, starts, tol, max_iter), key=lambda found: found[0])
        cost, centers = fixed_point(points, best)
    finally:
        points.unpersist()
    centers = sorted(centers.tolist())
    model = PipelineModel(stages=[scaler, assign_stage(zcols, centers)])
    # The labelled rows feed several products: cut their lineage once, into the
    # session's shared checkpoint folder, so each product reads them back.
    assigned = materialize(model.transform(complete), "cluster_labels")
    return Clustering(assigned, model, stats, centers, float(cost), len(centers), features)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


TRACK_CLUSTERS_SCHEMA = "id string, name string, artists array<string>, popularity bigint, cluster int"
CLUSTER_PROFILE_SCHEMA = (
    "cluster int, cluster_size bigint, avg_popularity double, avg_danceability double, avg_energy double, "
    "avg_acousticness double, avg_valence double, avg_tempo double"
)
CLUSTER_CENTERS_SCHEMA = ", ".join(f"{f} double" for f in FEATURES) + ", cluster int"
CLUSTER_COUNTS_SCHEMA = "cluster int, track_count bigint"
CLUSTER_MATRIX_SCHEMA = "metric string, `0` double, `1` double, `2` double, `3` double, `4` double"
CROSSTAB_SCHEMA = "popularity_segment string, `0` bigint, `1` bigint, `2` bigint, `3` bigint, `4` bigint"
CENTERS_LONG_SCHEMA = "cluster int, feature string, value double"
CENTER_BOX_SCHEMA = (
    "feature string, q1 double, median double, q3 double, whisker_low double, whisker_high double, outliers bigint"
)
FEATURE_MEANS_SCHEMA = "cluster int, " + ", ".join(f"{f} double" for f in FEATURES)


def track_clusters(cl: Clustering | None, spark: SparkSession) -> DataFrame:
    """Every complete track with its cluster."""
    if cl is None:
        return _empty(spark, TRACK_CLUSTERS_SCHEMA)
    return cl.assigned.select("id", F.col("track_name").alias("name"), "artists", "popularity", "cluster")


def cluster_profile(cl: Clustering | None, spark: SparkSession) -> DataFrame:
    """Per cluster: size and raw means of popularity and five audio features."""
    if cl is None:
        return _empty(spark, CLUSTER_PROFILE_SCHEMA)
    return (
        cl.assigned.groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("cluster_size"),
            *[F.avg(F.col(m[4:]).cast("double")).alias(m) for m in PROFILE_METRICS],
        )
        .orderBy("cluster")
    )


def cluster_centers(cl: Clustering | None, spark: SparkSession) -> DataFrame:
    """Per cluster: the mean z-score of its tracks per feature (the centre), then the cluster."""
    if cl is None:
        return _empty(spark, CLUSTER_CENTERS_SCHEMA)
    return (
        cl.assigned.groupBy("cluster")
        .agg(*[F.avg(z_column(f)).alias(f) for f in cl.features])
        .select(*cl.features, "cluster")
        .orderBy("cluster")
    )


def cluster_counts(cl: Clustering | None, spark: SparkSession) -> DataFrame:
    """Tracks per cluster."""
    if cl is None:
        return _empty(spark, CLUSTER_COUNTS_SCHEMA)
    return cl.assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("track_count")).orderBy("cluster")


def cluster_feature_means(cl: Clustering | None, spark: SparkSession) -> DataFrame:
    """Per cluster: the raw mean of every clustered feature under its own name."""
    if cl is None:
        return _empty(spark, FEATURE_MEANS_SCHEMA)
    return cl.assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in cl.features]).orderBy("cluster")


def cluster_profile_matrix(profile: DataFrame, k: int = 5) -> DataFrame:
    """The profile's means transposed to one row per metric and one column per cluster ``'0'``..."""
    long = profile.unpivot("cluster", PROFILE_METRICS, "metric", "value")
    order = F.broadcast(
        profile.sparkSession.createDataFrame([(m, i) for i, m in enumerate(PROFILE_METRICS)], "metric string, ord int")
    )
    wide = long.groupBy("metric").pivot("cluster", list(range(k))).agg(F.first("value"))
    wide = wide.select("metric", *[F.col(f"`{i}`").cast("double").alias(str(i)) for i in range(k)])
    return order.join(wide, "metric").orderBy("ord").drop("ord")


def cluster_segment_crosstab(cl: Clustering | None, spark: SparkSession, k: int = 5) -> DataFrame:
    """Complete tracks per (popularity segment, cluster), zero-filled, all five segments in bin order."""
    if cl is None:
        return _empty(spark, CROSSTAB_SCHEMA)
    seg = cl.assigned.select(popularity_segment("popularity").alias("popularity_segment"), "cluster").where(
        F.col("popularity_segment").isNotNull()
    )
    wide = seg.groupBy("popularity_segment").pivot("cluster", list(range(k))).agg(F.count(F.lit(1)))
    labels = F.broadcast(segment_table(spark))
    out = labels.join(wide, "popularity_segment", "left").select(
        "popularity_segment",
        *[F.coalesce(F.col(f"`{i}`"), F.lit(0)).cast("long").alias(str(i)) for i in range(k)],
        "ordinal",
    )
    return out.orderBy("ordinal").drop("ordinal")


def cluster_centers_long(centers: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Centres melted to one row per cluster and feature."""
    return centers.unpivot("cluster", list(features), "feature", "value").select(
        "cluster", "feature", F.col("value").cast("double").alias("value")
    ).orderBy("cluster", "feature")


def cluster_center_box_stats(centers_long: DataFrame) -> DataFrame:
    """Box-plot statistics of each feature's centre values."""
    from trackscope.operators.profile import box_stats

    return box_stats(centers_long, "feature", "value").drop("n")


GENRE_MIX_SCHEMA = "genre string, cluster int, track_count bigint, share_pct double"


def genre_cluster_mix(cl: Clustering | None, spark: SparkSession, genre_col: str = "track_genre") -> DataFrame:
    """Share of each genre's clustered tracks in each cluster, to describe clusters by genre.

    One grouped count per (genre, cluster); each genre's total comes from a
    window over its at most k rows.  NULL and empty genres are left out.
    """
    from pyspark.sql import Window

    if cl is None:
        return _empty(spark, GENRE_MIX_SCHEMA)
    counts = (
        cl.assigned.where(F.col(genre_col).isNotNull() & (F.col(genre_col) != ""))
        .groupBy(F.col(genre_col).alias("genre"), "cluster")
        .agg(F.count(F.lit(1)).alias("track_count"))
    )
    total = F.sum("track_count").over(Window.partitionBy("genre"))
    return counts.select("genre", "cluster", "track_count", (F.col("track_count") * F.lit(100.0) / total).alias("share_pct")).orderBy(
        "genre", "cluster"
    )

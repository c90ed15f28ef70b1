"""Jobs fitting and using models: standardization, clustering, silhouette, tiers, the popularity forest."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.operators import clustering as C
from trackscope.operators import forest
from trackscope.operators.cluster_search import compare_cluster_counts
from trackscope.operators.gold import artist_popularity as artist_summary
from trackscope.operators.layers import complete_cases, select_available
from trackscope.operators.silhouette import sample_ids, silhouette_values
from trackscope.operators.standardize import standardize, standardize_vectors, usable_vectors
from trackscope.operators.tiers import artist_tiers as tiers
from trackscope.plans.catalog import load_silver
from trackscope.schema import FEATURES
from trackscope.session import job_root
from trackscope.sources.tables import read_embeddings

log = logging.getLogger(__name__)

EMBEDDING_DIM = 64


def feature_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """The nine audio features of complete tracks as z-scores (population std)."""
    complete = complete_cases(load_silver(spark, folder), FEATURES)
    z, _ = standardize(complete.select("id", *FEATURES), FEATURES)
    return z


def load_usable_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with exactly 64 present, non-NaN values, as ``array<double>``."""
    emb = usable_vectors(read_embeddings(spark, folder), "embedding", EMBEDDING_DIM)
    return emb.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))


def embedding_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding z-scored per position."""
    z, _ = standardize_vectors(load_usable_embeddings(spark, folder), "embedding", EMBEDDING_DIM, "z")
    return z.select("vec_id", "z")


def embedding_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every usable embedding."""
    from trackscope.operators.neighbors import knn

    emb = load_usable_embeddings(spark, folder)
    pairs = knn(emb, emb, ["embedding"], k=5, id_col="vec_id")
    return pairs.select(
        F.col("query_id").alias("vec_id"), "rank", F.col("neighbor_id").alias("neighbor_id"), "distance"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """K-means (k = 5, best of 10 starts) of usable embeddings on z-scored positions."""
    emb = load_usable_embeddings(spark, folder)
    positions = [f"p{i}" for i in range(EMBEDDING_DIM)]
    flat = emb.select("vec_id", *[F.col("embedding")[i].alias(p) for i, p in enumerate(positions)])
    cl = C.fit_clusters(flat, positions, k=5)
    if cl is None:
        return spark.createDataFrame([], "vec_id bigint, cluster int")
    return cl.assigned.select("vec_id", "cluster")


def audio_clustering(spark: SparkSession, folder: str, k: int = 5, min_rows: int = 1000) -> C.Clustering | None:
    """The audio-feature clustering of complete silver tracks."""
    cl = C.fit_clusters(load_silver(spark, folder), FEATURES, k=k, min_rows=100)
    return None if cl is None or cl.stats.count < min_rows else cl


def track_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete track with its audio cluster."""
    return C.track_clusters(audio_clustering(spark, folder), spark)


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per audio cluster: size and raw means."""
    return C.cluster_profile(audio_clustering(spark, folder), spark)


def cluster_centers(spark: SparkSession, folder: str) -> DataFrame:
    """The audio-cluster centres in z-score units."""
    return C.cluster_centers(audio_clustering(spark, folder), spark)


def cluster_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks per audio cluster."""
    return C.cluster_counts(audio_clustering(spark, folder), spark)


def cluster_feature_means(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feature means per audio cluster."""
    return C.cluster_feature_means(audio_clustering(spark, folder), spark)


def cluster_profile_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster profile as metric by cluster."""
    cl = audio_clustering(spark, folder)
    if cl is None:
        return spark.createDataFrame([], C.CLUSTER_MATRIX_SCHEMA)
    return C.cluster_profile_matrix(C.cluster_profile(cl, spark), cl.k)


def cluster_segment_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity segments against audio clusters."""
    return C.cluster_segment_crosstab(audio_clustering(spark, folder), spark)


def cluster_centers_long(spark: SparkSession, folder: str) -> DataFrame:
    """Audio-cluster centres melted to cluster, feature, value."""
    cl = audio_clustering(spark, folder)
    if cl is None:
        return spark.createDataFrame([], C.CENTERS_LONG_SCHEMA)
    return C.cluster_centers_long(C.cluster_centers(cl, spark))


def cluster_center_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of each feature's five centre values."""
    cl = audio_clustering(spark, folder)
    if cl is None:
        return spark.createDataFrame([], C.CENTER_BOX_SCHEMA)
    return C.cluster_center_box_stats(C.cluster_centers_long(C.cluster_centers(cl, spark)))


def genre_cluster_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each genre's tracks spread over the audio clusters, in percent."""
    return C.genre_cluster_mix(audio_clustering(spark, folder), spark)


def _z_points(cl: C.Clustering) -> DataFrame:
    return cl.assigned.select("id", "cluster", *[F.col(C.z_column(f)).alias(f) for f in cl.features])


def clustering_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Exact silhouette of every complete track for the audio clustering."""
    cl = audio_clustering(spark, folder)
    if cl is None:
        return spark.createDataFrame([], "id string, cluster int, silhouette double")
    return silhouette_values(_z_points(cl), cl.features, cl.k)


def clustering_silhouette_sampled(spark: SparkSession, folder: str, sample_size: int = 10_000) -> DataFrame:
    """Mean silhouette of a hash-chosen sample of tracks, each measured against all tracks."""
    cl = audio_clustering(spark, folder)
    if cl is None:
        return spark.createDataFrame([], "n_samples bigint, sample_size bigint, silhouette double")
    points = _z_points(cl)
    sample = sample_ids(points, sample_size)
    values = silhouette_values(points, cl.features, cl.k, queries=sample)
    return values.agg(
        F.lit(cl.stats.count).cast("long").alias("n_samples"),
        F.count(F.lit(1)).alias("sample_size"),
        F.avg("silhouette").alias("silhouette"),
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str, features, stats=None) -> None:
    """Save a pipeline, overwriting, with its feature list (and scaling statistics) beside it."""
    model.write().overwrite().save(path + "/model")
    rows = [
        (i, f, None if stats is None else float(stats.means[i]), None if stats is None else float(stats.stds[i]))
        for i, f in enumerate(features)
    ]
    spark.createDataFrame(rows, "position int, feature string, mean double, std double").write.mode("overwrite").parquet(path + "/features")


def song_clusters(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Fit and save the audio cluster model with ``k`` clusters; report samples, silhouette and feature means."""
    silver = load_silver(spark, folder)
    features = select_available(silver, FEATURES)
    cl = audio_clustering(spark, folder, k=k, min_rows=100) if features == FEATURES else C.fit_clusters(silver, features, k=k, min_rows=100)
    schema = "cluster int, n_samples bigint, silhouette double, " + ", ".join(f"{f} double" for f in FEATURES)
    if cl is None:
        return spark.createDataFrame([], schema)
    save_model(spark, cl.model, job_root(spark, "song_clusters") + "/models/kmeans_audio_clusters", features, cl.stats)
    score = silhouette_values(_z_points(cl), cl.features, cl.k).agg(F.avg("silhouette").alias("s")).first()["s"]
    log.info("clustering: %d samples, silhouette %.6f", cl.stats.count, score)
    means = C.cluster_feature_means(cl, spark)
    return means.select(
        "cluster", F.lit(cl.stats.count).cast("long").alias("n_samples"), F.lit(float(score)).alias("silhouette"), *features
    ).orderBy("cluster")


def artist_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Artists in five tiers by standardized track count."""
    return tiers(artist_summary(load_silver(spark, folder)))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """The popularity model's 80/20 split of tracks with popularity, by seeded hash of id."""
    rows = load_silver(spark, folder).where(F.col("popularity").isNotNull()).select("id")
    return forest.train_test_split(rows).select("id", "split")


def popularity_fit(spark: SparkSession, folder: str) -> forest.PopularityModel:
    """The fitted popularity forest and its test predictions (one fit per session and folder)."""
    return forest.fit_popularity_model(load_silver(spark, folder))


def popularity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the forest, save it with its predictor list, and predict the test tracks."""
    pm = popularity_fit(spark, folder)
    save_model(spark, pm.model, job_root(spark, "popularity_model") + "/models/popularity_predictor", pm.predictors)
    return pm.predictions


def popularity_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Test MSE and R2 of the popularity forest, with sample counts."""
    pm = popularity_fit(spark, folder)
    metrics = forest.regression_metrics(pm.predictions, pm.train.count())
    row = metrics.first()
    log.info("popularity model: mse %.4f, r2 %.4f", row["mse"] or float("nan"), row["r2"] or float("nan"))
    return metrics


def popularity_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The forest's predictors ranked by impurity importance."""
    return forest.feature_importance(popularity_fit(spark, folder))


def model_persist(spark: SparkSession, folder: str) -> DataFrame:
    """Save both models, reload them, and check the reloaded ones score every input row the same."""
    root = job_root(spark, "model_persist") + "/models"
    silver = load_silver(spark, folder)
    out = []
    cl = audio_clustering(spark, folder, k=5, min_rows=100)
    if cl is not None:
        path = root + "/kmeans_audio_clusters"
        save_model(spark, cl.model, path, FEATURES, cl.stats)
        loaded = PipelineModel.load(path + "/model")
        rows = complete_cases(silver, FEATURES)
        a = cl.model.transform(rows).select("id", F.col("cluster").alias("a"))
        b = loaded.transform(rows).select("id", F.col("cluster").alias("b"))
        same = a.join(b, "id", "full_outer").where(~F.col("a").eqNullSafe(F.col("b"))).limit(1).count() == 0
        out.append(("kmeans_audio_clusters", FEATURES, len(FEATURES), bool(same)))
    pm = popularity_fit(spark, folder)
    path = root + "/popularity_predictor"
    save_model(spark, pm.model, path, pm.predictors)
    loaded = PipelineModel.load(path + "/model")
    rows = forest.model_rows(silver, pm.predictors)
    a = forest.predict(pm.model, rows).select("id", F.col("prediction").alias("a"))
    b = forest.predict(loaded, rows).select("id", F.col("prediction").alias("b"))
    same = a.join(b, "id", "full_outer").where(~F.col("a").eqNullSafe(F.col("b"))).limit(1).count() == 0
    out.append(("popularity_predictor", pm.predictors, len(pm.predictors), bool(same)))
    return spark.createDataFrame(out, "model_name string, features array<string>, n_features int, reload_matches boolean")


def cluster_count_search(spark: SparkSession, folder: str) -> DataFrame:
    """Audio clusterings of two to ten clusters side by side, to choose how many to use."""
    return compare_cluster_counts(load_silver(spark, folder))


def popularity_surprises(spark: SparkSession, folder: str) -> DataFrame:
    """Each track's popularity against that predicted from its sound by a model that never saw the track."""
    found = forest.predict_unseen(load_silver(spark, folder))
    return found.withColumn("surprise", F.col("popularity") - F.col("prediction"))

"""End-to-end jobs: rebuild gold, build the report tables, run the whole refresh.

Silver is read once and persisted; all gold products, reports and models
are built from it, and one clustering fit serves the three cluster tables.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.operators import clustering as C
from trackscope.operators import forest, gold, reports
from trackscope.operators.layers import bronze_tracks, clean_tracks
from trackscope.operators.silhouette import mean_silhouettes
from trackscope.operators.tiers import artist_tiers
from trackscope.plans.models import save_model
from trackscope.plans.similarity import track_recommendations_from
from trackscope.schema import FEATURES, GOLD_PREFIX
from trackscope.session import job_root
from trackscope.sources import store
from trackscope.sources.paths import modified_at
from trackscope.sources.sinks import write_csv, write_parquet
from trackscope.sources.tables import read_track_rows, table_path
from trackscope.sources.versions import newest_version, replace_table

log = logging.getLogger(__name__)

# Gold products with the key each is published under.
GOLD_KEYS = {
    "artist_popularity": "artists",
    "year_trends": "release_year",
    "genre_analysis": "genres",
    "popularity_segments": "popularity_segment",
    "track_clusters": "id",
    "cluster_profile": "cluster",
    "cluster_centers": "cluster",
    "track_recommendations": "track_id",
}
CLUSTER_TABLES = ("track_clusters", "cluster_profile", "cluster_centers")


def gold_folder_name(table: str) -> str:
    """Output name of a gold table: the cluster tables live under ``audio_clusters``."""
    return f"audio_clusters_{table}" if table in CLUSTER_TABLES else table


def gold_record_prefix(table: str) -> str:
    """Store key prefix of a gold table's records."""
    ns = f"audio_clusters:{table}" if table in CLUSTER_TABLES else table
    return f"{GOLD_PREFIX}{ns}:"


# Default of gold_products' clustering argument: fit from the given silver.
_FIT = object()


def gold_products(silver: DataFrame, products=tuple(GOLD_KEYS), clustering=_FIT) -> dict[str, DataFrame]:
    """The gold products of ``silver`` that meet their minimum (1,000 complete tracks for clusters, 100 for recommendations).

    One clustering fit serves the three cluster tables; pass ``clustering`` to
    reuse a fit the caller already has (None for none).
    """
    spark = silver.sparkSession
    builders: dict[str, Callable[[], DataFrame]] = {
        "artist_popularity": lambda: gold.artist_popularity(silver),
        "year_trends": lambda: gold.year_trends(silver),
        "genre_analysis": lambda: gold.genre_analysis(silver),
        "popularity_segments": lambda: gold.popularity_segments(silver),
    }
    out = {name: builders[name]() for name in products if name in builders}
    if any(p in CLUSTER_TABLES for p in products):
        cl = C.fit_clusters(silver, FEATURES, k=5, min_rows=1000) if clustering is _FIT else clustering
        if cl is not None and cl.stats.count >= 1000:
            shared = cl
            if "track_clusters" in products:
                out["track_clusters"] = C.track_clusters(shared, spark)
            if "cluster_profile" in products:
                out["cluster_profile"] = C.cluster_profile(shared, spark)
            if "cluster_centers" in products:
                out["cluster_centers"] = C.cluster_centers(shared, spark)
    if "track_recommendations" in products:
        recs = track_recommendations_from(silver)
        if recs.limit(1).count() > 0:
            out["track_recommendations"] = recs
    return out


def write_gold(spark: SparkSession, products: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Replace each product's table under ``root/gold``; returns the tables read back.

    They stay readable when another job replaces them.
    """
    return {name: replace_table(df, f"{root}/gold/{gold_folder_name(name)}")[0] for name, df in products.items()}


def export_gold_csv(tables: dict[str, DataFrame], root: str) -> list[tuple[str, str, int]]:
    """Write every gold table as a headed CSV folder; returns (folder name, path, rows)."""
    manifest = []
    for name, df in tables.items():
        folder = gold_folder_name(name)
        path = f"{root}/gold_csv/{folder}"
        manifest.append((folder, path, write_csv(df, path)))
    return manifest


def publish_gold(tables: dict[str, DataFrame], store_path: str) -> list[tuple[str, int]]:
    """Publish each gold table to the store, replacing its earlier records; returns (table, records)."""
    counts = []
    for name, df in tables.items():
        records = store.encode_records(df, gold_record_prefix(name), GOLD_KEYS[name])
        counts.append((name, store.replace_records(records, store_path, "gold:" + gold_record_prefix(name)[len(GOLD_PREFIX):-1], "gold")))
    return counts


def _stored_silver(spark: SparkSession, folder: str, root: str) -> DataFrame:
    path = root + "/silver"
    stored = newest_version(spark, path)
    if stored:
        silver = spark.read.parquet(stored)
        if silver.limit(1).count() > 0:
            return silver
    log.info("no stored silver at %s; rebuilding it", path)
    return replace_table(clean_tracks(bronze_tracks(read_track_rows(spark, folder))), path)[0]


def _manifest(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def built_gold(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Gold built from the stored silver of ``folder`` (rebuilt first when absent or empty).

    Silver and gold lie in a folder of their own for each state of the raw rows.
    """
    source = table_path(folder, "track_rows")
    state = f"{source} {modified_at(spark, source)}"
    root = job_root(spark, "gold_rebuild") + "/" + hashlib.sha256(state.encode()).hexdigest()[:16]
    silver = _stored_silver(spark, folder, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_gold(spark, gold_products(silver), root)
    finally:
        silver.unpersist()


def gold_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every gold product from stored silver (rebuilt first when absent or empty).

    Each product is written as its own table, as headed CSV, and published to
    the key-value store under its declared key.  Returns ``table_name, rows``.
    """
    root = job_root(spark, "gold_rebuild")
    tables = built_gold(spark, folder)
    export_gold_csv(tables, root)
    publish_gold(tables, root + "/store")
    rows = [(name, tables[name].count()) for name in GOLD_KEYS if name in tables]
    return _manifest(spark, rows, "table_name string, rows bigint")


def gold_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write every gold table as a headed CSV folder; returns ``table_name, path, rows``."""
    tables = built_gold(spark, folder)
    manifest = export_gold_csv({n: tables[n] for n in GOLD_KEYS if n in tables}, job_root(spark, "gold_export_csv"))
    return _manifest(spark, manifest, "table_name string, path string, rows bigint")


def gold_publish_records(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each gold table to the store under its declared key; returns ``table_name, records``."""
    tables = built_gold(spark, folder)
    counts = publish_gold({n: tables[n] for n in GOLD_KEYS if n in tables}, job_root(spark, "gold_publish_records") + "/store")
    return _manifest(spark, counts, "table_name string, records bigint")


def store_gold_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild gold from the refined records held in the key-value store; returns ``table_name, rows``."""
    from trackscope.plans.store import load_state

    root = job_root(spark, "store_gold_rebuild")
    silver = store.decode_silver(load_state(spark, folder)).drop("record_key")
    write_parquet(silver, root + "/silver_from_store")
    silver = spark.read.parquet(root + "/silver_from_store")
    tables = write_gold(spark, gold_products(silver), root)
    rows = [(name, tables[name].count()) for name in GOLD_KEYS if name in tables]
    return _manifest(spark, rows, "table_name string, rows bigint")


REPORTS = [
    "top_artists",
    "releases_by_year",
    "segment_counts",
    "cluster_counts",
    "cluster_profile_matrix",
    "segment_share",
    "cluster_segment_crosstab",
    "cluster_centers_long",
    "artist_tiers",
]


def report_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> dict[str, DataFrame | None]:
    """The tables behind the nine catalog charts, built from gold; None where the input is missing."""
    out: dict[str, DataFrame | None] = {}
    artists = tables.get("artist_popularity")
    out["top_artists"] = reports.top_artists(artists) if artists is not None else None
    years = tables.get("year_trends")
    out["releases_by_year"] = reports.releases_by_year(years) if years is not None else None
    segments = tables.get("popularity_segments")
    out["segment_counts"] = reports.segment_counts(segments) if segments is not None else None
    clusters = tables.get("track_clusters")
    profile = tables.get("cluster_profile")
    centers = tables.get("cluster_centers")
    out["cluster_counts"] = (
        clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("track_count")).orderBy("cluster") if clusters is not None else None
    )
    out["cluster_profile_matrix"] = C.cluster_profile_matrix(profile) if profile is not None else None
    out["segment_share"] = reports.segment_share(segments) if segments is not None else None
    if clusters is not None:
        shared = C.Clustering(clusters, None, None, [], 0.0, 5, FEATURES)
        out["cluster_segment_crosstab"] = C.cluster_segment_crosstab(shared, spark)
    else:
        out["cluster_segment_crosstab"] = None
    out["cluster_centers_long"] = C.cluster_centers_long(centers) if centers is not None else None
    tiers = artist_tiers(artists) if artists is not None else None
    out["artist_tiers"] = tiers if tiers is not None and tiers.limit(1).count() > 0 else None
    return out


def write_reports(spark: SparkSession, built: dict[str, DataFrame | None], root: str) -> list[tuple[str, bool, int]]:
    rows = []
    for name in REPORTS:
        df = built.get(name)
        if df is None:
            rows.append((name, False, 0))
        else:
            rows.append((name, True, write_parquet(df, f"{root}/reports/{name}")))
    return rows


def report_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the nine report tables from gold; returns ``report, produced, rows``."""
    root = job_root(spark, "report_bundle")
    rows = write_reports(spark, report_tables(spark, built_gold(spark, folder)), root)
    return _manifest(spark, rows, "report string, produced boolean, rows bigint")


FULL_REFRESH_GOLD = (
    "artist_popularity",
    "year_trends",
    "popularity_segments",
    "track_clusters",
    "cluster_profile",
    "cluster_centers",
    "track_recommendations",
)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole refresh from raw rows: bronze, silver (and its CSV), gold, reports and models.

    Every table is replaced, so the result does not depend on earlier runs.
    Logs the clustering's sample count and silhouette and the model's MSE and
    R2; any failing step raises.  Returns ``layer, records`` for bronze,
    silver and gold (the sum of the written gold tables' rows).
    """
    root = job_root(spark, "full_refresh")
    bronze_rows = write_parquet(bronze_tracks(read_track_rows(spark, folder)), root + "/bronze")
    bronze = spark.read.parquet(root + "/bronze")
    silver_rows = write_parquet(clean_tracks(bronze), root + "/silver")
    silver = spark.read.parquet(root + "/silver").persist(StorageLevel.MEMORY_AND_DISK)
    write_csv(silver, root + "/silver_csv")
    # One fit serves the cluster tables (1,000 complete tracks) and the saved model (100).
    cl = C.fit_clusters(silver, FEATURES, k=5, min_rows=100)
    tables = write_gold(spark, gold_products(silver, FULL_REFRESH_GOLD, clustering=cl), root)
    gold_rows = sum(t.count() for t in tables.values())
    write_reports(spark, report_tables(spark, tables), root)

    if cl is not None:
        save_model(spark, cl.model, root + "/models/kmeans_audio_clusters", FEATURES, cl.stats)
        points = cl.assigned.select("id", "cluster", *[F.col(C.z_column(f)).alias(f) for f in FEATURES])
        score = mean_silhouettes(points, FEATURES, {"cluster": cl.k})["cluster"]
        log.info("clustering: %d samples, silhouette %.6f", cl.stats.count, score)
    pm = forest.fit_popularity_model(silver)
    save_model(spark, pm.model, root + "/models/popularity_predictor", pm.predictors)
    metrics = forest.regression_metrics(pm.predictions, pm.train.count()).first()
    log.info("popularity model: mse %.4f, r2 %.4f", metrics["mse"], metrics["r2"])
    silver.unpersist()
    rows = [("bronze", bronze_rows), ("silver", silver_rows), ("gold", gold_rows)]
    return _manifest(spark, rows, "layer string, records bigint")

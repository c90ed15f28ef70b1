"""Jobs over the key-value store's write log and the CSV export text."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.operators.history import record_versions
from trackscope.operators.layers import clean_tracks, first_per_key
from trackscope.operators.repair import damaged_records, restore_records
from trackscope.schema import SILVER_PREFIX
from trackscope.session import job_root
from trackscope.sources import store
from trackscope.sources.csv_lines import parse_csv_lines
from trackscope.sources.tables import read_store_writes, read_track_csv_lines
from trackscope.sources.versions import new_version, replace_table

log = logging.getLogger(__name__)


def load_state(spark: SparkSession, folder: str) -> DataFrame:
    """The store's current contents resolved from its write log."""
    return store.current_state(read_store_writes(spark, folder))


def store_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest write per key, deleted keys removed, with each key's layer."""
    return load_state(spark, folder)


def store_layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current records per layer and in total."""
    return store.layer_counts(load_state(spark, folder))


def store_decode_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Current raw records decoded into typed rows."""
    return store.decode_bronze(load_state(spark, folder))


def store_decode_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Current refined records decoded into typed silver rows."""
    return store.decode_silver(load_state(spark, folder))


def store_top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 stored artist summaries with the most tracks."""
    return store.top_artist_records(load_state(spark, folder))


def refresh_silver_records(raw_records: DataFrame, artist_sep: str = ", ") -> DataFrame:
    """Refine decoded raw store records: one per track id (smallest store key wins), keyed ``tracks:clean:<id>``."""
    kept = first_per_key(raw_records.where(F.col("track_id").isNotNull()), "track_id", "record_key")
    refined = clean_tracks(kept.drop("record_key"), artist_sep=artist_sep)
    return refined.select(F.concat(F.lit(SILVER_PREFIX), F.col("id")).alias("record_key"), *refined.columns)


def store_silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refine the store's current raw records and replace its refined records with them.

    The store's current contents are materialized as a table partitioned by
    namespace; the refined namespace is then replaced in place.
    """
    state = load_state(spark, folder)
    refined = refresh_silver_records(store.decode_bronze(state))
    root = job_root(spark, "store_silver_refresh")
    store_path = new_version(root + "/store")
    store.materialize_store(state, store_path)
    table, _ = replace_table(refined, root + "/refined")
    records = store.encode_records(table.drop("record_key"), SILVER_PREFIX, "id")
    store.replace_records(records, store_path, "clean", "silver")
    return table


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the CSV export lines into typed raw rows; write rows, quarantine and a scan report.

    Returns the parsed rows.  The report holds the rows read and the lines
    quarantined.
    """
    scan = parse_csv_lines(read_track_csv_lines(spark, folder))
    root = job_root(spark, "csv_scan")
    table, rows = replace_table(scan.rows, root + "/rows")
    _, quarantined = replace_table(scan.quarantine, root + "/quarantine")
    replace_table(spark.createDataFrame([(rows, quarantined)], "rows_read long, lines_quarantined long"), root + "/report")
    log.info("csv scan: %d rows read, %d lines quarantined", rows, quarantined)
    return table


def store_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every stored record, with the writes between which it held."""
    return record_versions(read_store_writes(spark, folder))


def store_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Damaged records and the versions that restore them.

    Writes the store's contents with the restored values in place, and a
    report of how many records were restored and how many could not be.
    """
    writes = read_store_writes(spark, folder)
    root = job_root(spark, "store_repair")
    repairs, damaged = replace_table(damaged_records(writes), root + "/repairs")
    store.materialize_store(restore_records(store.current_state(writes), repairs), new_version(root + "/store"))
    restored = repairs.where("restored_seq is not null").count()
    replace_table(spark.createDataFrame([(restored, damaged - restored)], "restored long, not_restored long"), root + "/report")
    log.info("store repair: %d records restored, %d not", restored, damaged - restored)
    return repairs

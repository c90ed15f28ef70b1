"""Jobs exporting silver: headed CSV, JSON Lines and key-value records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackscope.plans.catalog import load_silver
from trackscope.schema import SILVER_PREFIX
from trackscope.session import job_root
from trackscope.sources import store
from trackscope.sources.sinks import write_csv, write_json_lines
from trackscope.sources.versions import new_version


def _rows_written(spark: SparkSession, rows: int) -> DataFrame:
    return spark.createDataFrame([(int(rows),)], "rows long")


def silver_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver as one headed CSV folder (lists as JSON text), replacing the old one; one row: rows written."""
    path = job_root(spark, "silver_export_csv") + "/silver_csv"
    return _rows_written(spark, write_csv(load_silver(spark, folder), path))


def json_lines_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver as JSON Lines, replacing earlier output; one row: lines written."""
    path = job_root(spark, "json_lines_export") + "/silver_jsonl"
    return _rows_written(spark, write_json_lines(load_silver(spark, folder), path))


def silver_encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Encode silver as store records ``tracks:clean:<id>`` and replace the store's refined records."""
    records = store.encode_records(load_silver(spark, folder), SILVER_PREFIX, "id")
    path = new_version(job_root(spark, "silver_encode_records") + "/store")
    store.replace_records(records, path, "clean", "silver")
    return spark.read.parquet(path).where("namespace = 'clean'").select("key", "value")

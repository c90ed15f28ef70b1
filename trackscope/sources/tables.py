"""Reading the catalog's input tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackscope.schema import RAW_COLUMNS


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (one ``<name>.parquet`` per table)."""
    return folder.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_track_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw catalog rows, one per export line, in the export's column order."""
    return read_table(spark, folder, "track_rows").select(*RAW_COLUMNS)


def read_track_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The export as text lines: ``line_id, file_name, line_no, line``."""
    return read_table(spark, folder, "track_csv_lines")


def read_store_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Write log of the key-value store: ``seq, key, value, written_at``."""
    return read_table(spark, folder, "store_writes")


def read_track_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Similar-track requests: ``request_id, track_id, n_recommendations, requested_at``."""
    return read_table(spark, folder, "track_requests")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embedding vectors: ``vec_id, embedding, label``."""
    return read_table(spark, folder, "embeddings")

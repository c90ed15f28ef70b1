"""Incremental silver: merge batches of new raw rows into silver by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.operators.layers import bronze_tracks, clean_tracks
from trackscope.schema import SILVER_SCHEMA
from trackscope.streaming.upsert import append_batch, read_latest


def merge_silver_batch(raw_batch: DataFrame, silver_path: str, batch_id: int, artist_sep: str = ", ") -> None:
    """Refine one batch of raw rows and upsert it into silver by id (highest ``src_pos`` wins).

    Only rows of the batch's ids are written.
    """
    append_batch(clean_tracks(bronze_tracks(raw_batch), artist_sep=artist_sep), silver_path, "id", "src_pos", batch_id)


def src_pos_batches(raw: DataFrame, n_batches: int) -> list[tuple[int, int]]:
    """Split the ``src_pos`` range into ``n_batches`` consecutive [lo, hi) ranges (only the bounds reach the driver)."""
    row = raw.agg(F.min("src_pos").alias("lo"), F.max("src_pos").alias("hi")).first()
    if row is None or row["lo"] is None:
        return []
    lo, hi = int(row["lo"]), int(row["hi"]) + 1
    step = max(1, -(-(hi - lo) // n_batches))
    return [(a, min(a + step, hi)) for a in range(lo, hi, step)]


def incremental_silver(spark: SparkSession, raw: DataFrame, silver_path: str, n_batches: int = 4) -> DataFrame:
    """Apply ``raw`` to silver in ``n_batches`` src_pos ranges, in increasing order; returns silver."""
    for i, (lo, hi) in enumerate(src_pos_batches(raw, n_batches)):
        merge_silver_batch(raw.where((F.col("src_pos") >= lo) & (F.col("src_pos") < hi)), silver_path, i)
    return read_latest(spark, silver_path, SILVER_SCHEMA, "id", "src_pos")

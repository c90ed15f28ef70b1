"""Streaming and incremental jobs over the catalog's folders.

Each stream keeps its table and its checkpoint side by side in a folder of its
own for each input, so that a later session resumes where the last one stopped.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.operators.layers import latest_per_key, nan_to_null_columns
from trackscope.schema import FEATURES
from trackscope.session import job_root
from trackscope.sources.materialize import unique_folder
from trackscope.sources.paths import is_folder, modified_at
from trackscope.sources.tables import read_track_rows, table_path
from trackscope.streaming import jobs
from trackscope.streaming.merge import incremental_silver


def _stream_root(spark: SparkSession, job: str, source: str) -> str:
    """The folder of one stream: a folder source keeps its own as files arrive; a replaced single file gets a new one."""
    name = source if is_folder(spark, source) else f"{source} {modified_at(spark, source)}"
    return job_root(spark, job) + "/" + hashlib.sha256(name.encode()).hexdigest()[:16]


def bronze_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze maintained from the raw rows read as a file stream, upserting by track id."""
    source = table_path(folder, "track_rows")
    return jobs.bronze_stream(spark, source, _stream_root(spark, "bronze_stream_upsert", source))


def store_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The store's current contents maintained from its write log read as a stream."""
    source = table_path(folder, "store_writes")
    return jobs.store_state_stream(spark, source, _stream_root(spark, "store_state_stream", source))


def csv_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines ingested into bronze as they arrive, bad lines set aside."""
    source = table_path(folder, "track_csv_lines")
    return jobs.csv_stream(spark, source, _stream_root(spark, "csv_stream_ingest", source))


def request_monitor_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many similar-track requests the catalog can answer; the requests are read as a stream."""
    source = table_path(folder, "track_requests")
    needed = ["track_id", "src_pos", *FEATURES]
    tracks = nan_to_null_columns(latest_per_key(read_track_rows(spark, folder).select(needed), "track_id", "src_pos"))
    complete = reduce(and_, [F.col(name).isNotNull() for name in FEATURES])
    catalog = tracks.select("track_id", complete.alias("complete"))
    return jobs.request_days(spark, source, catalog, _stream_root(spark, "request_monitor_stream", source))


def silver_incremental_merge(spark: SparkSession, folder: str, n_batches: int = 4) -> DataFrame:
    """A new silver table grown by merging the raw rows in src_pos batches; returns silver after the last."""
    path = unique_folder(job_root(spark, "silver_incremental_merge"), "silver")
    return incremental_silver(spark, read_track_rows(spark, folder), path, n_batches)

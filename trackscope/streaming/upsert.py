"""Keyed tables kept as appended batches: the highest order value per key wins when they are read.

A table is a folder with two parts.  ``changes/batch=<n>`` holds the winning
rows of batch ``n``; writing a batch leaves every earlier file as it is, and a
batch that Structured Streaming replays after a failure replaces only its own
folder.  ``snapshots/upto=<n>`` holds the resolved table after batch ``n``,
written once in ``SNAPSHOT_EVERY`` batches, so that reading resolves one
snapshot and the batches after it.  Earlier batches and snapshots stay until
their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackscope.operators.layers import latest_per_key
from trackscope.sources.paths import child_names, path_exists
from trackscope.sources.sinks import write_parquet

SNAPSHOT_EVERY = 32


def finished_parts(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the completely written parts ``<prefix>=<n>`` of a folder, in order."""
    numbers = (int(n.removeprefix(prefix + "=")) for n in child_names(spark, folder) if n.startswith(prefix + "="))
    return sorted(n for n in numbers if path_exists(spark, f"{folder}/{prefix}={n}/_SUCCESS"))


def read_latest(spark: SparkSession, path: str, schema: T.StructType, key: str, order_col: str) -> DataFrame:
    """The table at ``path``: per key the row with the highest ``order_col`` (no rows before the first batch)."""
    snapshots = finished_parts(spark, path + "/snapshots", "upto")
    start = snapshots[-1] if snapshots else -1
    parts = [f"{path}/changes/batch={n}" for n in finished_parts(spark, path + "/changes", "batch") if n > start]
    if snapshots:
        parts.append(f"{path}/snapshots/upto={start}")
    if not parts:
        return spark.createDataFrame([], schema)
    # Each part is a plain folder of rows: without a common base path no column is derived from its name.
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*parts)
    return latest_per_key(rows, key, order_col, repeats=True)


def append_batch(
    batch: DataFrame, path: str, key: str, order_col: str, batch_id: int, snapshot_every: int = SNAPSHOT_EVERY
) -> None:
    """Add the winning rows of ``batch`` to the table at ``path`` as batch ``batch_id``."""
    write_parquet(latest_per_key(batch, key, order_col, repeats=True), f"{path}/changes/batch={batch_id}")
    if (batch_id + 1) % snapshot_every == 0 and not path_exists(batch.sparkSession, f"{path}/snapshots/upto={batch_id}/_SUCCESS"):
        resolved = read_latest(batch.sparkSession, path, batch.schema, key, order_col)
        write_parquet(resolved, f"{path}/snapshots/upto={batch_id}")

"""Streaming jobs: bronze from raw rows or export lines, the store's state from its log, daily request counts.

Each reads a table of parquet files as a stream with a declared schema,
processes what has arrived (``availableNow``) and appends every micro-batch to
its keyed table with ``foreachBatch``.  Progress is kept in a checkpoint, so
stopping and restarting resumes without losing or doubling keys; running again
after nothing new has arrived leaves the table as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackscope.operators.layers import nan_to_null_columns
from trackscope.schema import CSV_LINES_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, REQUESTS_SCHEMA, STORE_WRITES_SCHEMA
from trackscope.sources.csv_lines import parse_csv_lines
from trackscope.sources.paths import is_folder, path_exists
from trackscope.sources.sinks import write_parquet
from trackscope.streaming.upsert import append_batch, finished_parts, read_latest

FILES_PER_BATCH = 1000

DAYS_SCHEMA = "day date, requests long, answered long, incomplete long, unknown long, unnamed long, fallback_share double"


def table_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A parquet table, one file or a folder of files, as a stream of its rows."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, path):
        return reader.parquet(path)
    # File streams watch folders: watch the file's own for its name.
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    writer = stream.writeStream.foreachBatch(handler).outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def bronze_stream(spark: SparkSession, source: str, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Upsert arriving raw track rows into ``root/bronze`` (highest ``src_pos`` per track id wins)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(nan_to_null_columns(batch.select(*RAW_COLUMNS)), root + "/bronze", "track_id", "src_pos", batch_id)

    _run(table_stream(spark, source, RAW_SCHEMA, files_per_batch), handle, root + "/checkpoint")
    return read_latest(spark, root + "/bronze", RAW_SCHEMA, "track_id", "src_pos")


def csv_stream(spark: SparkSession, source: str, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Parse arriving export lines, set bad ones aside and upsert the rows into ``root/bronze``.

    Bad lines go to ``root/quarantine`` in one folder for each batch, so a
    replayed batch replaces its own lines instead of adding them twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        scan = parse_csv_lines(batch.select("file_name", "line_no", "line"))
        write_parquet(scan.quarantine, f"{root}/quarantine/batch={batch_id}")
        append_batch(scan.rows.select(*RAW_COLUMNS), root + "/bronze", "track_id", "src_pos", batch_id)

    _run(table_stream(spark, source, CSV_LINES_SCHEMA, files_per_batch), handle, root + "/checkpoint")
    return read_latest(spark, root + "/bronze", RAW_SCHEMA, "track_id", "src_pos")


def request_days(spark: SparkSession, source: str, catalog: DataFrame, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Count each day's similar-track requests by how the catalog can answer them.

    ``catalog`` has ``track_id, complete``, one row per track; it is written
    under ``root`` by the first start and later ones go on with it.  The counts
    are the stream's own state, one row per UTC day without a watermark, so a
    request of any age counts in its day.  Each micro-batch writes all days to
    a folder of its own; the newest complete one is the result.
    """
    if not path_exists(spark, root + "/catalog/_SUCCESS"):
        write_parquet(catalog, root + "/catalog")
    known = spark.read.schema(catalog.schema).parquet(root + "/catalog")
    requests = table_stream(spark, source, REQUESTS_SCHEMA, files_per_batch)
    day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / 86_400_000_000).cast("int"))
    status = F.when(F.col("track_id").isNull(), "unnamed").when(F.col("complete"), "answered")
    status = status.when(~F.col("complete"), "incomplete").otherwise("unknown")
    judged = requests.join(known, "track_id", "left").select(day.alias("day"), status.alias("status"))
    kinds = ["answered", "incomplete", "unknown", "unnamed"]
    days = judged.groupBy("day").agg(F.count("*").alias("requests"), *[F.count_if(F.col("status") == x).alias(x) for x in kinds])
    share = (F.col("requests") - F.col("answered")) / F.col("requests")
    days = days.withColumn("fallback_share", share)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, f"{root}/days/upto={batch_id}")

    _run(days, handle, root + "/checkpoint", "complete")
    written = finished_parts(spark, root + "/days", "upto")
    if not written:
        return spark.createDataFrame([], DAYS_SCHEMA)
    return spark.read.schema(DAYS_SCHEMA).parquet(f"{root}/days/upto={written[-1]}")


def store_state_stream(spark: SparkSession, source: str, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the store's contents from its write log: per key the highest ``seq`` wins, deletes included.

    Deleted keys stay in the state table as tombstones (NULL value) so that an
    older write arriving later cannot bring them back; the returned view
    leaves them out.  Client clocks (``written_at``) play no part.
    """
    state_schema = T.StructType([STORE_WRITES_SCHEMA[c] for c in ("key", "value", "seq")])

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.select(*state_schema.names), root + "/state", "key", "seq", batch_id)

    _run(table_stream(spark, source, STORE_WRITES_SCHEMA, files_per_batch), handle, root + "/checkpoint")
    return read_latest(spark, root + "/state", state_schema, "key", "seq").where(F.col("value").isNotNull())

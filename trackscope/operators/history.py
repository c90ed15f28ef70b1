"""Change history of a keyed write log: one row per version of a record, with the writes that it held for.

A version is an unbroken run of a key's writes with one value.  Runs are found
within ranges of the write order first, so that a key that holds much of the
log is shared by many tasks; a run that goes on in the next range is joined
with it through one summary row per key and range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Writes are ordered in ranges of so many order values.
RANGE_WIDTH = 1 << 20


def record_versions(writes: DataFrame, range_width: int = RANGE_WIDTH) -> DataFrame:
    """``key, version, value, valid_from, valid_to, writes`` from a log of (seq, key, value).

    ``seq`` is unique and orders the writes.  A NULL value deletes the key: it
    ends the version before it and gives no row.  ``valid_from`` is the run's
    first write and ``valid_to`` the key's next write after it, NULL while the
    version holds.  After write ``s`` the store holds the versions with
    ``valid_from <= s`` and ``valid_to`` NULL or above ``s``.
    """
    log = writes.select("key", "seq", "value", F.floor(F.col("seq") / range_width).alias("range"))
    in_range = Window.partitionBy("key", "range").orderBy("seq")
    same = F.col("value").eqNullSafe(F.lag("value").over(in_range)) & (F.row_number().over(in_range) > 1)
    numbered = log.withColumn("starts", ~same).withColumn("run", F.sum(F.col("starts").cast("int")).over(in_range))
    runs = numbered.groupBy("key", "range", "run").agg(
        F.min("seq").alias("valid_from"), F.count("*").alias("writes"), F.first("value").alias("value")
    )

    # What a range needs to know of the key's ranges before and after it.
    ends = runs.groupBy("key", "range").agg(
        F.min("valid_from").alias("first_seq"),
        F.min_by("value", "run").alias("first_value"),
        F.max_by("value", "run").alias("last_value"),
        F.count("value").alias("versions"),
    )
    by_range = Window.partitionBy("key").orderBy("range")
    goes_on = F.col("first_value").isNotNull() & F.coalesce(F.col("first_value") == F.lag("last_value").over(by_range), F.lit(False))
    ends = ends.withColumn("goes_on", goes_on.cast("int"))
    ends = ends.select(
        "key",
        "range",
        F.lead("first_seq").over(by_range).alias("next_seq"),
        (F.sum(F.col("versions") - F.col("goes_on")).over(by_range) - F.col("versions")).alias("earlier"),
    )

    by_run = Window.partitionBy("key", "range").orderBy("run")
    placed = runs.select(
        "*", F.lead("valid_from").over(by_run).alias("in_range_to"), F.count("value").over(by_run).alias("place")
    )
    parts = placed.where("value is not null").join(ends, ["key", "range"])
    version = (F.col("earlier") + F.col("place")).cast("int").alias("version")
    return (
        parts.groupBy("key", version)
        .agg(
            F.first("value").alias("value"),
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("in_range_to", "next_seq"), "valid_from").alias("valid_to"),
            F.sum("writes").alias("writes"),
        )
        .select("key", "version", "value", "valid_from", "valid_to", "writes")
    )


# DuckDB reference SQL over the ``store_writes`` view.
STORE_HISTORY_SQL = """WITH marked AS (
  SELECT key, seq, value, CASE WHEN row_number() OVER w > 1 AND value IS NOT DISTINCT FROM lag(value) OVER w THEN 0 ELSE 1 END AS starts
  FROM store_writes WINDOW w AS (PARTITION BY key ORDER BY seq)),
runs AS (
  SELECT key, run, any_value(value) AS value, min(seq) AS valid_from, count(*) AS writes
  FROM (SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY seq) AS run FROM marked) GROUP BY key, run),
bounded AS (SELECT *, lead(valid_from) OVER (PARTITION BY key ORDER BY run) AS valid_to FROM runs)
SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY run) AS INTEGER) AS version, value, valid_from, valid_to, writes
FROM bounded WHERE value IS NOT NULL"""

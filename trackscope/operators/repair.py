"""Damaged records of the key-value store, restored from the last sound version in its write log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.operators.layers import latest_per_key
from trackscope.sources.store import keep_last_fields, parse_record


def damaged_records(writes: DataFrame) -> DataFrame:
    """``key, damaged_seq, restored_seq, value`` for each key whose last write is not one JSON object.

    ``value`` is the text of the key's latest sound write and ``restored_seq``
    its place in the log; both are NULL when there is none, or when the key was
    deleted after it.  Only last writes and the logs of damaged keys are parsed.
    """
    keep_last_fields(writes.sparkSession)
    log = writes.select("key", "seq", "value")
    last = latest_per_key(log.where("key is not null"), "key", "seq")
    damaged = last.where(F.col("value").isNotNull() & parse_record("value").isNull()).select("key", F.col("seq").alias("damaged_seq"))
    sound = F.when(parse_record("value").isNotNull(), F.struct("seq", "value"))
    found = log.join(damaged, "key").groupBy("key", "damaged_seq").agg(
        F.max(sound).alias("sound"), F.max(F.when(F.col("value").isNull(), F.col("seq"))).alias("deleted")
    )
    usable = F.when(F.col("deleted").isNull() | (F.col("sound.seq") > F.col("deleted")), F.col("sound"))
    return found.withColumn("sound", usable).select(
        "key", "damaged_seq", F.col("sound.seq").alias("restored_seq"), F.col("sound.value").alias("value")
    )


def restore_records(state: DataFrame, repairs: DataFrame) -> DataFrame:
    """The store's contents with the values of restored keys in place; all else is unchanged."""
    restored = repairs.where("restored_seq is not null").select("key", F.col("value").alias("__restored"))
    values = F.coalesce("__restored", "value").alias("value")
    return state.join(restored, "key", "left").select(*[values if c == "value" else F.col(c) for c in state.columns])

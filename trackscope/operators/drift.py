"""Drift between two tables: per column, the share of missing values and how far the distributions lie apart.

Equal values are counted on both sides in one aggregate, so a common value is
combined before its shuffle.  Cumulated shares come from range partitions: a
running sum within each, and the totals of those before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackscope.functions.columns import nan_to_null
from trackscope.sources.materialize import materialize


def _counted(old: DataFrame, new: DataFrame, columns: Sequence[str], value) -> DataFrame:
    """``column_name, v, old, new``: how many rows of each table hold value ``v``, NULL included."""

    def entries(df: DataFrame, side: str) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("column_name"), value(F.col(f"`{c}`")).alias("v")) for c in columns]
        return df.select(F.inline(F.array(*cells))).withColumn("side", F.lit(side))

    both = entries(old, "old").unionByName(entries(new, "new"))
    return both.groupBy("column_name", "v").agg(*[F.count_if(F.col("side") == side).alias(side) for side in ("old", "new")])


def column_drift(old: DataFrame, new: DataFrame, ordered: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """``column_name, catalog_missing, export_missing, shift`` for each column of the ``old`` and ``new`` rows.

    ``shift`` runs from 0 to 1 over the values present: for ``ordered``
    (numeric) columns the largest distance between the cumulated shares, for
    ``labels`` half the summed distance between the values' shares.  It is NULL
    when a side has no value; a missing share is NULL for an empty table.
    """
    old, new = materialize(old.select(*ordered, *labels), "drift_old"), materialize(new.select(*ordered, *labels), "drift_new")
    numbers = _counted(old, new, ordered, lambda c: nan_to_null(c.cast("double")))
    placed = materialize(numbers.repartitionByRange("column_name", "v").withColumn("part", F.spark_partition_id()), "drift_values")
    texts = materialize(_counted(old, new, labels, lambda c: c.cast("string")), "drift_labels")

    counts = ["column_name", F.col("v").isNotNull().cast("int").alias("present"), "old", "new"]
    totals = placed.select(counts).unionByName(texts.select(counts)).groupBy("column_name").agg(
        *[F.sum(F.col(side) * F.col("present")).alias(f"{side}_present") for side in ("old", "new")],
        *[F.sum(side).alias(f"{side}_rows") for side in ("old", "new")],
    )

    # One row per column and range partition.
    before = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.where("v is not null").groupBy("column_name", "part").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    starts = parts.select("column_name", "part", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in ("old", "new")])
    within = Window.partitionBy("column_name", "part").orderBy("v")
    running = placed.where("v is not null").select("column_name", "part", *[F.sum(s).over(within).alias(s) for s in ("old", "new")])
    upto = running.join(starts, ["column_name", "part"]).join(F.broadcast(totals), "column_name")

    def share(side: str, count: Column) -> Column:
        return F.try_divide(count.cast("double"), F.col(f"{side}_present").cast("double"))

    apart = [share(s, F.col(s) + F.col(f"{s}_before")) for s in ("old", "new")]
    steps = upto.groupBy("column_name").agg(F.max(F.abs(apart[0] - apart[1])).alias("shift"))
    shares = [share(s, F.col(s)) for s in ("old", "new")]
    valued = texts.where("v is not null").join(F.broadcast(totals), "column_name")
    sums = valued.groupBy("column_name").agg((F.sum(F.abs(shares[0] - shares[1])) / 2).alias("shift"))

    missing = [(F.lit(1.0) - F.try_divide(F.col(f"{s}_present").cast("double"), F.col(f"{s}_rows").cast("double"))) for s in ("old", "new")]
    names = old.sparkSession.createDataFrame([(c,) for c in [*ordered, *labels]], "column_name string")
    return (
        F.broadcast(names)
        .join(totals, "column_name", "left")
        .join(steps.unionByName(sums), "column_name", "left")
        .select("column_name", missing[0].alias("catalog_missing"), missing[1].alias("export_missing"), "shift")
    )

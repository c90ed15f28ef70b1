"""Rows that counting n-grams sends between tasks; all texts are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from trackscope.llm import interpolated_lm


def test_one_row_for_each_chunk_and_hash_range(spark):
    docs = spark.range(400).select((F.col("id") % 5).cast("int").alias("chunk"), F.concat_ws(" ", F.lit("some words"), F.col("id"), F.col("id") + 7).alias("text"))
    chunks = interpolated_lm.Chunks(3, 1, 1)
    for tasks in (1, 8):
        rows = interpolated_lm.count_requests(docs.repartition(tasks), chunks, 4).select("chunk", "part").collect()
        assert len(rows) == len(set(rows)) == 5 * 4

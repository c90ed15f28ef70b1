"""Cutting lineage with a written table in the session's shared checkpoint folder.

A DataFrame read several times is written once as parquet under
``spark.checkpoint.dir`` and read back.  Unlike ``Dataset.checkpoint`` the
read-back plan starts clean (no constraints carried over from the original
plan, whose derivation can explode with many aliased columns), and parquet
keeps column pruning and filter pushdown for the readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from trackscope.session import checkpoint_root


def unique_folder(root: str, label: str) -> str:
    """Path of a new folder under ``root``."""
    return f"{root.rstrip('/')}/tables/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint root and return it read back."""
    spark = df.sparkSession
    path = unique_folder(checkpoint_root(spark), label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

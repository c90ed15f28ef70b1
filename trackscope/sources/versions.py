"""Tables that are replaced as a whole, one folder for each version.

A table is a folder; each write adds a version folder of its own and readers
take the newest complete one.  A DataFrame over an earlier version therefore
stays readable.  Old versions stay until their owner removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from trackscope.sources.paths import child_names, path_exists
from trackscope.sources.sinks import write_parquet

_PREFIX = "version="


def new_version(path: str) -> str:
    """Folder for the next version of the table at ``path``; later ones sort behind it."""
    return f"{path.rstrip('/')}/{_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` as the newest version of the table at ``path``; return it read back, with its rows."""
    version = new_version(path)
    rows = write_parquet(df, version)
    return df.sparkSession.read.schema(df.schema).parquet(version), rows


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the table at ``path``, if there is one."""
    names = sorted((n for n in child_names(spark, path) if n.startswith(_PREFIX)), reverse=True)
    return next((f"{path.rstrip('/')}/{n}" for n in names if path_exists(spark, f"{path.rstrip('/')}/{n}/_SUCCESS")), None)

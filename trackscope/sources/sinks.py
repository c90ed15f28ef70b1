"""Sinks: parquet tables, headed CSV folders and JSON Lines, each returning rows written.

Row counts come from an ``Observation`` attached to the write itself, so no
second pass over the data is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text form of timestamps without zone in CSV and JSON output (ISO 8601).
ISO_TIMESTAMP_NTZ = "yyyy-MM-dd'T'HH:mm:ss"


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
) -> int:
    """Write ``df`` as a parquet table and return the rows written."""
    observed, obs = _observed(df, "parquet_write")
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0) or 0)


def to_text_columns(df: DataFrame) -> DataFrame:
    """List, map and struct columns as JSON text, for sinks that hold only scalars."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c, {"ignoreNullFields": "false", "timestampNTZFormat": ISO_TIMESTAMP_NTZ})
        out.append(c.alias(f.name))
    return df.select(*out)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write a headed CSV folder and return the data rows written.

    No index column; fields holding the separator, quotes or line breaks are
    quoted with doubled quotes; NULL is an empty field; lists as JSON text;
    timestamps as ISO text; booleans as true/false.
    """
    observed, obs = _observed(to_text_columns(df), "csv_write")
    (
        observed.write.mode(mode)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("timestampNTZFormat", ISO_TIMESTAMP_NTZ)
        .csv(path)
    )
    return int(obs.get.get("rows", 0) or 0)


def read_csv(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with the table's schema.

    List and struct columns are parsed from their JSON text.  Fields may hold
    line breaks, so each file is read by one task.
    """
    text_schema = T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else f.dataType, True)
            for f in schema.fields
        ]
    )
    df = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampNTZFormat", ISO_TIMESTAMP_NTZ)
        .schema(text_schema)
        .csv(path)
    )
    return df.select(
        *[
            F.from_json(F.col(f"`{f.name}`"), f.dataType).alias(f.name)
            if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
            else F.col(f"`{f.name}`")
            for f in schema.fields
        ]
    )


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write JSON Lines, one object per row with every column (NULLs kept), and return the lines written."""
    observed, obs = _observed(df, "json_write")
    (
        observed.write.mode(mode)
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", ISO_TIMESTAMP_NTZ)
        .json(path)
    )
    return int(obs.get.get("rows", 0) or 0)


def read_json_lines(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON Lines folder with a declared schema."""
    return spark.read.option("timestampNTZFormat", ISO_TIMESTAMP_NTZ).schema(schema).json(path)

"""Dropping lines that several documents share.

Each document's normalised lines are hashed and exploded; the documents per
hash are counted; hashes at or over the threshold lose their lines in every
document but the one with the smallest id; the other lines are put together
again in their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackscope.sources.materialize import materialize


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit key of a line without outer ASCII white space and with A-Z lower-cased; None if too short."""
    line = line.strip().lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode(errors="replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def document_line_keys(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row (id, key) for each different line key of each document."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                own = {line_key(line, min_chars) for line in text.split(b"\n")} - {None}
                rows += [row] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(keys, pa.binary())], ["id", "key"]
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("key", T.BinaryType())])
    return texts.dropna().mapInArrow(explode, schema)


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, min_docs: int = 2
) -> DataFrame:
    """Drop the lines found in at least ``min_docs`` documents, except in the smallest id that holds them.

    Returns ``docs`` with the kept lines as its text and the columns
    ``n_lines`` (before dropping) and ``n_dropped``, which replace columns of
    those names.  A null or empty text is one empty line.  Lines shorter than
    ``min_chars`` characters are always kept.  Rows that repeat an id count
    as one document; rows without an id keep all their lines.
    """
    keys = document_line_keys(docs, id_col, text_col, min_chars)
    shared = (
        keys.groupBy("key")
        .agg(F.count_distinct("id").alias("holders"), F.min("id").alias("keeper"))
        .where(F.col("holders") >= min_docs)
    )
    shared = materialize(shared, "shared-lines")  # so that the join below can split a line most documents hold
    dropped = (
        keys.join(shared, "key")
        .where(F.col("id") != F.col("keeper"))
        .groupBy(F.col("id").alias("__id"))
        .agg(F.collect_set("key").alias("__dropped"))
    )

    @F.pandas_udf("text binary, n_lines long, n_dropped long")
    def reassemble(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        out = []
        for text, keys in zip(texts, dropped):
            lines = (text or b"").split(b"\n")
            gone = set() if keys is None else set(keys)
            kept = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
            out.append((b"\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    return (
        docs.join(dropped, docs[id_col] == dropped["__id"], "left")
        .withColumn("__kept", reassemble(F.col(text_col).cast("binary"), "__dropped"))
        .withColumns(
            {
                text_col: F.col("__kept.text").cast("string"),
                "n_lines": F.col("__kept.n_lines"),
                "n_dropped": F.col("__kept.n_dropped"),
            }
        )
        .drop("__id", "__dropped", "__kept")
    )


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``folder``: lines before, lines dropped, and the SHA-256 of the text that stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

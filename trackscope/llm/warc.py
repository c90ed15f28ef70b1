"""WARC archives in which equal payloads are stored once.

Headers are grouped by payload digest; all records but one of a group become
``revisit`` records that refer to the original ``response``.  Archives are
written by Spark's text writer, one record per row, so a lost task leaves no
partial archive behind, and read back by their Content-Length.
"""

from __future__ import annotations

import gzip
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.session import checkpoint_root
from trackscope.sources.materialize import unique_folder

#: Payload bytes an archive file holds, about; one file is read by one task.
ARCHIVE_BYTES = 32 << 20

#: Payloads below this size are not worth a revisit record.
MIN_REVISIT_BYTES = 1000

_END = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string,"
    " payload_digest string, payload_bytes long, payload binary"
)


def resolve_revisits(headers: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """The revisits among ``headers`` (id, uri, digest, bytes) with the original each refers to.

    Of records with equal payloads of at least ``min_bytes``, the one with the
    largest id is the original.
    """
    large = headers.where((F.col("bytes") >= min_bytes) & F.col("id").isNotNull())
    originals = (
        large.groupBy("digest")
        .agg(F.max(F.struct("id", "uri")).alias("original"), F.min("id").alias("first"))
        .where(F.col("first") < F.col("original.id"))
    )
    return (
        large.join(originals, "digest")
        .where(F.col("id") < F.col("original.id"))
        .select("id", "digest", F.col("original.id").alias("refers_to"), F.col("original.uri").alias("refers_to_uri"))
        .distinct()
    )


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing when the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_END)), F.lit(""))


def _urn(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">"))


def format_record() -> Column:
    """Text of the record of a row (id, uri, html, bytes, digest, refers_to, refers_to_uri), without its end."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}"),
        _field("Content-Length", F.col("bytes").cast("string")),
        F.lit(_END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    return F.concat(
        F.lit(f"WARC/1.1{_END}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _urn(F.col("id"))),
        _field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.col("uri")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("WARC-Profile", F.when(revisit, _REVISIT_PROFILE)),
        _field("WARC-Refers-To", F.when(revisit, _urn(F.col("refers_to")))),
        _field("WARC-Refers-To-Target-URI", F.col("refers_to_uri")),
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        _field("Content-Length", length.cast("string")),
        F.lit(_END),
        block,
    )


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per row of ``pages`` to gzipped archives in the new folder ``path``.

    Null pages have an empty payload.  Characters not allowed in a URI are
    left out of it; rows without one have no target URI.  Rows that repeat
    the original's id are responses like it.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    records = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(url_col, r"[\x00-\x20\x7F]", "").alias("uri"),
        html.alias("html"),
        F.octet_length(html).cast("long").alias("bytes"),
        F.sha1(html.cast("binary")).alias("digest"),
    )
    revisits = resolve_revisits(records.drop("html"), min_bytes)
    total = records.agg(F.sum("bytes")).first()[0] or 0
    files = max(1, math.ceil(total / ARCHIVE_BYTES))
    dealt = records.repartition(files, "id", "digest")
    dealt.join(revisits, ["id", "digest"], "left").select(format_record().alias("record")).write.option(
        "lineSep", _END * 2
    ).text(path, compression="gzip")


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of one archive, as rows of ``_READ_SCHEMA``."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        lines = data[at:body].decode().split(_END)[1:-2]
        fields = dict(x.split(": ", 1) for x in lines)
        end = body + int(fields["Content-Length"])
        payload_at = data.index(b"\r\n\r\n", body, end) + 4
        http = dict(x.split(": ", 1) for x in data[body:payload_at].decode().split(_END)[1:-2])
        revisit = fields["WARC-Type"] == "revisit"
        yield (
            fields["WARC-Record-ID"][len("<urn:record:") : -1] or None,
            fields["WARC-Type"],
            fields["WARC-Refers-To"][len("<urn:record:") : -1] if revisit else None,
            fields.get("WARC-Target-URI"),
            fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            int(http["Content-Length"]),
            None if revisit else data[payload_at:end],
        )
        at = end + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder; a revisit has no payload of its own."""
    names = ["record_id", "record_type", "refers_to", "target_uri", "payload_digest", "payload_bytes", "payload"]
    types = [*[pa.string()] * 5, pa.int64(), pa.binary()]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in parse_archive(content.as_py()):
                    rows.append(row)
                    size += len(row[-1] or b"")
                    if size > 8 << 20:
                        yield pack(rows)
                        rows, size = [], 0
                if rows:
                    yield pack(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _READ_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages of ``folder`` and report, from the archives, how each page is stored."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    path = unique_folder(checkpoint_root(spark), "warc")
    write_archives(pages, path)
    stored = read_archives(spark, path)
    own = F.col("payload").isNotNull()
    return stored.select(
        F.col("record_id").cast("long").alias("page_id"),
        F.when(own, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(own, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )

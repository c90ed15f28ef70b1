"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

A sketch deals a document's shingles to buckets and keeps of each bucket's
smallest hash only the number of leading zeros and a few bits after them.
Bands of these registers bring similar documents together; their Jaccard
similarity is estimated from all registers, corrected for chance agreement,
and documents that may be linked are compared on their full sets.

Groups of any size are cut into blocks, and pairs of blocks are compared in
separate tasks.  A task reports only the links that hold its members together,
never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackscope.llm.components import connected_components
from trackscope.llm.runs import whole_runs
from trackscope.llm.words import binary_buffers, combine, hash_words
from trackscope.sources.materialize import materialize

#: Two documents of similarity 0.8 share at least one of so many bands with probability 0.999997.
BANDS = 24
REGISTERS = 4 * BANDS
MANTISSA_BITS = 10
EMPTY = 0xFFFF

#: Chance agreement of the registers of unrelated sets: equal zeros (1 in 3) and an equal mantissa.
CHANCE = 2.0**-MANTISSA_BITS / 3

#: Standard errors by which an estimate may fall short before a pair is ruled out.
SLACK = 5

#: Most members and shingles of a block, about.
BLOCK_MEMBERS = 1024
BLOCK_SHINGLES = 1_000_000


def shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The ascending distinct hashes of each text's ``width``-word shingles; fewer words are one shingle."""
    data, bounds = binary_buffers(texts)
    words, first, _ = hash_words(data, bounds)
    runs = combine(words, width)
    for lo, hi in zip(first[:-1], first[1:]):
        if hi - lo >= width:
            yield np.unique(runs[lo : hi - width + 1])
        else:
            yield combine(words[lo:hi], hi - lo) if hi > lo else words[:0]


def sketch(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a set: leading zeros and mantissa of each bucket's smallest hash."""
    buckets = ((hashes >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
    least = np.full(REGISTERS, 1 << 32, dtype=np.int64)
    np.minimum.at(least, buckets.astype(np.int64), (hashes & np.uint64(0xFFFFFFFF)).astype(np.int64))
    exponent = np.frexp(np.maximum(least, 1).astype(float))[1]  # 32 less the leading zeros, plus 1 - 1
    mantissa = ((least << MANTISSA_BITS) >> np.maximum(exponent - 1, 0)) & ((1 << MANTISSA_BITS) - 1)
    registers = ((32 - exponent) << MANTISSA_BITS) | mantissa
    return np.where(least < 1 << 32, registers, EMPTY).astype(np.uint16)


def estimate(one: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Collision-corrected Jaccard estimates of one sketch with many, and their standard errors at 0.8."""
    used = ((one != EMPTY) | (many != EMPTY)).sum(axis=1)
    equal = ((one == many) & (one != EMPTY)).sum(axis=1)
    used = np.maximum(used, 1)
    return (equal / used - CHANCE) / (1 - CHANCE), np.sqrt(0.16 / used)


def document_sketches(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Per document with words: set size, a digest of the whole set, and its registers, four to a band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sizes, digests, bands = [], [], []
                for own in shingles(part.column(1), width):
                    sizes.append(len(own))
                    digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    bands.append(sketch(own).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(sizes, pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "digest", "bands"],
                )

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_shingles long, digest binary, bands array<long>"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(run, schema)


def holding_links(n: int, alike: Callable[[int], np.ndarray], first: int = 0) -> np.ndarray:
    """Smallest member that each of ``n`` members is connected with, when ``alike(i)`` says who links to i.

    Members linked to ``first`` are connected already, so only ``first`` and
    the others need comparing with all.
    """
    root = np.arange(n)
    near = alike(first)
    near[first] = True
    root[near] = np.flatnonzero(near)[0]
    for i in np.flatnonzero(~near):
        linked = alike(i)
        linked[i] = True
        joined = np.unique(root[linked])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return root


def _link_groups(groups: DataFrame, columns: list[str], link: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Compare the members of each group (group, members, weight, id, ...) in blocks; returns links (a, b)."""
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_MEMBERS), F.ceil(F.col("weight") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(7)), "blocks").cast("int")
    cells = (
        groups.withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0)))))
        .withColumn("cell", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")))
        .select("cell", "id", *columns)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_runs(batches, "cell"):
            ids, a, b = table.column("id").combine_chunks(), [], []
            for lo, hi in zip(starts[:-1], starts[1:]):
                if hi - lo > 1:
                    root = link(table.slice(lo, hi - lo))
                    linked = np.flatnonzero(root != np.arange(hi - lo))
                    a.append(linked + lo)
                    b.append(root[linked] + lo)
            if a:
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.concatenate(x))) for x in (a, b)], ["a", "b"])

    kind = groups.schema["id"].dataType
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, schema).distinct()


def likely_links(sketches: DataFrame, similarity: float) -> DataFrame:
    """Links between documents that share a band and whose estimated similarity may reach ``similarity``."""

    def link(rows: pa.Table) -> np.ndarray:
        bands = rows.column("bands").combine_chunks().flatten().to_numpy()
        registers = np.ascontiguousarray(bands).view(np.uint16).reshape(len(rows), REGISTERS)

        def alike(i: int) -> np.ndarray:
            value, error = estimate(registers[i], registers)
            return value >= similarity - SLACK * error

        return holding_links(len(rows), alike)

    bands = (
        sketches.select("id", F.posexplode("bands").alias("band", "key"))
        .where(F.col("key") != -1)  # a band without shingles
        .select("id", F.xxhash64("band", "key").alias("group"))
    )
    shared = bands.groupBy("group").agg(F.count("*").alias("members")).where("members > 1")
    shared = materialize(shared, "shared-bands")  # so that the join below can split large groups
    groups = bands.join(shared, "group").join(sketches.select("id", "bands"), "id").withColumn("weight", F.lit(0))
    return _link_groups(groups, ["bands"], link)


def confirmed_links(
    docs: DataFrame, candidates: DataFrame, id_col: str, text_col: str, width: int, percent: int
) -> DataFrame:
    """Links, inside candidate groups (id, group, n_shingles), of documents whose full sets are similar enough."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = pa.array([x.tobytes() for x in shingles(part.column("text"), width)], pa.binary())
                columns = [*[part.column(x) for x in ("id", "group", "members", "weight")], found]
                yield pa.RecordBatch.from_arrays(columns, ["id", "group", "members", "weight", "shingles"])

    def link(rows: pa.Table) -> np.ndarray:
        own = [np.frombuffer(x.as_py(), np.uint64) for x in rows.column("shingles")]
        sizes = np.array([len(x) for x in own])
        _, term = np.unique(np.concatenate(own), return_inverse=True)
        order = np.argsort(term, kind="stable")
        holder = np.repeat(np.arange(len(own)), sizes)[order]  # members by shingle
        held = np.bincount(term)
        begin = np.append(0, np.cumsum(held))
        ends = np.append(0, np.cumsum(sizes))

        def alike(i: int) -> np.ndarray:
            mine = term[ends[i] : ends[i + 1]]
            lengths = held[mine]
            at = np.arange(lengths.sum()) + np.repeat(begin[mine] - np.append(0, np.cumsum(lengths)[:-1]), lengths)
            common = np.bincount(holder[at], minlength=len(own))
            return 100 * common >= percent * (sizes + sizes[i] - common)

        central = np.add.reduceat(held[term], ends[:-1]) / sizes  # whose shingles most members have
        return holding_links(len(own), alike, int(np.argmax(central)))

    totals = candidates.groupBy("group").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("weight"))
    wanted = candidates.join(totals, "group").select("id", "group", "members", "weight")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    group_kind = candidates.schema["group"].dataType.simpleString()
    schema = f"id {kind}, group {group_kind}, members long, weight long, shingles binary"
    found = texts.join(wanted, "id").select("id", "group", "members", "weight", "text").mapInArrow(sets, schema)
    return _link_groups(found, ["shingles"], link)


def group_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by at least ``percent`` of their union.

    Returns one row per row of ``docs`` with ``n_shingles``, ``component_id``
    (the smallest id reachable by links) and ``kept`` (whether that is its
    own).  Ids are taken as unique.  Documents without words and rows without
    an id link with nothing and are kept.
    """
    sketches = materialize(document_sketches(docs, id_col, text_col, width), "sketches")
    full = sketches.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    # Equal sets are one class from here on, so that copies cost nothing more.
    classes = full.groupBy("digest").agg(F.min("id").alias("first"))
    firsts = sketches.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    firsts = materialize(firsts.select("id", "n_shingles", "bands"), "set-classes")
    likely = connected_components(likely_links(firsts, percent / 100))
    candidates = likely.join(firsts.select("id", "n_shingles"), "id").withColumnRenamed("component", "group")
    linked = connected_components(confirmed_links(docs, candidates, id_col, text_col, width, percent))
    named = classes.join(linked.withColumnRenamed("id", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component")
    )
    own: Column = F.when(F.col("n_shingles") > 0, F.col("component"))
    return (
        sketches.drop("bands")
        .join(named, "digest", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce(own, F.col("id")).alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents of ``folder`` by four-word shingles, at a similarity of 0.8 or more."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return group_near_duplicates(docs, width=4)

"""Scoring texts with a bigram model smoothed by deleted interpolation.

The probability of a word is a mixture of its relative frequency after the
word before it, its relative frequency anywhere, and a uniform share; the
mixture's weights depend on how often the context was seen and are learned by
expectation-maximisation on a share of the training documents, with counts from
which that share is deleted.  Scores then use the counts of all training
documents.  Documents held out from training change neither counts nor weights.

Counting moves no row per word.  Documents are dealt to chunks; the task of a
chunk sends, for every hash range, the sorted hashes of the n-grams it saw and
their counts as packed arrays.  The task of a hash range adds them up and
answers each chunk with the totals in the same order, so scoring a chunk needs
its texts and those answers only.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.llm.runs import whole_runs
from trackscope.llm.words import binary_buffers, hash_words, mix
from trackscope.sources.materialize import materialize

#: Text bytes of a chunk, about; one task holds one chunk at a time.
CHUNK_BYTES = 12 << 20

#: One in so many training documents is deleted from the counts to learn the weights.
DELETED_SHARE = 10

#: Weights of bigram, unigram and uniform probability before learning, and the rounds of learning.
START_WEIGHTS = (0.4, 0.4, 0.2)
ROUNDS = 50

#: Probabilities of deleted tokens are grouped by steps of this size in their base-2 logarithm.
LOG_STEP = 0.125

_START, _END = np.uint64(0x5EED0001 << 1), np.uint64(0x5EED0002 << 1)
_BIGRAM = np.uint64(1)  # the lowest bit tells bigrams from words
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, most significant bytes together."""
    values = np.ascontiguousarray(values)
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    """The integers that :func:`pack` packed."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def ngram_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each token, of the context before it and of both, and each text's first token number.

    The tokens are the lower-cased words and one end per text.
    """
    data, bounds = binary_buffers(texts)
    words, first, _ = hash_words(data, bounds)
    words &= ~_BIGRAM
    tokens = np.insert(words, first[1:], _END)
    contexts = np.insert(words, first[:-1], _START)
    return tokens, contexts, mix(contexts * _MULTIPLIER + tokens) | _BIGRAM, first + np.arange(len(first))


def _part_edges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal hash ranges begins in ascending ``keys``."""
    edges = [np.uint64((k << 64) // parts) for k in range(1, parts)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(edges, np.uint64)), [len(keys)]]).astype(np.int64)


@dataclass(frozen=True)
class Chunks:
    """How many chunks hold the counted, the deleted and the held-out documents; they are numbered in this order."""

    counted: int
    deleted: int
    held_out: int

    def total(self) -> int:
        return self.counted + self.deleted + self.held_out

    def first_held_out(self) -> int:
        return self.counted + self.deleted


def count_requests(chunked: DataFrame, chunks: Chunks, parts: int) -> DataFrame:
    """For each chunk and hash range: the n-grams seen there and their training counts.

    The texts of a chunk are brought together first, so that there is one row for each of these pairs
    however many tasks read the texts.
    """

    def request(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_runs(batches, "chunk"):
            for lo, hi in zip(starts[:-1], starts[1:]):
                rows = table.slice(lo, hi - lo)
                yield _requests(rows.column("chunk")[0].as_py(), rows.column("text"), chunks, parts)

    dealt = chunked.select("chunk", "text").repartitionById(chunks.total(), "chunk").sortWithinPartitions("chunk")
    return dealt.mapInArrow(request, "part int, chunk int, keys binary, counts binary")


def _requests(chunk: int, texts: pa.Array, chunks: Chunks, parts: int) -> pa.RecordBatch:
    tokens, contexts, pairs, first = ngram_keys(texts)
    keys = np.concatenate([tokens, pairs, contexts[first[:-1]]])  # last: one start for each text
    keys, counts = np.unique(keys, return_counts=True)
    if chunk >= chunks.first_held_out():
        counts[:] = 0
    edges = _part_edges(keys, parts)
    rows = []
    for part in np.flatnonzero(np.diff(edges)):
        span = slice(edges[part], edges[part + 1])
        rows.append((part, chunk, pack(np.diff(keys[span], prepend=np.uint64(0))), pack(counts[span].astype("u4"))))
    types = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], ["part", "chunk", "keys", "counts"])


def count_answers(requests: DataFrame, chunks: Chunks, parts: int) -> DataFrame:
    """Training totals for each chunk and hash range, in the order of the chunk's own n-grams.

    Chunks of deleted documents also get ``rest``, the totals without all
    deleted documents.  A row of chunk -1 per hash range has its number of
    training tokens, of those not deleted, and of different ones instead.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_runs(batches, "part"):
            for lo, hi in zip(starts[:-1], starts[1:]):
                yield _answers(table.slice(lo, hi - lo), chunks)

    schema = "part int, chunk int, totals binary, rest binary, tokens long, rest_tokens long, different long"
    return requests.repartitionById(parts, "part").sortWithinPartitions("part").mapInArrow(answer, schema)


def _answers(table: pa.Table, chunks: Chunks) -> pa.RecordBatch:
    places = table.column("chunk").to_numpy()
    blobs = [np.cumsum(unpack(x.as_py(), np.uint64), dtype=np.uint64) for x in table.column("keys")]
    lengths = [len(x) for x in blobs]
    counts = np.concatenate([unpack(x.as_py(), np.uint32) for x in table.column("counts")])
    keys, at = np.unique(np.concatenate(blobs), return_inverse=True)
    totals = np.bincount(at, weights=counts, minlength=len(keys)).astype(np.int64)
    stays = np.repeat(places < chunks.counted, lengths)
    rest = np.bincount(at, weights=counts * stays, minlength=len(keys)).astype(np.int64)
    tokens = ((keys & _BIGRAM) == 0) & (keys != _START) & (totals > 0)
    own = defaultdict(list)
    for chunk, end, length in zip(places, np.cumsum(lengths), lengths):
        own[int(chunk)].append(at[end - length : end])
    part = table.column("part")[0].as_py()
    rows = []
    for chunk, found in own.items():
        found = np.unique(np.concatenate(found))
        deleted = chunks.counted <= chunk < chunks.first_held_out()
        rows.append((part, chunk, pack(totals[found]), pack(rest[found]) if deleted else None, 0, 0, 0))
    rows.append((part, -1, None, None, int(totals[tokens].sum()), int(rest[tokens].sum()), int(tokens.sum())))
    types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["part", "chunk", "totals", "rest", "tokens", "rest_tokens", "different"]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)


class Counted:
    """A chunk's texts with the training counts of their tokens."""

    def __init__(self, texts: pa.Array, totals: list[bytes]) -> None:
        tokens, contexts, pairs, self.first = ngram_keys(texts)
        keys = np.unique(np.concatenate([tokens, pairs, contexts[self.first[:-1]]]))
        counts = np.concatenate([unpack(x, np.int64) for x in totals])
        self.token, self.context, self.pair = (
            counts[np.searchsorted(keys, x)].astype(float) for x in (tokens, contexts, pairs)
        )

    def bucket(self) -> np.ndarray:
        """Frequency class of each context: 0 for unseen ones, then one for each doubling."""
        return np.frexp(self.context)[1]

    def bigram(self) -> np.ndarray:
        """Relative frequency of each token after its context."""
        return self.pair / np.maximum(self.context, 1)


def _by_chunk(chunked: DataFrame, answers: DataFrame, chunks: int, work, schema: str) -> DataFrame:
    """Bring each chunk's texts and answers together and run ``work(ids, held_out, counted)`` on them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_runs(batches, "chunk"):
            for lo, hi in zip(starts[:-1], starts[1:]):
                rows = table.slice(lo, hi - lo)  # answers first, by part, then the documents
                n = len(rows) - rows.column("totals").null_count
                if n < len(rows):
                    totals, docs = rows.column("totals").slice(0, n).to_pylist(), rows.slice(n)
                    yield work(docs.column("id"), docs.column("held_out"), Counted(docs.column("text"), totals))

    blank = F.lit(None)
    texts = chunked.select("chunk", F.lit(1 << 30).alias("part"), blank.cast("binary").alias("totals"), "id", "held_out", "text")
    id_type = chunked.schema["id"].dataType
    given = answers.where("chunk >= 0").select(
        "chunk", "part", "totals", blank.cast(id_type).alias("id"), blank.cast("boolean").alias("held_out"),
        blank.cast("binary").alias("text"),
    )
    return (
        texts.union(given).repartitionById(chunks, "chunk").sortWithinPartitions("chunk", "part").mapInArrow(run, schema)
    )


def deleted_histogram(chunked: DataFrame, answers: DataFrame, chunks: Chunks, tokens: int) -> DataFrame:
    """How often deleted tokens have which context class, bigram and unigram probability, in steps.

    ``tokens`` is the number of training tokens without the deleted ones.
    """

    def steps(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, np.round(np.log2(np.maximum(p, 1e-300)) / LOG_STEP), 1).astype(np.int64)

    def tally(ids, held_out, counted: Counted) -> pa.RecordBatch:
        rows = np.stack([counted.bucket(), steps(counted.bigram()), steps(counted.token / tokens)])
        seen, n = np.unique(rows, axis=1, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (*seen.astype(np.int64), n)], names)

    names = ["bucket", "bigram", "unigram", "n"]
    deleted = F.col("chunk").between(chunks.counted, chunks.first_held_out() - 1)
    rest = answers.where(deleted).withColumn("totals", F.col("rest"))
    found = _by_chunk(chunked.where(deleted), rest, chunks.total(), tally, ", ".join(f"{x} long" for x in names))
    return found.groupBy(*names[:3]).agg(F.sum("n").alias("n"))


def learn_weights(histogram: np.ndarray, different: int) -> np.ndarray:
    """Mixture weights for each context class, by expectation-maximisation.

    ``histogram`` has rows (class, bigram step, unigram step, tokens).  Classes
    without deleted tokens take the weights of the nearest class below.
    """
    weights = np.tile(START_WEIGHTS, (65, 1))
    weights[0] = (0, 2 / 3, 1 / 3)  # an unseen context has no bigram distribution
    if not len(histogram):
        return weights
    bucket, *steps, n = histogram.T
    given = [np.where(s > 0, 0.0, np.exp2(s * LOG_STEP)) for s in steps]
    given = np.stack([*given, np.full(len(n), 1 / (different + 1))], axis=1)
    for _ in range(ROUNDS):
        shares = weights[bucket] * given
        shares *= (n / shares.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, shares[:, k], 65) for k in range(3)], axis=1)
        sums[:, 2] += 1e-3  # never rule out unknown words
        seen = np.bincount(bucket, minlength=65) > 0
        weights[seen] = (sums / sums.sum(axis=1, keepdims=True))[seen]
    for k in range(2, 65):
        if not seen[k]:
            weights[k] = weights[k - 1]
    return weights


def score_documents(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score each document with a model of those for which ``held_out`` is false.

    Returns one row per row of ``docs``: the id, ``held_out``, ``n_tokens``
    (words and one end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (smoothed unigram log10 probability) and ``score`` (the
    mixture's).  Null and empty texts have only their end.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
    )
    deleted = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(DELETED_SHARE)) == 0
    texts = texts.withColumn("role", F.when(F.col("held_out"), 2).when(deleted, 1).otherwise(0))
    sizes = dict(texts.groupBy("role").agg(F.sum(F.octet_length("text"))).collect())  # three rows at most
    chunks = Chunks(*[max(1, math.ceil(sizes.get(role, 0) / CHUNK_BYTES)) for role in range(3)])
    numbers = [(0, chunks.counted), (chunks.counted, chunks.deleted), (chunks.first_held_out(), chunks.held_out)]
    places = F.array(*[F.lit(first) + F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for first, n in numbers])
    chunked = texts.withColumn("chunk", places[F.col("role")]).drop("role")
    parts = chunks.total()
    answers = materialize(count_answers(count_requests(chunked, chunks, parts), chunks, parts), "ngram-counts")
    sums = answers.where("chunk = -1").agg(F.sum("tokens"), F.sum("rest_tokens"), F.sum("different")).first()
    tokens, rest_tokens, different = (x or 0 for x in sums)
    histogram = deleted_histogram(chunked, answers, chunks, max(rest_tokens, 1)).collect()
    weights = learn_weights(np.array(histogram, dtype=np.int64).reshape(-1, 4), different)

    def score(ids, held_out, counted: Counted) -> pa.RecordBatch:
        base = np.log10((counted.token + 0.1) / (tokens + 0.1 * (different + 1)))
        w = weights[counted.bucket()]
        mixed = w[:, 0] * counted.bigram() + w[:, 1] * counted.token / max(tokens, 1) + w[:, 2] / (different + 1)
        starts = counted.first[:-1]
        columns = [
            ids,
            held_out,
            pa.array(np.diff(counted.first)),
            pa.array(np.add.reduceat((counted.token > 0).astype(np.int64), starts)),
            pa.array(np.full(len(starts), tokens)),
            pa.array(np.add.reduceat(base, starts)),
            pa.array(np.add.reduceat(np.log10(mixed), starts)),
        ]
        return pa.RecordBatch.from_arrays([x.combine_chunks() if hasattr(x, "combine_chunks") else x for x in columns], names)

    names = ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kinds = ["boolean", "long", "long", "long", "double", "double"]
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, " + ", ".join(map(" ".join, zip(names[1:], kinds)))
    return _by_chunk(chunked, answers, parts, score, schema).withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the documents of ``folder``; a tenth of them, by the CRC-32 of their id, is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)

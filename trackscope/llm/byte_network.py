"""Judging texts with a small convolutional network over their bytes, in NumPy.

A text is cut into overlapping chunks that cover all of it.  In every chunk
learned filters slide over the embedded bytes; the strongest answer of each
filter is kept and the answers are weighed into the chunk's log-odds.  A text's
score comes from the mean over its chunks, so it does not drift with length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackscope.llm.words import binary_buffers

#: Bytes of a chunk, bytes that a filter sees, and bytes between its positions.
CHUNK, WIDTH, STRIDE = 1024, 16, 4

#: A chunk begins so many bytes after the one before, so that every filter position lies whole in one of them.
STEP = CHUNK - WIDTH + STRIDE

#: Numbers that stand for a byte, and number of filters.
EMBEDDING, FILTERS = 8, 32

#: The network learns from at most so many texts of each label, and so many of their chunks.
SAMPLE_TEXTS, SAMPLE_CHUNKS = 4096, 16384

#: Passes over the sample, chunks of a learning step, and the size of a step.
EPOCHS, GROUP, RATE = 6, 64, 0.005

#: Chunks that are judged at a time.
BLOCK = 128


@dataclass
class Network:
    """The learned arrays: bytes as vectors, filters by part of ``STRIDE`` bytes, their floors, and their weights."""

    embedding: np.ndarray
    filters: np.ndarray
    floors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @staticmethod
    def fresh(seed: int = 0) -> Network:
        """A network of small random numbers."""
        rng = np.random.default_rng(seed)
        sizes = [(256, EMBEDDING), (WIDTH // STRIDE, STRIDE * EMBEDDING, FILTERS), FILTERS, FILTERS, 1]
        return Network(*[rng.normal(0, s, n).astype("f4") for s, n in zip((0.5, 0.15, 0, 0.2, 0), sizes)])

    def arrays(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.floors, self.weights, self.bias]

    def strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Embedded bytes of each chunk, and each filter's best place and answer there."""
        parts = self.embedding[chunks].reshape(len(chunks), CHUNK // STRIDE, STRIDE * EMBEDDING)
        places = CHUNK // STRIDE - len(self.filters) + 1
        answers = sum(parts[:, k : k + places] @ part for k, part in enumerate(self.filters))
        at = answers.argmax(axis=1)
        return parts, at, np.take_along_axis(answers, at[:, None], axis=1)[:, 0] + self.floors

    def log_odds(self, chunks: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each chunk."""
        return np.maximum(self.strongest(chunks)[2], 0) @ self.weights + self.bias

    def slopes(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """How the mean log loss over the chunks changes with each array."""
        parts, at, best = self.strongest(chunks)
        active = np.maximum(best, 0)
        error = (_probability(active @ self.weights + self.bias) - labels) / len(labels)
        back = error[:, None] * self.weights * (best > 0)
        rows = np.arange(len(chunks))[:, None]
        filters, embedding = np.empty_like(self.filters), np.zeros_like(self.embedding)
        for k, part in enumerate(self.filters):
            filters[k] = np.einsum("cfd,cf->df", parts[rows, at + k], back, optimize=True)
            seen = chunks[rows[:, :, None], (at + k)[:, :, None] * STRIDE + np.arange(STRIDE)]
            np.add.at(embedding, seen.ravel(), (back[:, :, None] * part.T).reshape(-1, EMBEDDING))
        return [embedding, filters, back.sum(axis=0), error @ active, error.sum(keepdims=True)]


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def learn(chunks: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Fit a network to chunks (rows of ``CHUNK`` bytes) labelled 0 or 1; both labels weigh alike."""
    network, rng = Network.fresh(seed), np.random.default_rng(seed)
    moved = [np.zeros_like(x) for x in network.arrays()]
    spread = [np.zeros_like(x) for x in network.arrays()]
    share = 0.5 / np.bincount(labels, minlength=2)[labels]
    for step in range(1, EPOCHS * max(1, len(chunks) // GROUP) + 1):
        drawn = rng.choice(len(chunks), GROUP, p=share)
        slopes = network.slopes(chunks[drawn], labels[drawn].astype("f4"))
        for x, slope, m, v in zip(network.arrays(), slopes, moved, spread):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            x -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return network


def _n_chunks(n_bytes: np.ndarray) -> np.ndarray:
    """Chunks that cover a text; an empty one has a chunk of zeros."""
    return np.maximum(1, -(-(n_bytes - (WIDTH - STRIDE)) // STEP))


def score_texts(network: Network, texts: pa.Array) -> np.ndarray:
    """Probability of label 1 for each text, read whole; null counts as empty."""
    data, bounds = binary_buffers(texts)
    number = _n_chunks(np.diff(bounds))
    ends = np.cumsum(number)
    owner = np.repeat(np.arange(len(number)), number)
    first = bounds[:-1][owner] + (np.arange(len(owner)) - (ends - number)[owner]) * STEP
    left = bounds[1:][owner] - first
    sums = np.zeros(len(number))
    for k in range(0, len(owner), BLOCK):
        span = slice(k, k + BLOCK)
        inside = np.arange(CHUNK) < left[span, None]
        chunks = np.zeros(inside.shape, np.uint8)
        chunks[inside] = data[(first[span, None] + np.arange(CHUNK))[inside]]
        sums += np.bincount(owner[span], network.log_odds(chunks), len(number))
    return _probability(sums / number)


def sample_chunks(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """A bounded sample of labelled chunks as (chunk, label), the same for the same rows.

    ``SAMPLE_TEXTS`` texts of each label are drawn, and of their chunks at most
    ``SAMPLE_CHUNKS``; a text's chance to give a chunk does not grow with its length.
    """
    drawn = [
        labels.where(F.col(label_col) == label)
        .select(F.col(id_col).alias("__id"), F.lit(label).alias("label"))
        .orderBy(F.xxhash64("__id"), "__id")
        .limit(SAMPLE_TEXTS)
        for label in (0, 1)
    ]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    last = F.greatest(F.lit(0), F.ceil((F.octet_length("data") - (WIDTH - STRIDE)) / STEP) - 1).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda k: F.substring("data", k * STEP + 1, F.lit(CHUNK)))
    chance = (F.pmod(F.xxhash64("id", "place"), F.lit(1 << 40)) + 1) / float(1 << 40)
    return (
        texts.join(F.broadcast(drawn[0].union(drawn[1])), F.col("id") == F.col("__id"))
        .select("id", "label", (last + 1).alias("n"), F.posexplode(cut).alias("place", "chunk"))
        .orderBy(-F.log(chance) * F.col("n"), "id", "place")
        .limit(SAMPLE_CHUNKS)
        .select("chunk", "label")
    )


def learn_from(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> Network | None:
    """Fit a network to the labelled texts; None unless both labels occur."""
    sample = sample_chunks(docs, labels, id_col, text_col, label_col).toArrow()
    known = sample.column("label").to_numpy()
    if len(np.unique(known)) < 2:
        return None
    chunks = np.zeros((len(known), CHUNK), np.uint8)
    for row, chunk in zip(chunks, sample.column("chunk")):
        row[: len(chunk.as_py())] = np.frombuffer(chunk.as_py(), np.uint8)
    return learn(chunks, known)


def score_documents(docs: DataFrame, network: Network | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1; a column of this name is replaced.

    Null and empty texts are scored as a chunk of zeros.  Without a network
    (nothing to learn from) every score is 0.5.
    """
    docs = docs.drop("score")
    if network is None:
        return docs.withColumn("score", F.lit(0.5))
    place = docs.columns.index(text_col)
    names = [*docs.columns, "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(score_texts(network, batch.column(place)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names)

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields]).add("score", T.DoubleType()))


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row is kept from learning, by the CRC-32 of its id; a null id is not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Per document of ``folder``: the probability of good quality, and whether it reaches ``threshold``.

    A fifth of the labels is held out, so that the scores can be tested on it.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()).select("doc_id", "quality")
    scored = score_documents(docs, learn_from(docs, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )

"""Quality rules by distribution divergence.

A document's histograms of character classes and of common words are compared
with those of its language, summed over all documents, by Jensen-Shannon
distance.  Texts too short for a stable histogram are not judged by it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackscope.llm.words import binary_buffers, combine, hash_word, hash_words
from trackscope.sources.materialize import materialize

#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in is that it for was on are as with his they be at this from "
    "le la les des et un une du que qui dans pour par sur au avec ne pas sont il "
    "der die das und ist von den mit sich dem nicht ein eine auf als auch es an werden aus "
    "el los las una por con para del se como su más o lo sus ha pero fue entre"
).split()

#: Byte classes: lower case, upper case, digits, white space, sentence punctuation, other symbols, beyond ASCII.
N_CLASSES = 7
_CLASS = np.full(256, 5, dtype=np.uint8)
_CLASS[0x61:0x7B], _CLASS[0x41:0x5B], _CLASS[0x30:0x3A], _CLASS[0x80:] = 0, 1, 2, 6
_CLASS[[0x20, *range(0x09, 0x0E)]] = 3
_CLASS[[ord(x) for x in ".,;:!?'\"-()"]] = 4

_SPACE = _CLASS == 3
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(x) for x in "#*$%&|<>"]] = True

#: A text counts as diverging when either distance is above its limit.
MAX_CHAR_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.28
#: Shorter texts are not judged by their histograms.
MIN_WORDS = 50

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: np.ndarray) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = combine(words, 3)
    order = np.argsort(windows)
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    hit = np.zeros(len(words), dtype=bool)
    twice = order[np.append(same, False) | np.append(False, same)]
    for k in range(3):
        hit[twice + k] = True
    return int(hit.sum())


def text_features(texts: pa.Array, common: np.ndarray) -> dict[str, list]:
    """Counts and histograms of each text; ``common`` holds the hashes of the common words."""
    data, bounds = binary_buffers(texts)
    words, first, _ = hash_words(data, bounds, lower=False)
    order = np.argsort(common)
    place = np.searchsorted(common[order], words).clip(max=len(common) - 1)
    place = np.where(common[order][place] == words, order[place], len(common))  # last: any other word
    out: dict[str, list] = {k: [] for k in [*_COUNTS, "chars", "words"]}
    for i in range(len(texts)):
        text, own = data[bounds[i] : bounds[i + 1]], slice(first[i], first[i + 1])
        lines = [x for x in text.tobytes().split(b"\n") if x and not x.isspace()]
        by_byte = np.bincount(text, minlength=256)
        solid = ~_SPACE
        solid[0x80:0xC0] = False  # continuation bytes
        out["n_words"].append(own.stop - own.start)
        out["word_chars"].append(int(by_byte[solid].sum()))
        out["n_symbols"].append(int(by_byte[_SYMBOL].sum()))
        out["n_dup_lines"].append(len(lines) - len(set(lines)))
        out["n_repeat_words"].append(_repeated_words(words[own]))
        out["chars"].append(np.bincount(_CLASS, weights=by_byte, minlength=N_CLASSES).astype(np.int64))
        out["words"].append(np.bincount(place[own], minlength=len(common) + 1))
    return out


def document_features(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """One narrow row of counts and histograms for each document."""
    common = np.array([hash_word(x, lower=False) for x in COMMON_WORDS], dtype=np.uint64)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = text_features(part.column(2), common)
                arrays = [pa.array(found[k], pa.int64()) for k in _COUNTS]
                arrays += [pa.array(found[k], pa.list_(pa.int64())) for k in ("chars", "words")]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *arrays], fields)

    fields = ["id", "lang", *_COUNTS, "chars", "words"]
    counts = ", ".join(f"{k} long" for k in _COUNTS)
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType)])
    schema.fields += T.StructType.fromDDL(f"lang string, {counts}, chars array<long>, words array<long>").fields
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.col(lang_col).cast("string").alias("lang"),
        F.col(text_col).cast("binary").alias("text"),
    )
    return texts.mapInArrow(measure, schema)


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) between rows of counts; NaN if either row has none."""
    with np.errstate(divide="ignore", invalid="ignore"):
        p, q = (x / x.sum(axis=1, keepdims=True) for x in (p, q))
        middle = (p + q) / 2
        halves = [np.where(x > 0, x * np.log2(x / middle), x) for x in (p, q)]
        return np.sqrt(np.maximum(sum(halves).sum(axis=1) / 2, 0))


@F.pandas_udf(T.DoubleType())
def histogram_distance(own: pd.Series, reference: pd.Series) -> pd.Series:
    """Distance between two columns of histograms; null where one is empty."""
    if own.empty:
        return pd.Series(dtype=float)
    return pd.Series(jensen_shannon(np.stack(own).astype(float), np.stack(reference).astype(float)))


def language_references(features: DataFrame) -> DataFrame:
    """The histograms of each language: sums over all its documents."""

    def summed(name: str, size: int) -> Column:
        return F.array(*[F.sum(F.col(name)[i]) for i in range(size)]).alias(f"ref_{name}")

    return features.groupBy(F.col("lang").alias("ref_lang")).agg(
        summed("chars", N_CLASSES), summed("words", len(COMMON_WORDS) + 1)
    )


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_char_distance: float = MAX_CHAR_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Counts, distances and the verdict ``kept`` of each document, one row for each row of ``docs``.

    ``base_failed``: fewer than 50 words, or more than half of the words lie
    in repeated three-word windows.  A document is kept if it passes that and,
    from ``min_words`` words on, neither histogram is further from its
    language's than allowed.  Rows without a language are a language of their
    own.  A null text has no words and fails.
    """
    features = materialize(document_features(docs, id_col, text_col, lang_col), "text-features")
    judged = features.join(language_references(features), F.col("lang").eqNullSafe(F.col("ref_lang")))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    diverges = (F.col("char_distance") > max_char_distance) | (F.col("word_distance") > max_word_distance)
    return (
        judged.withColumn("char_distance", histogram_distance("chars", "ref_chars"))
        .withColumn("word_distance", histogram_distance("words", "ref_words"))
        .select(
            F.col("id").alias(id_col),
            *_COUNTS,
            base_failed.alias("base_failed"),
            (~base_failed & ((F.col("n_words") < min_words) | ~F.coalesce(diverges, F.lit(False)))).alias("kept"),
            "char_distance",
            "word_distance",
        )
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances to the language's references and verdict for each document of ``folder``."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang"))

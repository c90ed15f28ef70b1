"""Counting the tokens of a sentence-piece BPE model by rank-synchronous merging.

Texts are cut before runs of spaces, which no piece of the model spans.  The
different pre-tokens of a batch lie one after another in a ragged array of
symbols; in every step each pre-token merges its pair of lowest rank (the
leftmost among equals), all of them at once, until no pair is known.  The
symbols that are left are the tokens.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"

SPACE = "▁"  # how the model writes a space

#: Longer pre-tokens are merged one by one with a heap, whose work does not grow with the square of their length.
RAGGED_SYMBOLS = 256

#: Texts are counted in groups of about so many characters.
GROUP_CHARS = 4_000_000

_PRETOKEN = re.compile(r" +[^ ]*")
_NO_RANK = np.int64(1) << 30


@dataclass
class MergeTable:
    """A model's symbols and merges as arrays.

    ``keys`` are the mergeable pairs (left id << 32 | right id), ascending,
    with the ``ranks`` and the resulting ``merged`` ids beside them.
    """

    chars: dict[str, int]
    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in ``keys``, or -1."""
        wanted = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self.keys, wanted).clip(max=len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, at, -1)


def load_merges(model_path: str) -> MergeTable:
    """Read pieces and scores of a model; every split of a piece into two known symbols is a merge."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = {
        model.id_to_piece(i): i
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    }
    scores = {i: model.get_score(i) for i in ids.values()}
    rank = {score: k for k, score in enumerate(sorted(set(scores.values()), reverse=True))}
    if any(char not in ids for piece in ids for char in piece):
        raise ValueError(f"{model_path}: each character of a piece must be a piece itself")
    pairs = sorted(
        ((ids[piece[:k]] << 32) | ids[piece[k:]], rank[scores[i]], i)
        for piece, i in ids.items()
        for k in range(1, len(piece))
        if piece[:k] in ids and piece[k:] in ids
    )
    keys, ranks, merged = np.array(pairs, dtype=np.int64).reshape(-1, 3).T.copy()
    return MergeTable({piece: i for piece, i in ids.items() if len(piece) == 1}, keys, ranks, merged)


def _symbols(table: MergeTable, text: str) -> list[int]:
    """One id per character; one outside the model is minus the bytes it falls back to, a token each."""
    chars = table.chars
    return [chars[c] if c in chars else -len(c.encode("utf-8", "replace")) for c in text]


def merge_together(table: MergeTable, words: list[str]) -> np.ndarray:
    """Number of tokens of each non-empty pre-token, merged in step."""
    lists = [_symbols(table, w) for w in words]
    sizes = np.array([len(x) for x in lists], dtype=np.int64)
    symbols = np.fromiter((s for x in lists for s in x), np.int64, int(sizes.sum()))
    counts = np.zeros(len(words), dtype=np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    pair = _pairs(table, symbols, owner)
    while len(symbols):
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        ranks = np.where(pair >= 0, table.ranks[pair], _NO_RANK)
        best = np.minimum.reduceat((ranks << 32) | np.arange(len(symbols)), starts)
        busy = (best >> 32) < _NO_RANK
        sizes = np.diff(np.append(starts, len(symbols)))
        if not busy.all():  # these pre-tokens are done
            done = np.repeat(~busy, sizes)
            counts += np.bincount(owner[done], np.where(symbols[done] < 0, -symbols[done], 1), len(words)).astype(int)
        at = best[busy] & 0xFFFFFFFF
        symbols[at] = table.merged[pair[at]]
        keep = np.repeat(busy, sizes)
        keep[at + 1] = False
        moved = np.cumsum(keep)[at] - 1
        symbols, owner, pair = symbols[keep], owner[keep], pair[keep]
        for i in (moved, moved[moved > 0] - 1):
            pair[i] = _pairs(table, symbols, owner, i)
    return counts


def _pairs(table: MergeTable, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """Merge of each symbol with the next one of its pre-token, or -1."""
    at = np.arange(len(symbols)) if at is None else at
    after = np.minimum(at + 1, len(symbols) - 1)
    joined = (after > at) & (owner[at] == owner[after]) & (symbols[at] >= 0) & (symbols[after] >= 0)
    out = np.full(len(at), -1, dtype=np.int64)
    out[joined] = table.look_up(symbols[at[joined]], symbols[after[joined]])
    return out


def merge_long(table: MergeTable, word: str) -> int:
    """Number of tokens of one long pre-token: the same merges, lowest rank first, kept in a heap."""
    symbols = _symbols(table, word)
    merges = {}
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    heap: list[tuple[int, int, int, int]] = []

    def offer(i: int, j: int) -> None:
        if i < 0 or j >= len(symbols) or symbols[i] < 0 or symbols[j] < 0:
            return
        key = (symbols[i] << 32) | symbols[j]
        if key not in merges:
            k = int(np.searchsorted(table.keys, key))
            known = k < len(table.keys) and table.keys[k] == key
            merges[key] = (int(table.ranks[k]), int(table.merged[k])) if known else None
        if merges[key]:
            heapq.heappush(heap, (merges[key][0], i, j, key))

    gone = bytearray(len(symbols) + 1)
    for i in range(len(symbols) - 1):
        offer(i, i + 1)
    while heap:
        _, i, j, key = heapq.heappop(heap)
        if gone[i] or gone[j] or after[i] != j or (symbols[i] << 32) | symbols[j] != key:
            continue
        symbols[i] = merges[key][1]
        gone[j] = 1
        after[i] = after[j]
        if after[i] < len(symbols):
            before[after[i]] = i
        offer(before[i], i)
        offer(i, after[i])
    return sum(-s if s < 0 else 1 for s, x in zip(symbols, gone) if not x)


def count_tokens(table: MergeTable, texts: list[str]) -> np.ndarray:
    """Number of tokens of each text, without begin and end tokens; an empty text has none."""
    words = [_PRETOKEN.findall(" " + x.replace(SPACE, " ")) if x else [] for x in texts]
    number: dict[str, int] = {}
    flat = np.fromiter((number.setdefault(w, len(number)) for x in words for w in x), np.int64)
    different = [w.replace(" ", SPACE) for w in number]
    counts = np.zeros(len(different), dtype=np.int64)
    short = np.array([len(w) <= RAGGED_SYMBOLS for w in different], dtype=bool)
    counts[short] = merge_together(table, [w for w, s in zip(different, short) if s])
    for i in np.flatnonzero(~short):
        counts[i] = merge_long(table, different[i])
    total = np.append(0, np.cumsum(counts[flat]))
    ends = np.cumsum([len(x) for x in words])
    return total[ends] - np.append(0, total[ends][:-1]) if len(texts) else np.zeros(0, np.int64)


_LOADED: dict[str, MergeTable] = {}


def n_tokens(text: Column | str, model_path: str | None = None) -> Column:
    """Number of tokens of a string column; null and empty texts have none.

    ``model_path`` is read on the executors; by default it is the 32k model in
    the folder that TOKENIZER_DIR names there.
    """

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
        if path not in _LOADED:
            _LOADED[path] = load_merges(path)
        texts = texts.fillna("")
        group = (texts.str.len().cumsum() // GROUP_CHARS).to_numpy()
        counts = [count_tokens(_LOADED[path], texts[group == g].tolist()) for g in np.unique(group)]
        return pd.Series(np.concatenate(counts) if counts else np.zeros(0, np.int64))

    return counted(text)


def token_counts(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Per document of ``folder``: bytes, tokens, and whether the tokens exceed a context of ``limit``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return docs.withColumn("n_tokens", n_tokens("text")).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )

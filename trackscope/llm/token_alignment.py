"""Aligning the tokens that two tokenizers make of the same texts.

Tokens are compared by the bytes at which they end.  Stretches where both
tokenizers cut alike are jumped: as long as the two lists of ends agree at the
present shift between their places, the compared span doubles.  Where they
disagree, the tokens are linked one by one until both end at the same byte,
which gives the next shift.

:func:`link_support` counts in how many texts each pair of tokens is linked.
Texts are gathered into chunks whose different words are tokenized and aligned
once, as one long text.  A chunk asks for each of its different pairs once, and
the pairs are dealt to a fixed number of parts by their first token, so that no
task holds more than its share of the two vocabularies.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trackscope.llm.byte_bpe import PIECE_CHARS, SPLIT_PATTERN, safe_pieces
from trackscope.llm.interpolated_lm import pack, unpack
from trackscope.sources.materialize import materialize

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

#: Texts whose tokens are held at a time have about so many characters.
GROUP_CHARS = 2_000_000

#: A chunk of texts is complete with so many characters.
CHUNK_CHARS = 8_000_000

#: Pairs are dealt to so many parts by their first token.
PARTS = 256

_SPACE = "▁"  # how a piece writes a space

#: Both tokenizers cut between a visible character and a space; a last space is no word of its own.
_WORD_CUT = re.compile(r"(?<=\S)(?= .)", re.DOTALL)


class ByteTokens:
    """A byte-level BPE vocabulary (JSON) and the bytes of its tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        ids = [model["vocab"][token] for token in merged]
        if ids != sorted(ids):
            raise ValueError(f"{path}: ids must follow the order of the merges")
        known = [*filter(lambda token: token in byte_of, model["vocab"]), *merged]
        self.bytes_of = {model["vocab"][token]: bytes(byte_of[c] for c in token) for token in known}
        ranks = {token: i for i, token in self.bytes_of.items()}
        self._fast = tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._path, self._patient = path, None

    def encode(self, piece: str) -> np.ndarray:
        """Token ids of a piece; the fast library gives up on endless white space, so long pieces go to the other."""
        if len(piece) <= 2 * PIECE_CHARS:
            return self._fast.encode_to_numpy(piece, disallowed_special=())
        if self._patient is None:
            self._patient = tokenizers.Tokenizer.from_file(self._path)
            self._patient.encode_special_tokens = True
        return np.array(self._patient.encode(piece, add_special_tokens=False).ids, np.uint32)


class PieceTokens:
    """A sentence-piece model and the bytes of its tokens."""

    def __init__(self, path: str) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        self.bytes_of = {
            i: bytes([int(piece[3:-1], 16)]) if self._model.is_byte(i) else piece.replace(_SPACE, " ").encode()
            for i, piece in enumerate(pieces)
        }

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """Token ids of pieces that begin with a space, which the model adds itself."""
        return self._model.encode([piece[1:] for piece in pieces], num_threads=1)


class TokenizerPair:
    """Both tokenizers, with the length of each token in bytes."""

    _loaded: dict[tuple[str, str], TokenizerPair] = {}

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.bytes, self.pieces = ByteTokens(byte_path), PieceTokens(piece_path)
        self.lengths = [self._lengths(x.bytes_of) for x in (self.bytes, self.pieces)]

    @staticmethod
    def _lengths(bytes_of: dict[int, bytes]) -> np.ndarray:
        out = np.zeros(max(bytes_of) + 1, np.int64)
        out[list(bytes_of)] = [len(x) for x in bytes_of.values()]
        return out

    @classmethod
    def load(cls, folder: str | None) -> TokenizerPair:
        """The pair of a folder, by default that of TOKENIZER_DIR; a worker reads it once."""
        paths = tuple(os.path.join(folder or os.environ["TOKENIZER_DIR"], x) for x in (BYTE_FILE, PIECE_FILE))
        if paths not in cls._loaded:
            cls._loaded[paths] = cls(*paths)
        return cls._loaded[paths]

    def align_pieces(self, pieces: list[str]) -> Iterator[tuple[np.ndarray, ...] | None]:
        """For each piece, which begins with a space, its tokens from both and the places of linked ones.

        None for a piece that the sentence-piece tokens don't spell byte by byte.
        """
        for piece, b in zip(pieces, self.pieces.encode(pieces)):
            if b"".join(map(self.pieces.bytes_of.__getitem__, b)) == piece.encode():
                a, b = self.bytes.encode(piece).astype(np.int64), np.array(b, np.int64)
                links = link_tokens(*(np.cumsum(n[ids]).tolist() for n, ids in zip(self.lengths, (a, b))))
                yield a, b, np.array(links[0]), np.array(links[1])
            else:
                yield None

    def align(self, texts: list[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """For each text what :meth:`align_pieces` gives for all of it, empty instead of None."""
        cut = [long_pieces(text) for text in texts]
        found = self.align_pieces([piece for pieces in cut for piece in pieces])
        for pieces in cut:
            parts = [next(found) for _ in pieces]
            if pieces and None not in parts:
                yield join_aligned(parts)
            else:
                yield (np.zeros(0, np.int64),) * 4


def long_pieces(text: str) -> list[str]:
    """A space and the text, cut into long pieces where both tokenizers cut; an empty text has none."""
    pieces = list(safe_pieces(" " + text)) if text else []
    if len(pieces) > 1 and pieces[-1] == " ":
        pieces[-2:] = [pieces[-2] + " "]
    return pieces


def join_aligned(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Tokens and links of successive pieces as those of one text."""
    a, b, a_links, b_links = zip(*parts)
    a_shift, b_shift = (np.cumsum([0, *map(len, x[:-1])]) for x in (a, b))
    shifted = [[x + s for x, s in zip(links, shift)] for links, shift in ((a_links, a_shift), (b_links, b_shift))]
    return tuple(np.concatenate(x) for x in (a, b, *shifted))


def link_tokens(a_ends: list[int], b_ends: list[int]) -> tuple[list[int], list[int]]:
    """Places of all pairs of tokens that share a byte, in text order.

    The arguments say where the tokens of each side end; both sides cover the
    same bytes and no token is empty.
    """
    a_links: list[int] = []
    b_links: list[int] = []
    i, j, total = 0, 0, len(a_ends)
    while i < total:
        first, shift, span = i, j - i, 1
        while i < total and a_ends[i : i + span] == b_ends[j : j + span]:
            i, j, span = i + span, j + span, 2 * span
        while i < total and span > 1:
            span //= 2
            if a_ends[i : i + span] == b_ends[j : j + span]:
                i, j = i + span, j + span
        i = min(i, total)
        if i > first:
            a_links += range(first, i)
            b_links += range(first + shift, i + shift)
        while i < total:
            a_links.append(i)
            b_links.append(j)
            a_end, b_end = a_ends[i], b_ends[j]
            i += a_end <= b_end
            j += b_end <= a_end
            if a_end == b_end:
                break
    return a_links, b_links


def align_documents(docs: DataFrame, text_col: str = "text", folder: str | None = None) -> DataFrame:
    """``docs`` without its text, with the tokens of both tokenizers and their links.

    ``a_ids`` are the byte-level tokens of a space and the text, ``b_ids`` the
    pieces of the text, without special tokens.  ``a_links`` and ``b_links``
    are places in those (from 0): each pair of tokens that share a byte.  Null
    and empty texts, and texts that the pieces don't spell byte by byte, have
    no tokens.  Columns with these names are replaced.  ``folder`` holds the
    tokenizer files and is read on the executors.
    """
    docs = docs.drop("a_ids", "b_ids", "a_links", "b_links")
    kept = [name for name in docs.columns if name != text_col]
    names = [*kept, "a_ids", "b_ids", "a_links", "b_links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair.load(folder)
        for batch in batches:
            texts = [x.as_py() or "" for x in batch.column(len(kept))]
            group = np.cumsum([len(x) for x in texts]) // GROUP_CHARS
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)] if texts else []
            for lo, hi in zip(edges[:-1], edges[1:]):
                lists = []
                for arrays in zip(*pair.align(texts[lo:hi])):
                    ends = np.append(0, np.cumsum([len(x) for x in arrays])).astype(np.int32)
                    lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).astype(np.int32))))
                own = [column.slice(lo, hi - lo) for column in batch.columns[: len(kept)]]
                yield pa.RecordBatch.from_arrays([*own, *lists], names)

    schema = T.StructType([docs.schema[name] for name in kept])
    for name in names[len(kept) :]:
        schema = schema.add(name, T.ArrayType(T.IntegerType()))
    return docs.select(*kept, text_col).mapInArrow(run, schema)


class GroupText:
    """Writes groups as ``a1,a2|b1;a3|b2,b3;``: ids of the one side, then of the other."""

    def __init__(self) -> None:
        self.size = 0
        self.written: list[bytes] = []

    def write(self, a_ids: np.ndarray, b_ids: np.ndarray, a_links: np.ndarray, b_links: np.ndarray) -> list[bytes]:
        """Each token with the mark behind it, in the order of the groups."""
        highest = int(max(a_ids.max(initial=0), b_ids.max(initial=0)))
        if highest >= self.size:
            self.size = 2 * highest + 1
            self.written = [b"%d%c" % (i, mark) for mark in b",|,;" for i in range(self.size)]
        ends = group_ends(a_links, b_links)
        a_last, b_last = a_links[ends], b_links[ends]
        a_number, b_number = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        a_place = np.arange(len(a_ids)) + np.repeat(b_last + 1 - b_number, a_number)
        b_place = np.arange(len(b_ids)) + np.repeat(a_last + 1, b_number)
        tokens = np.empty(len(a_ids) + len(b_ids), np.int64)
        tokens[a_place], tokens[b_place] = a_ids, b_ids + 2 * self.size
        tokens[a_place[a_last]] += self.size
        tokens[b_place[b_last]] += self.size
        return list(map(self.written.__getitem__, tokens.tolist()))


def group_ends(a_links: np.ndarray, b_links: np.ndarray) -> np.ndarray:
    """Links after which both tokenizers cut."""
    if not len(a_links):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.append((np.diff(a_links) > 0) & (np.diff(b_links) > 0), True))


class AlignedWords:
    """Different words (cut where both tokenizers cut) with their tokens, groups and links.

    ``sizes`` has a row of tokens of both sides, groups and links for each
    word, ``pairs`` its linked tokens, one word after another, and ``texts`` its
    groups in writing.  ``sound`` says whether the pieces spell it.
    """

    def __init__(self, words: list[str], pair: TokenizerPair, writer: GroupText) -> None:
        solid = np.array([not word[-1].isspace() and _SPACE not in word for word in words], dtype=bool)
        order = [*np.flatnonzero(solid), *np.flatnonzero(~solid)]
        size = np.cumsum([len(words[i]) for i in order[: int(solid.sum())]])
        joined = np.flatnonzero(np.diff(size // PIECE_CHARS)) + 1
        edges = sorted({0, *joined.tolist(), *range(len(size), len(words) + 1)})  # solid words as long texts, others alone
        found = pair.align_pieces(["".join(words[i] for i in order[lo:hi]) for lo, hi in zip(edges[:-1], edges[1:])])
        self.sizes = np.zeros((len(words), 4), np.int64)
        self.sound = np.zeros(len(words), dtype=bool)
        self.texts = [b""] * len(words)
        owner, firsts, seconds = [], [], []
        for lo, hi, aligned in zip(edges[:-1], edges[1:], found):
            if aligned is None:
                continue
            own = order[lo:hi]
            a, b, a_links, b_links = aligned
            ends = np.cumsum([len(words[i].encode()) for i in own])
            a_end, b_end = (np.searchsorted(np.cumsum(n[x]), ends) + 1 for n, x in zip(pair.lengths, (a, b)))
            link_end = np.searchsorted(a_links, a_end)
            groups = np.searchsorted(group_ends(a_links, b_links), link_end)
            self.sizes[own] = np.stack([np.diff(x, prepend=0) for x in (a_end, b_end, groups, link_end)], axis=1)
            self.sound[own] = True
            written, at = writer.write(*aligned), [0, *(a_end + b_end).tolist()]
            for i, first, last in zip(own, at[:-1], at[1:]):
                self.texts[i] = b"".join(written[first:last])
            owner.append(np.repeat(own, np.diff(link_end, prepend=0)))
            firsts.append(a[a_links])
            seconds.append(b[b_links])
        none = [np.zeros(0, np.int64)]
        by_word = np.argsort(np.concatenate(none + owner), kind="stable")
        self.pairs = tuple(np.concatenate(none + x)[by_word] for x in (firsts, seconds))


_ROW = pa.schema({"chunk": pa.int64(), "part": pa.int32(), "keys": pa.binary(), "counts": pa.binary(), "rows": pa.binary()})
_ROW_TYPE = "chunk long, part int, keys binary, counts binary, rows binary"


def _record(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*rows), _ROW)], schema=_ROW)


def _sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each of successive runs of values, which may be empty."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(sizes))])


def _different(values: np.ndarray) -> np.ndarray:
    """The different values, ascending."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _gather(sizes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of all items of the wanted runs, for runs of ``sizes`` that lie one after another."""
    own = sizes[wanted]
    return np.repeat((np.cumsum(sizes) - sizes)[wanted] - (np.cumsum(own) - own), own) + np.arange(own.sum())


def _ask(rows: pa.Table, texts: list[np.ndarray], words: AlignedWords, chunk: int) -> pa.RecordBatch:
    """A chunk as one row with its texts, and one for each part with its different pairs.

    ``texts`` has the numbers of each text's words.  ``keys`` and ``counts``
    hold the number of each word's pairs and of its links in the first row, and
    pairs and their number of texts in the others.
    """
    texts = [x if words.sound[x].all() else x[:0] for x in texts]
    lengths = np.array([len(x) for x in texts])
    flat = np.concatenate(texts)
    for name, sizes in zip(("n_a", "n_b", "n_groups", "n_links"), words.sizes.T):
        rows = rows.append_column(name, pa.array(_sum_runs(sizes[flat], lengths)))
    written = (b"".join(map(words.texts.__getitem__, x.tolist()))[:-1] for x in texts)
    digests = [hashlib.sha256(x).hexdigest() if x else "" for x in written]
    rows = rows.append_column("groups_sha256", pa.array(digests, pa.string()))
    ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
    rows = rows.append_column("words", pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(np.int32))))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(rows)

    first, second = words.pairs
    pairs, number = np.unique(((first % PARTS) << 48) | ((first // PARTS) << 24) | second, return_inverse=True)
    links = words.sizes[:, 3]
    text, word = np.divmod(_different(np.repeat(np.arange(len(texts)), lengths) * len(links) + flat), max(len(links), 1))
    held = _different(np.repeat(text, links[word]) * max(len(pairs), 1) + number[_gather(links, word)])
    n_texts = np.bincount(held % max(len(pairs), 1), minlength=len(pairs))
    out = [(chunk, -1, pack(number), pack(links), sink.getvalue().to_pybytes())]
    edges = np.searchsorted(pairs, np.arange(PARTS + 1) << 48)
    for part in np.flatnonzero(np.diff(edges)):
        span = slice(edges[part], edges[part + 1])
        out.append((chunk, int(part), pack(np.diff(pairs[span], prepend=0)), pack(n_texts[span]), None))
    return _record(out)


class _Numbers(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = len(self)
        return self[key]


def _ask_all(batches: Iterator[pa.RecordBatch], folder: str | None) -> Iterator[pa.RecordBatch]:
    """Gather a task's texts, the last column, into chunks numbered by task and order, and ask for their pairs."""
    pair, writer = TokenizerPair.load(folder), GroupText()
    chunk = TaskContext.get().partitionId() << 32
    rows, texts, number, chars = [], [], _Numbers(), 0
    for batch in batches:
        first, others = 0, batch.select(range(batch.num_columns - 1))
        for k, text in enumerate(batch.column(batch.num_columns - 1)):
            text = text.as_py() or ""
            places = [list(map(number.__getitem__, _WORD_CUT.split(piece))) for piece in long_pieces(text)]
            texts.append(np.array([x for own in places for x in own], np.int64))
            chars += len(text)
            if chars >= CHUNK_CHARS:
                table = pa.Table.from_batches([*rows, others.slice(first, k + 1 - first)])
                yield _ask(table, texts, AlignedWords(list(number), pair, writer), chunk)
                chunk, first, rows, texts, number, chars = chunk + 1, k + 1, [], [], _Numbers(), 0
        if first < batch.num_rows:
            rows.append(others.slice(first))
    if texts:
        yield _ask(pa.Table.from_batches(rows), texts, AlignedWords(list(number), pair, writer), chunk)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the pairs of each part, which come in its order, as one row of chunk -1."""
    part, keys, counts = -1, np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        places = batch.column(1).to_numpy()
        for own in np.unique(places):
            if own != part:
                if len(keys):
                    yield _record([(-1, part, pack(np.diff(keys, prepend=0)), pack(counts), None)])
                part, keys, counts = int(own), keys[:0], counts[:0]
            rows = batch.filter(pa.array(places == own))
            seen = [keys, *(np.cumsum(unpack(x.as_py(), np.int64)) for x in rows.column(2))]
            more = [counts, *(unpack(x.as_py(), np.int64) for x in rows.column(3))]
            keys, at = np.unique(np.concatenate(seen), return_inverse=True)
            counts = np.bincount(at, np.concatenate(more), len(keys)).astype(np.int64)
    if len(keys):
        yield _record([(-1, part, pack(np.diff(keys, prepend=0)), pack(counts), None)])


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each chunk the totals of its pairs (as keys) and whether they are their first token's highest (as counts)."""
    keys = counts = best = np.zeros(0, np.int64)
    for batch in batches:
        out = []
        for chunk, part, asked, given in zip(*(batch.column(k).to_pylist() for k in range(4))):
            wanted = np.cumsum(unpack(asked, np.int64))
            if chunk < 0:  # the totals of the part lead it
                keys, counts = wanted, unpack(given, np.int64)
                starts = np.flatnonzero(np.diff(keys >> 24, prepend=-1))
                highest = np.maximum.reduceat(counts, starts)
                best = (counts == np.repeat(highest, np.diff(np.append(starts, len(keys))))).astype(np.int64)
            else:
                at = np.searchsorted(keys, wanted)
                out.append((chunk, part, pack(counts[at]), pack(best[at]), None))
        if out:
            yield _record(out)


def link_support(docs: DataFrame, text_col: str = "text", folder: str | None = None) -> DataFrame:
    """How well the links between the tokens of each text are supported by all texts.

    Returns ``docs`` without its text, with the number of tokens of both sides
    (``n_a``, ``n_b``), of groups that lie between common cuts and of links,
    the hash of the groups in writing (see :class:`GroupText`; '' without
    tokens), ``n_best`` (links whose pair is in as many texts as any pair of its
    first token) and ``count_sum`` (the numbers of texts with each link's pair,
    added up).  Columns with these names are replaced.  Texts are read as by
    :func:`align_documents`.
    """
    added = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    kept = [field for field in docs.schema if field.name not in (*added, text_col)]
    names = [*[field.name for field in kept], *added]
    chunks = docs.select(*names[: len(kept)], text_col).mapInArrow(lambda x: _ask_all(x, folder), _ROW_TYPE)
    chunks = materialize(chunks, "linked-tokens")
    asked = chunks.where("part >= 0")
    totals = asked.repartition(PARTS, "part").sortWithinPartitions("part").mapInArrow(_totals, _ROW_TYPE)
    answers = totals.union(asked).repartition(PARTS, "part").sortWithinPartitions("part", "chunk").mapInArrow(_answer, _ROW_TYPE)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A chunk's texts lead its answers, which come in the order of its pairs."""
        held = None
        for batch in batches:
            for part, *rest in zip(*(batch.column(k).to_pylist() for k in range(1, 5))):
                if part < 0:
                    if held:
                        yield _supported(*held, names)
                    held = rest, []
                else:
                    held[1].append([unpack(x, np.int64) for x in rest[:2]])
        if held:
            yield _supported(*held, names)

    schema = T.StructType(kept)
    for name in added:
        schema = schema.add(name, T.StringType() if name == "groups_sha256" else T.LongType())
    together = chunks.where("part < 0").union(answers).repartition("chunk").sortWithinPartitions("chunk", "part")
    return together.mapInArrow(judge, schema)


def _supported(texts: list[bytes], answers: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    """The rows of a chunk, with the support of their words' links added up."""
    number, links, rows = unpack(texts[0], np.int64), unpack(texts[1], np.int64), texts[2]
    table = pa.ipc.open_stream(rows).read_all().combine_chunks()
    words = table.column("words").combine_chunks()
    flat, lengths = words.flatten().to_numpy(), words.value_lengths().to_numpy()
    columns = [column.combine_chunks() for column in table.drop_columns("words").columns]
    for side in (1, 0):
        of_pair = np.concatenate([np.zeros(0, np.int64), *(x[side] for x in answers)])
        columns.append(pa.array(_sum_runs(_sum_runs(of_pair[number], links)[flat], lengths)))
    return pa.RecordBatch.from_arrays(columns, names)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``folder``: its tokens from two tokenizers, their groups, and how well its links are supported."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return link_support(docs).select(columns)

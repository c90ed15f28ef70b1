"""Byte-level BPE: texts to token ids and back, by a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer texts are encoded in pieces of about so many characters.
PIECE_CHARS = 1 << 16

#: Documents whose ids are held at a time.
GROUP_ROWS = 200

#: Between a visible character and a space no match of the split pattern can be under way.
_SAFE_CUT = re.compile(r"(?<=\S)(?= )")

_LOADED: dict[str, tiktoken.Encoding] = {}


def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """The encoding of a rank file (base64 token and rank on each line), without special tokens."""
    if ranks_path in _LOADED:
        return _LOADED[ranks_path]
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    _LOADED[ranks_path] = tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _LOADED[ranks_path]


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text where the split pattern would cut it too, so that its pieces encode alike."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text."""
    return np.concatenate([encoding.encode_to_numpy(x, disallowed_special=()) for x in safe_pieces(text)])


def encode_documents(docs: DataFrame, text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` and, from those, ``decoded`` bytes; columns of these names are replaced.

    A null or empty text has no ids.  ``ranks_path`` is read on the executors;
    by default it is the multilingual rank file in the folder that
    TOKENIZER_DIR names there.
    """
    docs = docs.drop("token_ids", "decoded")
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
        for batch in batches:
            for start in range(0, batch.num_rows, GROUP_ROWS):
                part = batch.slice(start, GROUP_ROWS)
                ids = [encode_text(encoding, text.as_py() or "") for text in part.column(place)]
                ends = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
                decoded = pa.array([encoding.decode_bytes(x.tolist()) for x in ids], pa.binary())
                listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, listed, decoded], names)

    names = [*docs.columns, "token_ids", "decoded"]
    schema = T.StructType([*docs.schema.fields])
    schema = schema.add("token_ids", T.ArrayType(T.IntegerType())).add("decoded", T.BinaryType())
    return docs.mapInArrow(run, schema)


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``folder``: number of tokens, and SHA-256 of its ids and of the decoded bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""The pipeline on planted near copies, and texts that fill no batch; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from trackscope.llm import benchmark_hits, piece_tokens


@pytest.mark.parametrize("texts", [[None], ["", None, ""], ["unbroken" * 100], ["x" * 300, None], []])
def test_token_counts_of_texts_without_short_words(texts):
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, piece_tokens.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    counts = piece_tokens.count_tokens(piece_tokens.load_merges(path), [x or "" for x in texts])
    assert counts.tolist() == [len(library.encode(x or "")) for x in texts]


def test_benchmark_passages_across_spans_of_a_long_text(spark):
    item = " ".join(f"item{k}" for k in range(12))
    before = benchmark_hits.SPAN_WORDS - 5
    text = "word " * before + item + " word" * 3 * benchmark_hits.SPAN_WORDS + " two words"
    docs = spark.createDataFrame([(1, text), (2, "word " * 5000)], "doc_id long, text string")
    items = spark.createDataFrame([("a", item), ("b", "two words")], "item_id string, text string")
    (hit,) = benchmark_hits.find_hits(docs, items).collect()
    last = before + 12 + 3 * benchmark_hits.SPAN_WORDS
    assert hit.positions == [*range(before, before + 12), last, last + 1] and hit["items"] == ["a", "b"]

"""Every corpus operator and pipeline stage on odd tables: null and repeated ids, clashing column names, no rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from trackscope.llm import (
    benchmark_hits,
    byte_bpe,
    interpolated_lm,
    licences,
    line_dedup,
    near_duplicates,
    piece_tokens,
    quality,
    resharding,
    warc,
)

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long,"
    " id long, kept boolean, key string, chunk int, n_lines string, shard string, decoded string, item string"
)
PROSE = " ".join(f"term{i} of the{i % 7}" for i in range(80))
# Rows made up for these tests; the columns after n_chars clash with names that operators use themselves.
ROWS = [
    (1, PROSE, "en", "web"),
    (1, PROSE, "en", "web"),
    (2, PROSE + " more", None, None),
    (None, PROSE, "en", "web"),
    (None, None, None, None),
    (3, "", "", ""),
    (4, None, "en", "web"),
    (5, "a line of its own\n" * 3, "xx", "web"),
    (6, "word " * 50_000, "en", "web"),
]


@pytest.fixture(scope="module")
def odd(spark):
    clash = (7, False, "clash", 3, "clash", "clash", "clash", "clash")
    return spark.createDataFrame([(*r, len(r[1] or ""), *clash) for r in ROWS], SCHEMA)


def _archived(docs, folder):
    warc.write_archives(docs, folder, "doc_id", "source", "text")
    return warc.read_archives(docs.sparkSession, folder)


OPERATORS = {
    "line dedup": lambda docs, folder: line_dedup.drop_shared_lines(docs),
    "resharding": lambda docs, folder: resharding.reshard(docs, F.lit(0), F.coalesce(F.octet_length("text"), F.lit(0)), 3, folder),
    "archives": _archived,
    "byte BPE": lambda docs, folder: byte_bpe.encode_documents(docs),
    "licences": lambda docs, folder: licences.find_licences(docs, licences.train(docs)),
    "quality": lambda docs, folder: quality.judge_documents(docs),
    "near duplicates": lambda docs, folder: near_duplicates.group_near_duplicates(docs),
    "token counts": lambda docs, folder: docs.withColumn("n", piece_tokens.n_tokens("text")),
    "scores": lambda docs, folder: interpolated_lm.score_documents(docs, F.col("doc_id") == 2),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_each_row(odd, tmp_path, name):
    found = OPERATORS[name](odd, str(tmp_path / "rows"))
    key = "record_id" if name == "archives" else "doc_id"
    ids = Counter(None if r[0] is None else int(r[0]) for r in found.select(key).collect())
    assert ids == Counter(r[0] for r in ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows(odd, tmp_path, name):
    assert OPERATORS[name](odd.limit(0), str(tmp_path / "none")).count() == 0


def test_benchmark_search_on_odd_rows(spark, odd):
    items = spark.createDataFrame([(None, PROSE), (9, PROSE), (9, None)], "item_id long, text string")
    hits = {r.id: r["items"] for r in benchmark_hits.find_hits(odd, items).collect()}
    assert hits == {1: ["9"], 2: ["9"], None: ["9"]}
    for docs, known in ((odd.limit(0), items), (odd, items.limit(0))):
        found = benchmark_hits.find_hits(docs, known)
        assert found.count() == 0
        assert benchmark_hits.remove_hits(docs, found).count() == docs.count()


def test_held_out_documents_change_no_other_score(spark, odd):
    def scores(docs):
        rows = interpolated_lm.score_documents(docs, F.col("doc_id") == 2).where("doc_id != 2").collect()
        return sorted((r.doc_id, r.base_score, r.score) for r in rows)

    changed = odd.withColumn("text", F.when(F.col("doc_id") == 2, "quite another text").otherwise(F.col("text")))
    assert scores(odd) == scores(changed)


def test_mixture_predicts_held_out_documents_better_than_word_frequencies(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    scored = interpolated_lm.score_documents(docs, F.col("doc_id") % 5 == 0).where("held_out")
    mixture, words = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert mixture > words

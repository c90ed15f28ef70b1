"""Corpus operators on small rows built here, with odd ones among them, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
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

SPACE = " \t\n\x0b\x0c\r"
VERSE = " ".join(f"word{i}" for i in range(60))
# Texts made up for these tests: null, empty, repeated, tied, very long and broken ones.
TEXTS = [
    None,
    "",
    " \t\n\n ",
    VERSE,
    VERSE,
    VERSE.upper(),
    VERSE.replace("word30", "changed"),
    "A shared line here\nonly mine\n  a SHARED line here ",
    "a shared line here\nÉtude für Elise 漢字",
    "x" * 300_000,
    "the end of the line " * 2000,
    "Released under the MIT License.\nsome other words follow",
    "one",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def test_shared_lines_stay_in_the_first_document_only(docs):
    holders = defaultdict(set)
    for i, t in enumerate(TEXTS):
        for line in (t or "").split("\n"):
            holders[lower(line.strip(SPACE))].add(i)
    for row in line_dedup.drop_shared_lines(docs).collect():
        lines = (TEXTS[row.doc_id] or "").split("\n")
        own = [(x, lower(x.strip(SPACE))) for x in lines]
        kept = [x for x, k in own if len(k) < 10 or min(holders[k]) == row.doc_id]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_byte_bpe_round_trip_and_piecewise_encoding(docs):
    for row in byte_bpe.encode_documents(docs).collect():
        assert bytes(row.decoded) == (TEXTS[row.doc_id] or "").encode()
    text = "it's  a   test\n of 漢字 12 " * 50
    assert "".join(byte_bpe.safe_pieces(text, 7)) == text


def test_piece_tokens_match_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_tokens.MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in docs.withColumn("n", piece_tokens.n_tokens("text")).collect():
        assert row.n == len(model.encode(row.text or ""))


def test_near_duplicates_match_all_pairs(docs):
    sets = []
    for text in TEXTS:
        w = words(text)
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_benchmark_passages_are_found_and_removed(spark, docs):
    items = spark.createDataFrame(
        [(7, " ".join(VERSE.split()[5:17])), (8, "Elise, 漢字!"), (9, None), (10, "...")], "item_id long, text string"
    )
    hits = benchmark_hits.find_hits(docs, items)
    found = {r.id: (len(r.positions), r.items) for r in hits.collect()}
    assert found == {**dict.fromkeys((3, 4, 5, 6), (12, ["7"])), 8: (2, ["8"])}
    assert {r.doc_id for r in benchmark_hits.remove_hits(docs, hits).collect()} == set(range(len(TEXTS))) - set(found)
    cleaned = {r.doc_id: r.text for r in benchmark_hits.remove_hits(docs, hits, remove="spans").collect()}
    assert cleaned[3].split() == VERSE.split()[:5] + VERSE.split()[17:] and cleaned[0] is None


def test_quality_counts_and_verdicts(docs):
    rows = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert len(rows) == len(TEXTS)
    assert rows[0].n_words == 0 and rows[0].base_failed and not rows[0].kept
    assert rows[10].n_repeat_words == rows[10].n_words == 10_000 and rows[10].base_failed
    assert not rows[3].base_failed and rows[3].word_chars == sum(map(len, VERSE.split()))


def test_scores_match_counts(spark, docs):
    got = interpolated_lm.score_documents(docs, F.col("doc_id") % 4 == 0).collect()
    tokens = [[*words(t), None] for t in TEXTS]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    for row in got:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert row.train_tokens == sum(counts.values()) and row.score < 0
    empty = interpolated_lm.score_documents(docs.limit(0), F.lit(False))
    assert empty.count() == 0


def test_archives_store_equal_payloads_once(spark, tmp_path):
    long = "<p>" + "é" * 600
    pages = [(1, "http://a/ b\r\nX: y", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "v", None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(frame, str(tmp_path / "warc"))
    rows = {int(r.record_id): r for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert [rows[i].record_type for i in range(1, 6)] == ["revisit"] + ["response"] * 4
    assert rows[1].refers_to == "2" and rows[1].payload is None and rows[1].target_uri == "http://a/bX:y"
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())


def test_resharding_evens_out_rows_and_moves_the_smallest(docs, tmp_path):
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    old = F.when(F.col("doc_id") < 10, 0)
    rows = resharding.reshard(docs, old, size, 4, str(tmp_path / "shards")).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
        assert row.text == TEXTS[row.doc_id]
    assert sorted(map(len, slots.values())) == [3, 3, 3, 4]
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert next(r.shard for r in rows if r.doc_id == 9) == 0  # the largest text stays


def test_resharding_moves_the_smallest_rows_of_like_size(spark, tmp_path):
    rows = spark.range(60).select(F.col("id").alias("doc_id"), (F.col("id") * 37 % 60 + 64).alias("bytes"))
    dealt = resharding.reshard(rows, F.lit(0), F.col("bytes"), 3, str(tmp_path / "shards")).collect()
    assert sorted(r.bytes for r in dealt if r.shard != 0) == list(range(64, 104))


def test_licence_statements(docs):
    model = licences.train(docs)
    rows = {r.doc_id: r for r in licences.find_licences(docs, model).collect()}
    assert [(s.paragraph, s.family, s.confirmed) for s in rows[11].statements] == [(0, "MIT", True)]
    assert not any(r.statements for i, r in rows.items() if i != 11)
    assert all(rows[i].n_paragraphs == (t or "").count("\n") + 1 for i, t in enumerate(TEXTS))


# Licence lines as projects word them, made up for this test; none is among the notices that train the classifier.
WORDINGS = {
    "Licensed under the MIT License": "MIT",
    "This project is licensed under the MIT License - see the LICENSE.md file for details": "MIT",
    "# SPDX-License-Identifier: MIT": "MIT",
    "## License\n\nMIT": "MIT",
    "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": "BSD",
    "The library is available under the “Apache 2.0” licence": "Apache",
    "Distributed under the terms of the GNU\n * Lesser General Public License": "LGPL",
    "You should have received a copy of the GNU Affero General Public License": "AGPL",
    "GPLv3": "GPL",
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": "CC BY-NC-SA",
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0": "CC BY-SA",
    "He studied under the MIT professor who flew an Apache helicopter": None,
    "Stallman wrote the GNU General Public License in 1989": None,
    "Die Lizenz kam mit": None,
}


def test_licence_statements_in_other_wordings(docs):
    texts = docs.sparkSession.createDataFrame(list(enumerate(WORDINGS)), "doc_id long, text string")
    found = {r.doc_id: r.statements for r in licences.find_licences(texts, licences.train(docs)).collect()}
    confirmed = [{s.family for s in found[i] if s.confirmed} for i in range(len(WORDINGS))]
    assert confirmed == [{x} if x else set() for x in WORDINGS.values()]


def test_all_licences_of_a_paragraph(docs):
    permission, redistribution = licences.NOTICES["MIT"][2], licences.NOTICES["BSD"][1]
    texts = {
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": {"Apache", "MIT"},
        "SPDX-License-Identifier: (GPL-2.0-only OR BSD-2-Clause)": {"GPL", "BSD"},
        f"{VERSE * 20} {permission}. {VERSE * 20} {redistribution} {VERSE} Released under CC BY-SA 4.0.": {"MIT", "BSD", "CC BY-SA"},
        licences.NOTICES["LGPL"][1]: {"LGPL"},
        "This program is free software: you can redistribute it and/or modify": set(),  # GPL or AGPL
    }
    rows = docs.sparkSession.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.statements for r in licences.find_licences(rows, licences.train(docs)).collect()}
    assert [{s.family for s in found[i] if s.confirmed} for i in range(len(texts))] == list(texts.values())


def test_long_ordinary_paragraphs_state_no_licence(docs):
    # Made-up prose that holds word pairs of several notices, far from its start.
    chance = (
        "under the terms of the treaty, any person may travel with or without papers,"
        " and the work is subject to the terms of the crown"
    )
    rows = [(i, f"{VERSE * 8} {chance} {i}") for i in range(200)]
    texts = docs.sparkSession.createDataFrame(rows, "doc_id long, text string")
    model = licences.train(texts.where("doc_id < 150"))
    found = licences.find_licences(texts.where("doc_id >= 150"), model)
    assert found.where("size(statements) > 0").count() == 0


def test_empty_tables(docs):
    none = docs.limit(0)
    assert line_dedup.drop_shared_lines(none).count() == 0
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert quality.judge_documents(none).count() == 0
    assert byte_bpe.encode_documents(none).count() == 0

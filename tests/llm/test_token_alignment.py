"""Aligned tokens against a plain comparison of every pair of tokens, on made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
import tokenizers

from trackscope.llm import token_alignment

TEXTS = [
    "The quick brown fox didn't jump over 1234 lazy dogs.",
    "the quick brown fox didn't jump over 1234 lazy dogs.",
    "",
    None,
    " two  spaces   and\ttabs \n\n  and  lines \n",
    "Grüße aus Österreich — naïve café, señor 中文字 😀 é",
    "a▁b is not spelled by the pieces",
    "<|endoftext|> and </s> <s> <0x41> are plain text",
    "The quick brown fox didn't jump over 1234 lazy dogs.",
    "x",
    "one ",
    " ",
    "a" * 65_535 + " ",
    " " * 300_000,
    "\n" * 200_000 + "end",
    "word and Wörter " * 20_000,
    "unbroken" * 40_000,
]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """The same report by comparing byte ranges of whole texts, with the libraries themselves."""
    folder = os.environ["TOKENIZER_DIR"]
    one = tokenizers.Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_FILE))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))
    lengths = {i: len(two.id_to_piece(i).replace("▁", " ").encode()) for i in range(two.get_piece_size())}
    lengths |= {i: 1 for i in lengths if two.is_byte(i)}
    documents = []
    for text in texts:
        if not text or "▁" in text:
            documents.append(([], [], [], []))
            continue
        first = one.encode(" " + text, add_special_tokens=False)
        a, b = first.ids, two.encode(text)
        a_ends = np.cumsum([len(one.id_to_token(i)) for i in a]).tolist()
        b_ends = np.cumsum([lengths[i] for i in b]).tolist()
        assert a_ends[-1] == b_ends[-1] == len(text.encode()) + 1
        links, i, j = [], 0, 0
        for end in sorted({*a_ends, *b_ends}):
            links.append((a[i], b[j]))
            i, j = i + (a_ends[i] == end), j + (b_ends[j] == end)
        cuts = sorted({*a_ends} & {*b_ends})
        sides = [np.split(x, np.searchsorted(e, cuts, "right")[:-1]) for x, e in ((a, a_ends), (b, b_ends))]
        groups = ["|".join(",".join(map(str, side)) for side in group) for group in zip(*sides)]
        documents.append((a, b, links, groups))
    count = Counter(pair for _, _, links, _ in documents for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return [
        (
            len(a), len(b), len(groups), len(links),
            sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "",
        )
        for a, b, links, groups in documents
    ]


def test_matches_a_plain_comparison(spark):
    texts = TEXTS + [" ".join(TEXTS[k % 2 : k % 7 + 1 : 1 + k % 3]).replace("▁", "") for k in (0, 1, 7, 8, 2)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = token_alignment.link_support(docs).orderBy("doc_id").collect()
    order = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    expected = plain_alignment(texts)
    assert [tuple(r[x] for x in order) for r in found] == expected
    aligned = token_alignment.align_documents(docs).orderBy("doc_id").collect()
    assert [(len(r.a_ids), len(r.b_ids), len(r.a_links)) for r in aligned] == [(x[0], x[1], x[3]) for x in expected]


def test_links_jump_and_meet():
    rng = np.random.default_rng(5)
    for share in (0.02, 0.3, 0.9):
        cut = [np.append(np.flatnonzero(rng.random(500) > share) + 1, 501) for _ in range(2)]
        cut[1] = np.union1d(cut[1], cut[0][: len(cut[0]) // 2])  # many equal stretches
        a, b = (x.tolist() for x in cut)
        spans = [list(zip([0, *x[:-1]], x)) for x in (a, b)]
        slow = [(i, j) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if x[0] < y[1] and y[0] < x[1]]
        assert list(zip(*token_alignment.link_tokens(a, b))) == slow


def test_odd_rows(spark):
    columns = "doc_id long, a_ids string, text string, n_a string, other string"
    docs = spark.createDataFrame([(None, "p", "same text", "q", None), (1, None, "same text", "", "z"), (1, None, "same text", "", "z")], columns)
    aligned = token_alignment.align_documents(docs)
    assert aligned.columns == ["doc_id", "n_a", "other", "a_ids", "b_ids", "a_links", "b_links"]
    rows = token_alignment.link_support(docs).collect()
    assert len(rows) == 3 and {r.count_sum for r in rows} == {3 * rows[0].n_links} and {r.n_best for r in rows} == {rows[0].n_links}
    assert token_alignment.link_support(docs.limit(0)).count() == 0
    nothing = docs.withColumn("text", docs["text"].substr(1, 0))
    assert [r.n_links for r in token_alignment.link_support(nothing).collect()] == [0, 0, 0]

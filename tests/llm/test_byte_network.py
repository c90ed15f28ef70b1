"""The byte network on made-up texts: whole texts count, odd rows have a score, held-out labels are met."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from trackscope.llm import byte_network


def _texts(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Made-up texts: plain words (1), or the same words with symbols glued to them (0)."""
    rng = np.random.default_rng(seed)
    rows = []
    for k in range(n):
        words = ["".join(rng.choice(list("aeinorst"), 5)) for _ in range(rng.integers(5, 400))]
        rows.append((k, " ".join(w + ("" if k % 3 else "#%&") for w in words), int(k % 3 > 0)))
    return rows


def test_scores_meet_labels_that_were_not_learned(spark):
    rows = _texts(600, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 400], "doc_id long, quality int")
    network = byte_network.learn_from(docs, labels)
    scored = byte_network.score_documents(docs, network).where("doc_id >= 400").collect()
    right = [(r.score > 0.5) == (r.doc_id % 3 > 0) for r in scored]
    assert len(right) == 200 and np.mean(right) > 0.95


def test_every_byte_can_change_a_score():
    network = byte_network.Network.fresh(3)
    base = b"a" * 5000
    (plain,) = byte_network.score_texts(network, pa.array([base]))
    for at in (0, 1011, 1012, 1023, 1024, 2500, 4984, 4999):
        rows = [base[:at] + bytes([x]) + base[at + 1 :] for x in range(33, 127)]
        assert (byte_network.score_texts(network, pa.array(rows)) != plain).any(), at


def test_a_text_scores_alike_alone_and_among_others():
    network = byte_network.Network.fresh(4)
    texts = ["", None, "x", "y" * 1024, "z" * 100_000, "ä" * 3000, "x"]
    together = byte_network.score_texts(network, pa.array(texts))
    alone = [byte_network.score_texts(network, pa.array([t], pa.string()))[0] for t in texts]
    assert np.allclose(together, alone, atol=1e-5)
    assert together[0] == together[1] and ((together >= 0) & (together <= 1)).all()


def test_odd_rows(spark):
    columns = "doc_id long, text string, score string, label string"
    docs = spark.createDataFrame([(None, None, "a", None), (1, "", "b", "c"), (1, "", "b", "c"), (2, "x" * 2_000_000, None, "")], columns)
    one_label = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    assert byte_network.learn_from(docs, one_label) is None
    rows = byte_network.score_documents(docs, None).collect()
    assert [r.score for r in rows] == [0.5] * 4
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0)], "doc_id long, quality int")
    scored = byte_network.score_documents(docs, byte_network.learn_from(docs, labels))
    assert scored.columns == ["doc_id", "text", "label", "score"]
    assert all(0 <= r.score <= 1 for r in scored.collect())
    assert byte_network.score_documents(docs.limit(0), byte_network.Network.fresh()).count() == 0

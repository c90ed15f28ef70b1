"""Artist links and standing against dense linear algebra, on credits made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np

from trackscope.operators import network
from trackscope.plans import catalog
from trackscope.session import job_root
from trackscope.sources.versions import newest_version


def plain_standing(credits: list[str | None]) -> dict[str, tuple[int, int, float]]:
    """Collaborators, shared tracks and the exact solution of the ranking equations."""
    names = [sorted({x for x in (c or "").split(";") if x}) for c in credits]
    weights = Counter(pair for x in names for pair in combinations(x, 2))
    artists = sorted({x for pair in weights for x in pair})
    links = np.zeros((len(artists), len(artists)))
    for (a, b), w in weights.items():
        i, j = artists.index(a), artists.index(b)
        links[i, j] = links[j, i] = w
    n = len(artists)
    scores = np.linalg.solve(np.eye(n) - 0.85 * links / links.sum(axis=0), np.full(n, 0.15 / n)) if n else []
    shared = Counter(a for x in names if len(x) > 1 for a in x)
    return {a: (int((links[i] > 0).sum()), shared[a], scores[i]) for i, a in enumerate(artists)}


def _found(spark, credits):
    tracks = spark.createDataFrame([(c,) for c in credits], "artists string")
    joint = network.joint_credits(tracks)
    return {r.artist: tuple(r)[1:] for r in network.artist_standing(joint, network.artist_links(joint)).collect()}


def _assert_same(found, expected):
    assert found.keys() == expected.keys()
    for artist, row in expected.items():
        assert found[artist][:2] == row[:2] and abs(found[artist][2] / row[2] - 1) < 1e-4, artist


def test_scores_solve_the_ranking_equations(spark):
    draw = random.Random(3)
    credits = ["hub;" + ";".join(draw.sample([f"a{k}" for k in range(60)], draw.randint(0, 3))) for _ in range(150)]
    credits += ["b1;b2", "b2;b3", "b3;b4", "b4;b5"] * 3 + ["pair one;pair two", None, "", ";;", "alone", " hub;hub;a1;hub", "Hub;a1"]
    _assert_same(_found(spark, credits), plain_standing(credits))


def test_nobody_is_linked(spark):
    assert _found(spark, ["a", "a;a", None]) == {}


def test_catalog_network(spark, small_dir):
    tracks = catalog.load_bronze(spark, small_dir).select("artists").collect()
    found = {r.artist: tuple(r)[1:] for r in catalog.artist_network(spark, small_dir).collect()}
    _assert_same(found, plain_standing([r.artists for r in tracks]))
    links = spark.read.parquet(newest_version(spark, job_root(spark, "artist_network") + "/links"))
    assert links.columns == ["artist", "other", "shared_tracks"] and links.where("artist >= other").count() == 0


def test_steps_send_numbers_instead_of_names(spark, monkeypatch):
    stored = []
    write = network.materialize
    monkeypatch.setattr(network, "materialize", lambda df, label: stored.append((label, df.dtypes)) or write(df, label))
    links = spark.createDataFrame([("a", "b", 2), ("b", "c", 1)], "artist string, other string, shared_tracks long")
    scores = {r.artist: r.score for r in network.rank_nodes(links).collect()}
    assert scores.keys() == {"a", "b", "c"} and abs(sum(scores.values()) - 1) < 1e-4
    steps = [types for label, types in stored if label == "scores"]
    assert steps and all(kind != "string" for types in steps for _, kind in types)

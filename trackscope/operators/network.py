"""The network of artists credited on the same tracks, and each artist's standing in it.

The standing is a weighted PageRank.  Links have no direction, so the ranking
matrix has real eigenvalues between minus and plus the damping factor, and the
Chebyshev semi-iteration applies: it needs about a third of the steps of plain
power iteration.  Artists are numbered, and the links are dealt out by artist
once; each step joins the scores to them and adds up what every artist
receives, and only the largest change reaches the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trackscope.functions.columns import split_credits
from trackscope.sources.materialize import materialize

DAMPING = 0.85

#: Ranking ends when no score changes by more than this share of itself.
TOLERANCE = 1e-5


def joint_credits(tracks: DataFrame, artist_sep: str = ";") -> DataFrame:
    """``names`` of each track that credits several: exact, without empty ones and repeats."""
    names = F.array_distinct(F.filter(split_credits("artists", artist_sep), lambda name: name != ""))
    return tracks.select(names.alias("names")).where(F.size("names") > 1)


def artist_links(credits: DataFrame) -> DataFrame:
    """Each pair of names credited together, ``artist`` before ``other``, with its number of tracks."""
    firsts = credits.select("names", F.explode("names").alias("artist"))
    pairs = firsts.select("artist", F.explode(F.filter("names", lambda name: name > F.col("artist"))).alias("other"))
    return pairs.groupBy("artist", "other").agg(F.count("*").alias("shared_tracks"))


def rank_nodes(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Weighted PageRank of an undirected network as (artist, score); the scores sum to 1.

    ``links`` has each pair once as (artist, other, shared_tracks).
    """
    spark = links.sparkSession
    both = links.union(links.select("other", "artist", "shared_tracks"))
    strengths = both.groupBy("artist").agg(F.sum("shared_tracks").alias("strength"))
    strengths = materialize(strengths.withColumn("node", F.monotonically_increasing_id()), "strengths")
    nodes, total = strengths.agg(F.count("*"), F.sum("strength")).first()
    scores = strengths.select("node", F.lit(0.0).alias("before"), (F.col("strength") / F.lit(total or 1)).alias("score"))

    targets = strengths.select(F.col("artist").alias("other"), F.col("node").alias("target"))
    share = (F.col("shared_tracks") / F.col("strength")).alias("share")
    flows = both.join(strengths, "artist").join(targets, "other").select("node", "target", share)
    # The links stay where they are; each step sends only scores to them and sums from them.
    flows = flows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "node").persist(StorageLevel.MEMORY_AND_DISK)
    weight, change = 1.0, float("inf") if nodes else 0.0
    try:
        while change > tolerance:
            sent = flows.join(scores.select("node", "score"), "node").select(F.col("target").alias("node"), (F.col("share") * F.col("score")).alias("sent"))
            received = sent.groupBy("node").agg(F.sum("sent").alias("received"))
            fresh = (1 - damping) / nodes + damping * F.col("received")
            # Every node has a link, so every node receives.
            moved = received.join(scores, "node").select(
                "node", F.col("score").alias("before"), (F.col("before") + weight * (fresh - F.col("before"))).alias("score")
            )
            step = Observation()
            relative = F.abs(F.col("score") - F.col("before")) / F.abs("score")
            scores = materialize(moved.observe(step, F.max(relative).alias("change")), "scores")
            change = step.get["change"]
            weight = 1 / (1 - damping**2 / 2) if weight == 1.0 else 1 / (1 - damping**2 * weight / 4)
    finally:
        flows.unpersist()
    return strengths.join(scores, "node").select("artist", "score")


def artist_standing(credits: DataFrame, links: DataFrame) -> DataFrame:
    """One row per linked artist: ``artist, collaborators, shared_tracks, score``.

    ``collaborators`` are the names linked to it, ``shared_tracks`` the tracks
    that credit it with any other name.
    """
    tracks = credits.select(F.explode("names").alias("artist")).groupBy("artist").agg(F.count("*").alias("shared_tracks"))
    ends = links.select("artist").union(links.select("other"))
    partners = ends.groupBy("artist").agg(F.count("*").alias("collaborators"))
    ranked = partners.join(tracks, "artist").join(rank_nodes(links), "artist")
    return ranked.select("artist", "collaborators", "shared_tracks", "score")

"""Connected components of a table of links, by alternating star contractions.

Every round each node's neighbours are linked to the smallest node among them,
first the larger neighbours, then the smaller ones, until nothing changes; the
number of rounds grows with the logarithm of the longest path.  Links stay in
tables: nothing but a checksum reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.sources.materialize import materialize


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of each node, and the node, to their smallest."""
    both = links.union(links.select("b", "a")) if larger else links
    # Links run from the larger node a to the smaller b.
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    joined = both.join(least, both["a"] == least["node"])
    if larger:
        new = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        new = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return new.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of each linked node as (id, component), named by its smallest node.

    ``links`` has two columns of ids of one type; direction, repeats and links
    of a node to itself do not matter.
    """
    a, b = (F.col(x) for x in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    links = materialize(links, "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = materialize(_contract(_contract(links, larger=True), larger=False), "links")
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("b", "b"))

"""Moving rows between shards so that all hold equally many, at the fewest bytes moved.

Each old shard's rows are grouped by size class into blocks.  A minimum-cost
flow from the blocks to the new shards, where staying is free and leaving
costs a row's bytes, gives how many rows of each block go where.  The largest
rows of a block stay; only shards that gain or lose rows are written anew.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trackscope.session import checkpoint_root
from trackscope.sources.materialize import unique_folder

#: Rows that are numbered together in one task.
RANK_ROWS = 20_000

#: Steps to a doubling of the size by which a block's rows are ordered; within a step, groups follow each other.
SIZE_STEPS = 16

#: Bytes a row takes besides its text.
ROW_BYTES = 16


class FlowNetwork:
    """Successive cheapest paths on a small network with integer capacities and costs."""

    def __init__(self) -> None:
        self.ends: list = []
        self.room: list[int] = []
        self.cost: list[int] = []
        self.out: dict = defaultdict(list)

    def add(self, tail, head, room: int, cost: int = 0) -> int:
        """Add an edge and its reverse; returns the edge's number."""
        for end, start, r, c in ((head, tail, room, cost), (tail, head, 0, -cost)):
            self.out[start].append(len(self.ends))
            self.ends.append(end)
            self.room.append(r)
            self.cost.append(c)
        return len(self.ends) - 2

    def flow(self, edge: int) -> int:
        return self.room[edge ^ 1]

    def solve(self, source, sink) -> None:
        """Send as much as fits, by the cheapest path that is left each time."""
        while True:
            distance, via, queue, waiting = {source: 0}, {}, deque([source]), {source}
            while queue:
                node = queue.popleft()
                waiting.discard(node)
                for edge in self.out[node]:
                    far = distance[node] + self.cost[edge]
                    end = self.ends[edge]
                    if self.room[edge] and far < distance.get(end, math.inf):
                        distance[end], via[end] = far, edge
                        if end not in waiting:
                            waiting.add(end)
                            queue.append(end)
            if sink not in distance:
                return
            path, node = [], sink
            while node != source:
                path.append(via[node])
                node = self.ends[via[node] ^ 1]
            amount = min(self.room[edge] for edge in path)
            for edge in path:
                self.room[edge] -= amount
                self.room[edge ^ 1] += amount


def plan_transfers(blocks: list[tuple[int, int, int, int]], n_shards: int) -> list[tuple[int, int, int, int, int]]:
    """How many rows of each block (shard, size class, rows, bytes) go to which new shard.

    Returns (shard, size class, first row, last row + 1, new shard).  New
    shards 0 to ``n_shards`` - 1 end with row counts at most one apart.
    """
    least, rest = divmod(sum(rows for _, _, rows, _ in blocks), n_shards)
    net = FlowNetwork()
    stays, leaves = {}, {}
    for shard, size, rows, total in blocks:
        net.add("rows", (shard, size), rows)
        if 0 <= shard < n_shards:
            stays[shard, size] = net.add((shard, size), shard, rows)
        leaves[shard, size] = net.add((shard, size), "moved", rows, max(1, round(total / rows)))
    arrives = {shard: net.add("moved", shard, least + 1) for shard in range(n_shards)}
    for shard in range(n_shards):
        net.add(shard, "full", least)
        net.add(shard, "one more", 1)
    net.add("one more", "full", rest)
    net.solve("rows", "full")
    runs, free = [], [[shard, net.flow(edge)] for shard, edge in arrives.items() if net.flow(edge)]
    for shard, size, _, _ in blocks:
        at = net.flow(stays[shard, size]) if (shard, size) in stays else 0
        if at:
            runs.append((shard, size, 0, at, shard))
        moving = net.flow(leaves[shard, size])
        while moving:
            amount = min(moving, free[-1][1])
            runs.append((shard, size, at, at + amount, free[-1][0]))
            at, moving = at + amount, moving - amount
            free[-1][1] -= amount
            if not free[-1][1]:
                free.pop()
    return runs


def reshard(
    rows: DataFrame, old_shard: Column, size: Column, n_shards: int, path: str, id_col: str = "doc_id"
) -> DataFrame:
    """Deal ``rows`` to ``n_shards`` shards and write those that change to the new folder ``path``.

    ``old_shard`` is the shard a row lies in now (null: none), ``size`` its
    bytes.  Returns all rows with their ``shard`` and their ``slot`` in it,
    numbered from 0; columns of these names are replaced.  Rows may repeat.
    """
    rows = rows.drop("shard", "slot")
    placed = rows.withColumns(
        {
            "__old": F.coalesce(old_shard.cast("int"), F.lit(-1)),
            "__bytes": size.cast("long"),
            "__class": F.floor(F.log2(size.cast("double") + 1)).cast("int"),
        }
    )
    block = ["__old", "__class"]
    blocks = placed.groupBy(*block).agg(F.count("*"), F.sum("__bytes")).orderBy(*block).collect()  # shards x classes
    runs = plan_transfers([tuple(r) for r in blocks], n_shards)
    filled = defaultdict(int)
    listed = []
    for old, cls, first, last, new in runs:
        listed.append((old, cls, first, last, new, filled[new]))
        filled[new] += last - first
    changed = sorted({x for old, _, _, _, new in runs if old != new for x in (old, new)})
    spark = rows.sparkSession
    moves = spark.createDataFrame(
        listed, "__old int, __class int, first long, last long, shard int, first_slot long"
    )

    # Rows are numbered from the largest, within groups of a bounded size; the groups before each give its offset.
    groups = max(1, math.ceil(sum(r[2] for r in blocks) / RANK_ROWS))
    grouped = placed.withColumns(
        {
            "__step": F.floor(-F.log2(F.col("__bytes") + 1.0) * SIZE_STEPS).cast("int"),
            "__group": F.pmod(F.xxhash64(id_col), F.lit(groups)).cast("int"),
        }
    )
    group = [*block, "__step", "__group"]
    offsets = (
        grouped.groupBy(*group)
        .agg(F.count("*").alias("__n"))
        .withColumn("__before", F.sum("__n").over(Window.partitionBy(*block).orderBy("__step", "__group")) - F.col("__n"))
        .drop("__n")
    )
    numbered = (
        grouped.withColumn("__rank", F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("__bytes"), id_col)) - 1)
        .join(offsets, group)
        .withColumn("__rank", F.col("__rank") + F.col("__before"))
    )
    dealt = (
        numbered.join(F.broadcast(moves), block)  # at most two runs for each block and one for each shard
        .where((F.col("__rank") >= F.col("first")) & (F.col("__rank") < F.col("last")))
        .withColumn("slot", F.col("first_slot") + F.col("__rank") - F.col("first"))
        .select(*rows.columns, "slot", "shard")
    )
    dealt.where(F.col("shard").isin(changed)).write.partitionBy("shard").parquet(path)
    unchanged = sorted(set(range(n_shards)) - set(changed))
    if not changed:
        return dealt
    written = spark.read.schema(dealt.schema).parquet(path)
    return written.union(dealt.where(F.col("shard").isin(unchanged))) if unchanged else written


def balanced_shards(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """Deal the documents of ``folder``, which lie together by source, evenly to ``n_shards`` shards."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    by_source = F.pmod(F.xxhash64("source"), F.lit(n_shards))
    dealt = reshard(docs, by_source, size, n_shards, unique_folder(checkpoint_root(spark), "shards"))
    return dealt.select(
        "doc_id",
        size.cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

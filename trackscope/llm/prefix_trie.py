"""The trie of conversations that begin alike.

Turns are hashed in blocks of fixed length, each hash covering everything
before it, so conversations are first grouped by whole blocks.  Only where the
blocks after a common beginning differ are their single turns compared; a block
without rivals has the same conversations at every turn.

Sums over subtrees need no walk down the trie: each node counts for its
smallest conversation, so a subtree's sum is that over its conversations, less
what the first of them owns above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackscope.sources.materialize import materialize

#: Turns of a block.
BLOCK_TURNS = 4

#: Conversation ids are listed in ranges of this width.
LIST_RANGE = 4096

_ROOT = b""
_BLOCKS = "conv long, depth long, start binary, end binary, last boolean, turns array<struct<node: binary, above: binary, depth: long, words: long>>"


def hash_blocks(turns: DataFrame) -> DataFrame:
    """Each conversation's blocks, from (conv, turn, digest, words) in any order.

    ``start`` and ``end`` stand for all turns before the block and up to its
    end; ``turns`` holds its nodes.  Turns stream through in order, so a
    conversation may be of any length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, depth, node, block, out = None, 0, _ROOT, [], []

        def close(last: bool) -> None:
            out.append((conv, depth - len(block), block[0]["above"], node, last, block))

        for batch in batches:
            for owner, digest, words in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if owner != conv:
                    if block:
                        close(True)
                    conv, depth, node, block = owner, 0, _ROOT, []
                elif len(block) == BLOCK_TURNS:
                    close(False)
                    block = []
                above, node, depth = node, hashlib.md5(node + digest).digest(), depth + 1
                block.append({"node": node, "above": above, "depth": depth, "words": words})
            if out:
                yield _batch(out)
                out = []
        if block:
            close(True)
            yield _batch(out)

    ordered = turns.repartition("conv").sortWithinPartitions("conv", F.asc_nulls_first("turn"), "digest")
    return ordered.select("conv", "digest", "words").mapInArrow(run, _BLOCKS)


_TURNS = pa.list_(pa.struct({"node": pa.binary(), "above": pa.binary(), "depth": pa.int64(), "words": pa.int64()}))
_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.bool_(), _TURNS]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv", "depth", "start", "end", "last", "turns"]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), _TYPES)], names)


def _over_members(blocks: DataFrame, rivals: DataFrame, **sums: Column) -> DataFrame:
    """Sums over each node's conversations, first by whole blocks, then by turn where blocks have rivals."""
    whole = blocks.groupBy("start", "end").agg(
        F.min("conv").alias("conv"), F.first("turns").alias("turns"), *[x.alias(name) for name, x in sums.items()]
    )
    marked = whole.join(rivals, "end", "left")
    names = ["conv", *sums]
    nodes = marked.select("rival", *names, F.explode("turns").alias("t")).select("rival", *names, "t.*")
    alone = nodes.where("rival is null").select("node", "above", "depth", "words", *names)
    merged = nodes.where("rival").groupBy("node", "above", "depth", "words")
    return alone.union(merged.agg(F.min("conv").alias("conv"), *[F.sum(x).alias(x) for x in sums]))


def _listed(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conversations in ``ends`` (node, conv) for each node, as ascending comma-joined numbers.

    Ids are joined by ranges first, which the tasks before the shuffle begin;
    the ranges then stream through the hash in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, out = None, None, []
        for batch in batches:
            for owner, text in zip(*(batch.column(k).to_pylist() for k in range(2))):
                if owner != node:
                    if digest:
                        out.append((node, digest.hexdigest()))
                    node, digest = owner, hashlib.sha256(text.encode())
                else:
                    digest.update(b"," + text.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["node", "ends_sha256"])
                out = []
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    place = F.floor(F.col("conv") / LIST_RANGE).alias("place")
    ranges = ends.groupBy("node", place).agg(F.sort_array(F.collect_list("conv")).alias("convs"))
    texts = ranges.select("node", "place", F.array_join(F.col("convs").cast("array<string>"), ",").alias("text"))
    ordered = texts.repartition("node").sortWithinPartitions("node", "place")
    return ordered.select("node", "text").mapInArrow(run, "node binary, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are in the order of ``turn``, null first, and those of one number in
    an order that depends on role and text alone; a null role or text is an
    empty one.  Rows without conv_id are left out.  ``conversations`` may add
    conv_ids without turns.  conv_ids are integers.

    Columns: ``node`` (a key), ``conv_id`` (the smallest conversation that
    begins so), ``depth`` in turns, ``parent_conv_id`` (null for the root, the
    empty beginning), ``n_convs``, ``n_children``, ``n_leaves`` (beginnings in
    the subtree that nothing continues), ``saved_tokens`` (words that the
    subtree needn't repeat), and ``ends_sha256``, the hash of the conversations
    that end here.  Without conversations there are no rows.
    """
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"),
        "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    blocks = materialize(hash_blocks(hashed), "turn-blocks")
    known = blocks.where("depth = 0").select("conv")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv")).where("conv is not null").distinct()
        silent = ids.join(known, "conv", "left_anti")
    else:
        silent = known.limit(0)
    silent = materialize(silent, "silent-conversations")

    paths = blocks.select("start", "end").distinct().groupBy("start").agg(F.count("*").alias("n"), F.min("end").alias("end"))
    alone = paths.where("n = 1").select("end", F.lit(False).alias("rival"))
    every = blocks.select("end").distinct().join(alone, "end", "left_anti").select("end", F.lit(True).alias("rival"))
    rivals = materialize(every, "rival-blocks")

    root = known.union(silent).agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(_ROOT).alias("node"), F.lit(None).cast("binary").alias("above"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), "conv", "n_convs")
    nodes = materialize(_over_members(blocks, rivals, n_convs=F.count("*")).union(root), "trie-nodes")
    children = nodes.where("above is not null").groupBy(F.col("above").alias("node")).agg(F.count("*").alias("n_children"))

    # A conversation owns the nodes from some depth on down to its end.
    below = Window.partitionBy("conv").orderBy(F.desc("depth"))
    owned = nodes.join(children, "node", "left").fillna(0, ["n_children"]).select(
        "*",
        F.sum((F.col("n_convs") - 1) * F.col("words")).over(below).alias("saved"),
        F.sum((F.col("n_children") == 0).cast("long")).over(below).alias("leaves"),
        (F.lead("depth").over(below)).isNull().alias("top"),
    )
    owned = materialize(owned, "owned-nodes")
    tops = owned.where("top").select("conv", F.col("saved").alias("all_saved"), F.col("leaves").alias("all_leaves"))
    members = blocks.join(tops, "conv")
    sums = _over_members(members, rivals, all_saved=F.sum("all_saved"), all_leaves=F.sum("all_leaves"))
    at_root = tops.agg(F.sum("all_saved"), F.sum("all_leaves"))
    sums = sums.select("node", "all_saved", "all_leaves").union(at_root.select(F.lit(_ROOT), "*"))
    own = tops.select("conv", F.col("all_saved").alias("own_saved"), F.col("all_leaves").alias("own_leaves"))

    parents = nodes.select(F.col("node").alias("above"), F.col("conv").alias("parent"))
    found = owned.where("top").join(parents, "above", "left").select("node", "parent")
    ends = _listed(blocks.where("last").select(F.col("end").alias("node"), "conv").union(silent.select(F.lit(_ROOT), "conv")))
    out = owned.join(sums, "node").join(own, "conv").join(found, "node", "left").join(ends, "node", "left")
    return out.select(
        "node",
        F.col("conv").alias("conv_id"),
        "depth",
        F.when(F.col("top"), F.col("parent")).otherwise(F.col("conv")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        (F.col("all_leaves") - F.col("own_leaves") + F.col("leaves")).alias("n_leaves"),
        (F.col("all_saved") - F.col("own_saved") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )

"""The tree of shared conversation beginnings.

A node stands for a sequence of first turns, and its members are all
conversations that begin with it.  Totals over whole subtrees are rolled up in
bands of a fixed height: every node adds its own values to its ancestors within
its band, and a band's tops, once complete, add theirs to the band above.  The
tops form a tree of the same kind with a fraction of the depth, which is rolled
up the same way; so a very long conversation costs neither many rounds nor a row
for each pair of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.llm.tables import kept

#: Depths in one band.
BAND = 8


class Trie(NamedTuple):
    """``nodes`` has a row for each node, ``ends`` names the node with which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _root() -> Column:
    """The root's name."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _paths(turns: DataFrame) -> DataFrame:
    """For every turn, its depth, and the node that it leads to: a 128-bit hash of all turns up to it."""
    before = Window.partitionBy("conv_id").orderBy("turn", "one", "two")
    placed = turns.withColumn("depth", F.row_number().over(before).cast("long"))
    up_to = Window.partitionBy("conv_id").orderBy("depth")
    node = F.struct(*(F.bit_xor(F.xxhash64("depth", half)).over(up_to.rowsBetween(Window.unboundedPreceding, 0)).alias(name) for name, half in (("a", "one"), ("b", "two"))))
    placed = placed.withColumn("node", node)
    return placed.select("conv_id", "depth", "node", F.coalesce(F.lag("node").over(up_to), _root()).alias("parent"), "words")


def _rolled_up(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over every node's subtree, itself included.

    ``nodes`` (node, conv_id, depth, values) names one conversation through each
    node; ``paths`` (conv_id, depth, node) has the nodes of those conversations.
    """
    ways = paths.select(F.col("conv_id").alias("way"), F.col("depth").alias("height"), F.col("node").alias("above"), F.expr(f"depth div {BAND}").alias("band"))

    def added(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.col("above").alias("node")).agg(*(F.sum(v).alias(v) for v in values))

    within = (F.col("way") == F.col("conv_id")) & (F.col("band") == F.expr(f"depth div {BAND}")) & (F.col("height") <= F.col("depth"))
    totals = kept(added(nodes.join(ways, within)))
    if nodes.where(F.col("depth") >= BAND).isEmpty():
        return totals

    def tops(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("depth") % BAND == 0).withColumn("depth", F.expr(f"depth div {BAND}"))

    heads = kept(tops(nodes).drop(*values).join(totals, "node"))
    complete = _rolled_up(heads, tops(paths), values)
    lower = heads.drop(*values).where("depth > 0").join(complete, "node")
    over = (F.col("way") == F.col("conv_id")) & (F.col("band") == F.col("depth") - 1)
    return kept(totals.unionByName(added(lower.join(ways, over))).groupBy("node").agg(*(F.sum(v).alias(v) for v in values)))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The tree of all beginnings that conversations share.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; other columns
    are ignored.  ``conversations`` names further conversations, without turns,
    in its only column.  Turns are ordered by ``turn``, missing ones first; a
    missing role or text counts as empty, repeated rows are turns of their own,
    and rows without a ``conv_id`` are left out.  Without any conversation, the
    tree has no nodes.

    Nodes have ``node`` and ``parent`` (their names), ``conv_id`` (the smallest
    member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_tokens``: the words of last turns in the subtree
    that need no second computation, as members share them.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.xxhash64(role, text).alias("one"),
        F.xxhash64(text, F.lit(1), role).alias("two"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    paths = kept(_paths(hashed))
    others = paths.select("conv_id", "depth", "node")
    if conversations is not None:
        others = others.union(conversations.toDF("conv_id").where("conv_id is not null").select("conv_id", F.lit(0).cast("long"), _root()))
    ends = kept(others.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select("conv_id", "end.node"))

    # Equal conversations run through the tree as one.
    lines = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("times")).drop("node")
    roots = lines.select("conv_id", F.lit(0).cast("long").alias("depth"), _root().alias("node"), F.lit(None).cast("struct<a: long, b: long>").alias("parent"), F.lit(0).cast("long").alias("words"), "times")
    paths = kept(paths.join(lines, "conv_id").unionByName(roots))
    nodes = paths.groupBy("node", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), F.sum("times").alias("n_convs"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = kept(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")))

    values = nodes.select(
        "node", "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    )
    totals = _rolled_up(values, paths.select("conv_id", "depth", "node"), ["n_leaves", "saved_tokens"])
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return Trie(nodes.drop("words").join(totals, "node").join(parents, "parent", "left"), ends)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's sorted ids as they pass, so that a node with very many takes no more memory."""
    name, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"node": name, "ends_sha256": digest.hexdigest()}], schema=_DIGEST)

    for batch in batches:
        nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
        for node, conversation in zip(nodes, ids, strict=True):
            if node != name:
                if digest:
                    yield row()
                name, digest = node, hashlib.sha256(str(conversation).encode())
            else:
                digest.update(b",%d" % conversation)
    if digest:
        yield row()


_DIGEST = pa.schema([("node", pa.struct([("a", pa.int64()), ("b", pa.int64())])), ("ends_sha256", pa.string())])


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node with which conversations end, the SHA-256 of their ids, ascending and joined by commas."""
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").select("node", "conv_id").mapInArrow(_digests, "node struct<a: long, b: long>, ends_sha256 string")

"""Shared beginnings of conversations as a trie, with totals over every subtree.

A node is a distinct sequence of first turns.  Its place in the trie is named by
a conversation that has it and a depth, so nobody needs to copy texts: a node's
turns are the first ``depth`` turns of its ``conv_id``.

Totals over subtrees come in bands of depth.  Inside a band every node adds its
own figures to its ancestors there, at most ``height`` of them.  The tops of all
bands form a smaller trie, whose totals are found in the same way and then passed
to the band above each top.  So a trie of depth d needs about log(d) / log(height)
steps, and no node is repeated more than ``height`` times in any of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from balancete.llm.columns import words

HEIGHT = 8
NODE = ["depth", "key", "key2"]  # two 64-bit hashes of all turns up to this depth
SUMS = ["n_leaves", "saved_tokens"]


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row per conversation and depth, the root included: node, parent, words of the last text, whether it ends here."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("said"), F.xxhash64(text, role).alias("said2"),
        F.size(words(text)).cast("long").alias("words"),
    )
    order = W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said", "said2")
    placed = said.withColumn("depth", F.row_number().over(order)).withColumns({
        "own": F.xxhash64("depth", "said"), "own2": F.xxhash64("said2", "depth"),
    })
    so_far = order.rowsBetween(W.unboundedPreceding, W.currentRow)
    rows = placed.select(
        "conv_id", "depth", F.bit_xor("own").over(so_far).alias("key"), F.bit_xor("own2").over(so_far).alias("key2"),
        "own", "own2", "words", F.lead("depth").over(order).isNull().alias("ends"),
    )
    rows = rows.select("conv_id", *NODE, F.col("key").bitwiseXOR(F.col("own")).alias("up"),
                       F.col("key2").bitwiseXOR(F.col("own2")).alias("up2"), "words", "ends")
    everyone = said.select("conv_id").withColumn("silent", F.lit(False)).union(
        conversations.where("conv_id is not null").select("conv_id", F.lit(True))
    ).groupBy("conv_id").agg(F.min("silent").alias("silent"))
    none = F.lit(0).cast("long")
    return rows.union(everyone.select("conv_id", F.lit(0), none, none, none, none, none, "silent"))


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in order and joined by commas.

    The ids arrive sorted and are hashed one after the other, so a node may have any number of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def row() -> pa.RecordBatch:
            values = [[value] for value in (*node, digest.hexdigest())]
            return pa.record_batch([pa.array(v, t) for v, t in zip(values, types)], names=[*NODE, "ends_sha256"])

        for batch in batches:
            for *this, conv in zip(*(column.to_pylist() for column in batch.columns)):
                if this == node:
                    digest.update(b",")
                else:
                    if node:
                        yield row()
                    node, digest = this, hashlib.sha256()
                digest.update(str(conv).encode())
        if node:
            yield row()

    types = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
    dealt = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return dealt.mapInArrow(run, "depth int, key long, key2 long, ends_sha256 string")


def _subtree_sums(nodes: DataFrame, paths: DataFrame, height: int, deepest: int) -> DataFrame:
    """``nodes(conv_id, node, depth, sums)`` with each sum taken over the node's subtree.

    ``paths(conv_id, node, depth)`` lists the nodes on the way to the end of each conversation.
    """
    band = F.floor(F.col("depth") / height).alias("band")
    above = paths.select("conv_id", band, "node", F.col("depth").alias("at"))
    inside = nodes.select("conv_id", band, "depth", *SUMS).join(above, ["conv_id", "band"]).where("at <= depth")
    itself = F.max(F.when(F.col("at") == F.col("depth"), F.col("conv_id"))).alias("conv_id")
    totals = inside.groupBy("node", F.col("at").alias("depth")).agg(itself, *(F.sum(c).alias(c) for c in SUMS))
    if deepest < height:
        return totals
    totals = totals.checkpoint()
    tops = F.col("depth") % height == 0
    raised = (F.col("depth") / height).cast("int")
    below = _subtree_sums(
        totals.where(tops).withColumn("depth", raised), paths.where(tops).withColumn("depth", raised), height, deepest // height
    )
    passed = below.where("depth > 0").select("conv_id", (F.col("depth") - 1).cast("long").alias("band"), *SUMS)
    passed = passed.join(above, ["conv_id", "band"]).groupBy("node").agg(*(F.sum(c).alias(f"more_{c}") for c in SUMS))
    both = (F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in SUMS)
    return totals.join(passed, "node", "left").select("node", "depth", "conv_id", *(x.alias(c) for x, c in zip(both, SUMS)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """One row per distinct sequence of first turns of ``turns(conv_id, turn, role, text)``.

    * ``conv_id, depth``: the smallest conversation that begins so, and the number of turns; the root has depth 0
    * ``parent_conv_id``: the ``conv_id`` of the node one turn shorter, NULL for the root
    * ``n_convs, n_children, n_leaves``: conversations that begin so, next nodes, and ends of the subtree
    * ``saved_tokens``: words that needn't be processed again if every node of the subtree is processed once
    * ``ends_sha256``: digest of the ids of the conversations that end here, in order and joined by commas

    Turns go by ``turn``, NULL first; equal ones are ordered by their content.  NULL roles and texts count as
    empty, rows without ``conv_id`` are left out, and rows that repeat are turns of their own.
    ``conversations(conv_id)`` may name further ones that have no turns.  Without any there are no nodes.
    """
    conversations = turns.select("conv_id").limit(0) if conversations is None else conversations
    prefixes = _prefixes(turns, conversations).checkpoint()
    nodes = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.max(c).alias(c) for c in ("words", "up", "up2")),
    )
    up = [F.col("depth") - 1, F.col("up"), F.col("up2")]
    children = nodes.groupBy(*(c.alias(name) for c, name in zip(up, NODE))).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").join(_end_digests(prefixes.where("ends")), NODE, "left")
    nodes = nodes.select(
        F.struct(*NODE).alias("node"), F.struct(*(c.alias(name) for c, name in zip(up, NODE))).alias("parent"), "depth", "conv_id",
        "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"), "words",
    ).checkpoint()
    own = nodes.select(
        "conv_id", "node", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = _subtree_sums(own, prefixes.select("conv_id", F.struct(*NODE).alias("node"), "depth"), height, deepest)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").join(sums.select("node", *SUMS), "node").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        "n_leaves", "saved_tokens", "ends_sha256",
    )

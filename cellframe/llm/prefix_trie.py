"""Openings that conversations share, as a trie: what a prefix cache could save at every turn.

A node stands for a distinct sequence of first turns and is known by a digest of it.  Whole subtrees are dealt to
shards.  A shard gives each of its digests a slot of its own (a minimal perfect hash), keeps the nodes' figures in flat
arrays by slot, and adds them up through the slots of the parents, deepest turns first.  Nodes with too much below them
for one shard stay above the shards and take the shards' sums in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged
from .words import mix, word_count

#: Turns below a node from which on it stays above the shards; a shard has about as many nodes, twice that at most.
SHARD_NODES = 500_000
ROOT = bytes(16)
_FIGURES = ("n_children", "n_leaves", "saved_tokens")


class SlotTable:
    """A minimal perfect hash: distinct 16-byte digests get the slots from 0 on, and other digests none.

    Each level hashes the digests that are left into a row of cells; those alone in their cell take the next slots.
    """

    def __init__(self, digests: np.ndarray):
        self.stored = np.zeros_like(digests)
        self.levels: list[np.ndarray] = []
        left, taken = digests, 0
        while len(left):
            cells = np.zeros(len(left) + len(left) // 2 + 1, dtype=np.int64)
            at = self._cells(left, len(self.levels), len(cells))
            np.add.at(cells, at, 1)
            alone = cells == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            found = slots[at]
            self.stored[found[found >= 0]] = left[found >= 0]
            self.levels.append(slots)
            left, taken = left[found < 0], taken + int(alone.sum())

    @staticmethod
    def _cells(digests: np.ndarray, level: int, n: int) -> np.ndarray:
        return (mix(digests[:, 0] + mix(digests[:, 1] + np.uint64(level))) % np.uint64(n)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slots of these digests, -1 for those that the table doesn't have."""
        result, open_ = np.full(len(digests), -1), np.arange(len(digests))
        for level, slots in enumerate(self.levels):
            found = slots[self._cells(digests[open_], level, len(slots))]
            result[open_[found >= 0]] = found[found >= 0]
            open_ = open_[found < 0]
        known = result >= 0
        known[known] = (self.stored[result[known]] == digests[known]).all(axis=1)
        return np.where(known, result, -1)


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def add_up(rows: pa.Table) -> pa.Table:
    """``node, parent_conv_id`` and the figures of each node with those of all nodes below it.

    ``rows`` has ``node, parent, depth, conv_id`` and each node's own figures.  A parent outside the rows gives a null
    ``parent_conv_id``.
    """
    nodes = _digests(rows["node"])
    table = SlotTable(nodes)
    slot = table.find(nodes)
    flat = {}
    for name in ("depth", "conv_id", *_FIGURES):
        flat[name] = np.zeros(len(slot), dtype=np.int64)
        flat[name][slot] = rows[name].to_numpy()
    above = np.full(len(slot), -1)
    above[slot] = table.find(_digests(rows["parent"]))
    by_depth = np.argsort(flat["depth"], kind="stable")
    edges = np.flatnonzero(np.diff(flat["depth"][by_depth])) + 1
    for level in reversed(np.split(by_depth, edges)):
        flat["n_leaves"][level[flat["n_children"][level] == 0]] = 1
        level = level[above[level] >= 0]
        np.add.at(flat["n_children"], above[level], 1)
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(flat[name], above[level], flat[name][level])
    above = above[slot]
    return pa.table({"node": rows["node"], "parent_conv_id": pa.array(flat["conv_id"][above], mask=above < 0)}
                    | {name: flat[name][slot] for name in _FIGURES})


_SUMS = "node binary, parent_conv_id long, " + ", ".join(f"{name} long" for name in _FIGURES)


def _paths(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, words, below``: the node of each turn, and how many turns follow it."""
    def chain(batches: Iterator[pa.RecordBatch]):
        before, state = None, ROOT
        for batch in batches:
            nodes, parents = [], []
            for conv, said in zip(batch.column("conv_id").to_pylist(), batch.column("said").to_pylist()):
                state = state if conv == before else ROOT
                parents.append(state)
                before, state = conv, hashlib.blake2b(state + said, digest_size=16).digest()
                nodes.append(state)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("conv_id", "depth", "words", "below")]
                                             + [pa.array(nodes, pa.binary()), pa.array(parents, pa.binary())],
                                             ["conv_id", "depth", "words", "below", "node", "parent"])

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text).cast("binary")))
    own = Window.partitionBy("conv_id")
    ordered = (turns.filter("conv_id is not null")
               .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", said.alias("said"), word_count(text).alias("words"))
               .withColumn("depth", F.row_number().over(own.orderBy(F.col("turn").asc_nulls_first(), "said")).cast("long"))
               .withColumn("below", F.count("*").over(own) - F.col("depth")).drop("turn"))
    return (ordered.sortWithinPartitions("conv_id", "depth")
            .mapInArrow(chain, "conv_id long, depth long, words long, below long, node binary, parent binary"))


def _ends(paths: DataFrame, silent: DataFrame) -> DataFrame:
    """``node, ends_sha256``: digest of the ids of the conversations that end at a node, ascending and comma-joined.

    Ids are joined by ranges of 65,536, so no row has to hold all of a node's.
    """
    def digest(batches: Iterator[pa.RecordBatch]):
        before, state = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == before:
                    state.update(b",")
                else:
                    done += [(before, state.hexdigest())] if state else []
                    before, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                                             ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([before], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    last = paths.filter("below = 0").select("node", "conv_id").union(silent.select(F.lit(ROOT).alias("node"), "conv_id"))
    joined = (last.groupBy("node", F.shiftright("conv_id", 16).alias("range"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
    return (joined.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_nodes: int = SHARD_NODES) -> DataFrame:
    """The trie of all distinct openings of conversations, one row per node.

    ``turns`` has ``conv_id`` (an integer), ``turn, role, text``; ``conversations`` may list more ``conv_id``, for
    conversations without turns.  A node of ``depth`` d is a distinct sequence of d first turns (role and text); the
    root has none.  Its columns: ``conv_id``, the smallest conversation that starts so; ``depth``; ``parent_conv_id``, the
    parent's ``conv_id``; ``n_convs``, how many conversations start so; ``n_children``; ``n_leaves``, the childless nodes in
    its subtree, itself included; ``saved_tokens``, the words that its subtree's last turns repeat (each node's words, for
    all its conversations but one); and ``ends_sha256``, the digest of the ids of conversations that end there.

    Turns are ordered by ``turn``, null first and equal ones by digest; repeated rows are turns of their own.  Null roles and
    texts are empty.  Rows without ``conv_id`` belong to no conversation.  Without conversations there is no node.

    A conversation is followed in one task, a row at a time.
    """
    paths = staged(_paths(turns), "paths")
    spoken = paths.filter("depth = 1").select("conv_id")
    if conversations is None:
        silent = spoken.limit(0)
    else:
        silent = (conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
                  .join(spoken, "conv_id", "left_anti"))
    root = (spoken.union(silent).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0")
            .select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
                    "n_convs", "conv_id", F.lit(0).cast("long").alias("words"), F.lit(None).cast("long").alias("size")))
    nodes = staged(paths.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.min("conv_id").alias("conv_id"), F.first("words").alias("words"), F.sum(F.col("below") + 1).alias("size")).union(root), "nodes")
    own = {"n_children": F.lit(0).cast("long"), "n_leaves": F.lit(0).cast("long"),
           "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}
    top, rest = nodes.filter(F.col("size").isNull() | (F.col("size") > shard_nodes)), nodes.filter(F.col("size") <= shard_nodes)

    # A conversation's first node below the top is the root of its shard's subtree.
    subtrees = (paths.join(top.select("node"), "node", "left_anti").groupBy("conv_id")
                .agg(F.min(F.struct("depth", "node"))["node"].alias("subtree")))
    shards = max(1, -(-nodes.count() // shard_nodes))
    dealt = (rest.withColumns(own).join(subtrees, "conv_id").withColumn("shard", F.pmod(F.xxhash64("subtree"), F.lit(shards)))
             .select("shard", "node", "parent", "depth", "conv_id", *_FIGURES))
    summed = staged(dealt.groupBy("shard").applyInArrow(lambda rows: add_up(rows), _SUMS), "subtrees")

    # Of the nodes above the shards, each depth has at most one for each `shard_nodes` turns: one task adds them up.
    hanging = (summed.filter("parent_conv_id is null").join(rest.select("node", "parent"), "node").groupBy("parent")
               .agg(F.count("*").alias("more"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")))
    above = (top.withColumns(own).join(hanging.withColumnRenamed("parent", "_below"), F.col("node") == F.col("_below"), "left")
             .select("node", F.coalesce("parent", F.lit(b"\xff" * 16)).alias("parent"), "depth", "conv_id",
                     F.coalesce("more", F.lit(0)).alias("n_children"), F.coalesce("leaves", F.lit(0)).alias("n_leaves"),
                     (F.col("saved_tokens") + F.coalesce("saved", F.lit(0))).alias("saved_tokens")))
    summed = summed.union(above.groupBy().applyInArrow(lambda rows: add_up(rows), _SUMS))

    parents = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return (nodes.join(summed, "node").join(parents, "parent", "left").join(_ends(paths, silent), "node", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", *_FIGURES,
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

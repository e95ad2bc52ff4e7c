"""Near-duplicate groups by MinHash signatures, joined through an inverted index of their coordinates.

A coordinate keeps the smallest of one hash function's values over a text's shingles; two texts agree in it with a
chance equal to their Jaccard similarity.  Texts that share at least ``least_matches`` coordinate values are compared
in full.  They are found without listing all values: each text counts how many texts hold each of its values, and is
posted only under the rarest ones, leaving out as many of the common ones as a pair could do without.  Values that
only one text has are skipped before, and a text with too few others is posted nowhere.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellframe.operators.components import connected_components
from cellframe.sources.tables import read_table

from .staging import staged
from .words import shingles, word_hashes

#: Values in a signature, and the accepted chance of losing a link just at the limit.
COORDINATES, LOST = 64, 1e-6
#: Postings with more members are compared in blocks, of so many members and shingles at most.
FEW_MEMBERS, BLOCK_MEMBERS, BLOCK_SHINGLES = 24, 1024, 1 << 21

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(1, 1 << 63, COORDINATES, dtype=np.uint64)


def least_matches(percent: int) -> int:
    """How many coordinates two texts share at least, if their similarity is ``percent`` or more."""
    p, missed = percent / 100, 0.0
    for n in range(COORDINATES):
        missed += math.comb(COORDINATES, n) * p ** n * (1 - p) ** (COORDINATES - n)
        if missed > LOST:
            return max(n, 1)
    return COORDINATES


def signature(members: np.ndarray) -> np.ndarray:
    """The MinHash signature of a set of 64-bit shingle hashes."""
    low = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for at in range(0, len(members), 512):
        low = np.minimum(low, (members[at:at + 512, None] * _FACTORS + _OFFSETS).min(axis=0))
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sets(docs: DataFrame, length: int, full: bool) -> DataFrame:
    """``doc_id, n_shingles, node`` and the set's signature, or with ``full`` the set; ``node`` is the set's digest."""
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = [shingles(w, length) for w in word_hashes(part.column("text"))]
                nodes = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True)
                         if len(s) else None for s in sets]
                values = (pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())) if full else
                          pa.array([signature(s) for s in sets], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()), values],
                    ["doc_id", "n_shingles", "node", "shingles" if full else "signature"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.mapInArrow(run, f"doc_id {kind}, n_shingles long, node long, "
                                + ("shingles array<long>" if full else "signature array<int>"))


def postings(nodes: DataFrame, matches: int) -> DataFrame:
    """``key, node, weight``: the coordinate values under which each node is posted.

    Two nodes that share ``matches`` values or more meet under at least one key.  ``weight`` grows with the number of
    nodes that share values with this one.
    """
    values = nodes.select("node", F.posexplode("signature").alias("at", "value")).select(F.xxhash64("at", "value").alias("key"), "node")
    held = values.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    own = Window.partitionBy("node")
    return (values.join(held, "key")
            .select("key", "node", F.row_number().over(own.orderBy("members", "key")).alias("place"),
                    F.count("*").over(own).alias("n_shared"), F.sum("members").over(own).alias("weight"))
            .filter(F.col("place") <= F.col("n_shared") - matches + 1).select("key", "node", "weight"))


def _confirmed(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, length: int, percent: int, matches: int) -> DataFrame:
    """The pairs (``a, b``) of nodes whose signatures agree often enough and whose full sets are similar enough."""
    x, y = (nodes.select(F.col("node").alias(c), F.col("n_shingles").alias(f"n{c}"), F.col("signature").alias(f"of_{c}")) for c in "ab")
    equal = F.size(F.filter(F.zip_with("of_a", "of_b", lambda v, w: v == w), lambda same: same))
    close = staged(pairs.join(x, "a").join(y, "b")
                   .filter((100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")) & (equal >= matches))
                   .select("a", "b"), "close-pairs")
    wanted = close.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    full = staged(_full_sets(docs, nodes, wanted, length), "shingle-sets")
    both = (close.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(full.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
            .select("a", "b", (F.size("of_a") + F.size("of_b")).alias("total"),
                    F.size(F.array_intersect("of_a", "of_b")).alias("shared")))
    return staged(both.filter(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b"), "links")


def _full_sets(docs: DataFrame, nodes: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``node, shingles`` of the ``wanted`` nodes, each from one of the texts that have this set."""
    holders = nodes.join(wanted, "node", "left_semi").select("holder").distinct()
    texts = docs.join(holders, docs["doc_id"].eqNullSafe(holders["holder"]), "left_semi")
    return _sets(texts, length, full=True).select("node", "shingles").join(wanted, "node", "left_semi").dropDuplicates(["node"])


def _links_in_blocks(members: DataFrame, percent: int, matches: int) -> DataFrame:
    """The links (``a, b``) between members of a posting that have different roots.

    A posting's members are dealt into blocks, and each two blocks are compared in a task of their own.  Members that
    share several postings are compared in the first only.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        key, node, root = rows["key"].iloc[0], rows["node"].to_numpy(), rows["root"].to_numpy()
        signatures, sets = np.stack(rows["signature"]), [s.view(np.uint64) for s in rows["shingles"]]
        keys = np.full((len(rows), COORDINATES), key)
        for i, own in enumerate(rows["keys"]):
            keys[i, :len(own)] = own
        sizes, found = np.array([len(s) for s in sets]), []
        right = np.flatnonzero(rows["block"] == rows["second"])
        for left in np.flatnonzero(rows["block"] == rows["first"]):
            near = right[(root[right] != root[left]) & ((signatures[right] == signatures[left]).sum(axis=1) >= matches)]
            near = near[~np.isin(keys[near], keys[left][keys[left] < key]).any(axis=1)]
            if len(near):
                other = np.concatenate([sets[i] for i in near])
                at = np.minimum(np.searchsorted(sets[left], other), sizes[left] - 1)
                starts = np.concatenate(([0], np.cumsum(sizes[near])[:-1]))
                shared = np.add.reduceat((sets[left][at] == other).astype(np.int64), starts)
                near = near[100 * shared >= percent * (sizes[near] + sizes[left] - shared)]
                found.append(np.column_stack([np.full(len(near), node[left]), node[near]]))
        links = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        return pd.DataFrame(np.unique(np.sort(links, axis=1), axis=0), columns=["a", "b"])

    posting = members.groupBy("key").agg(F.ceil(F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    dealt = (members.join(posting, "key").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}))
    return dealt.groupBy("key", "first", "second").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, length: int = 4, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id, text``; other columns are ignored).

    Two texts link when their sets of ``length``-word shingles (A-Z lower-cased) have a Jaccard similarity of
    ``percent`` or more.  ``component_id`` is the smallest id that links reach, and ``kept`` tells whether it is the
    row's own.  A text with fewer words is one shingle; a null or blank text has none, links with nothing and keeps its
    own id.  Rows that repeat an id are compared like any others and are all kept if their id is the smallest; a null id
    becomes a component's id only where all its rows lack one, and such rows are kept.
    """
    matches = least_matches(percent)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sketched = staged(_sets(docs, length, full=False), "signatures")
    nodes = staged(sketched.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("holder"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "nodes")
    posted = staged(postings(nodes, matches), "postings")

    # First each member is compared with the one that most others share values with: copies of one text, however many,
    # then need no comparison of each with each.
    hubs = posted.groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    first = (posted.join(hubs, "key").filter("node != hub")
             .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())
    links = _confirmed(first, docs, nodes, length, percent, matches)
    roots = connected_components(links)

    # Members that are still apart can link to each other.
    rooted = posted.select("key", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = rooted.groupBy("key").agg(F.count("*").alias("members"), F.min("root").alias("low"), F.max("root").alias("high"))
    apart = staged(rooted.join(apart.filter("low != high"), "key").select("key", "node", "root", "members"), "apart")
    few, many = apart.filter(F.col("members") <= FEW_MEMBERS), apart.filter(F.col("members") > FEW_MEMBERS)
    x, y = few.alias("x"), few.alias("y")
    pairs = (x.join(y, F.expr("x.key = y.key and x.node < y.node and x.root != y.root"))
             .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    more = _confirmed(pairs, docs, nodes, length, percent, matches)
    if not many.isEmpty():
        keys = apart.groupBy("node").agg(F.collect_set("key").alias("keys"))
        wanted = many.select("node").distinct()
        details = staged(_full_sets(docs, nodes, wanted, length).join(keys, "node")
                         .join(nodes.select("node", "n_shingles", "signature"), "node"), "crowded-sets")
        more = more.union(staged(_links_in_blocks(many.join(details, "node"), percent, matches), "links"))
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    rooted = sketched.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = rooted.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return (rooted.join(lowest, "root", "left").withColumn("component_id", F.coalesce("lowest", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of each group stays."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))

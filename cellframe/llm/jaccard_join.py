"""Near-duplicate documents: an exact Jaccard join of word-shingle sets by parity sketches.

A set's sketch has one 64-bit lane for each part of the hash space, holding the XOR of the set's shingles
in that part.  A shingle that only one of two sets has changes at most one lane, so the number of lanes that
differ is a lower bound of the sets' symmetric difference.  Sets as similar as asked for differ in at most
``d`` shingles, so of any ``d + 1`` filled lanes that both choose by the same rule, one must agree: sets are
joined on single lanes.  The number of lanes follows the set's size band.  A second sketch of one parity bit for each
part bounds the difference of the pairs so found, and those that pass are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellframe.operators.components import connected_components
from cellframe.sources.tables import read_table

from .staging import staged
from .words import mix, shingles, word_hashes

#: Sets below 2**DENSE_BAND shingles use one lane for each shingle: with few lanes, too many may be empty.
DENSE_BAND = 7
#: Passages found in many documents are looked for in one document of so many.
COMMON_SAMPLE = 32
#: A shingle is common from so many documents of that sample; at most COMMON_LIMIT shingles are.
COMMON_FROM, COMMON_LIMIT = 4, 100_000
_COMMON_BITS = 22
#: Lanes with more members are compared in blocks, which yields near pairs only; and members in a block.
FEW_MEMBERS, BLOCK_MEMBERS = 24, 512
#: So many lanes of each member of a crowded lane tell whether an earlier lane yields a pair already.
EARLIER_LANES = 32


def _digest(sets: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(sets.tobytes(), digest_size=8).digest(), "little", signed=True)


def lane_keys(sets: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share at least one if their Jaccard similarity is ``percent`` or more.

    ``common`` flags hashed shingles; lanes made of flagged shingles only are chosen last, so that a passage
    found in many documents doesn't bring them together.
    """
    n, keys = len(sets), []
    band, largest = n.bit_length() - 1, n * 100 // percent
    for level, partner in ((band, min(largest, (2 << band) - 1)), (band + 1, largest)):
        if partner < 1 << level:
            continue
        flags, lanes = common[(sets & np.uint64(len(common) - 1)).astype(np.int64)], sets
        if level >= DENSE_BAND:
            part = sets >> np.uint64(64 - level)
            first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            lanes, flags = np.bitwise_xor.reduceat(sets, first), np.logical_and.reduceat(flags, first)
        differ = (100 - percent) * (n + partner) // (100 + percent)
        order = np.concatenate((np.flatnonzero(~flags), np.flatnonzero(flags)))[:differ + 1]
        keys.append(mix(lanes[order] + np.uint64(level)))
    return np.concatenate(keys)


def parity_bits(sets: np.ndarray) -> np.ndarray:
    """One bit for each part of the hash space: whether the set has an odd number of shingles there."""
    bits = max(64, 1 << len(sets).bit_length())
    odd = np.bincount((sets & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def _each_set(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            yield part, [shingles(w, length) for w in word_hashes(part.column("text"))]


def shingle_sets(docs: DataFrame, length: int, arrays: bool = False) -> DataFrame:
    """``doc_id, n_shingles, node, bits`` of each row, with ``arrays`` also its ``shingles``.

    ``node`` is the set's digest, null for an empty set; ``bits`` are its parity bits.
    """
    def run(batches):
        for part, sets in _each_set(batches, length):
            columns = [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                       pa.array([_digest(s) if len(s) else None for s in sets], pa.int64()),
                       pa.array([parity_bits(s) for s in sets], pa.list_(pa.int64()))]
            names = ["doc_id", "n_shingles", "node", "bits"]
            if arrays:
                columns.append(pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())))
                names.append("shingles")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, node long, bits array<long>"
    return docs.mapInArrow(run, schema + ", shingles array<long>" * arrays)


def _common_shingles(docs: DataFrame, length: int) -> np.ndarray:
    def run(batches):
        seen: set[int] = set()
        for _, sets in _each_set(batches, length):
            new = {d: s for s in sets if len(s) and (d := _digest(s)) not in seen}
            seen.update(new)
            for s in new.values():
                yield pa.RecordBatch.from_arrays([pa.array(s.view(np.int64))], ["shingle"])

    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(COMMON_SAMPLE)) == 0)
    rows = (sample.mapInArrow(run, "shingle long").groupBy("shingle").count().filter(F.col("count") >= COMMON_FROM)
            .orderBy(F.desc("count"), "shingle").limit(COMMON_LIMIT).toPandas())
    common = np.zeros(1 << _COMMON_BITS, dtype=bool)
    common[rows["shingle"].to_numpy(np.int64) & (len(common) - 1)] = True
    return common


def _lanes(docs: DataFrame, length: int, percent: int) -> DataFrame:
    bits = np.packbits(_common_shingles(docs, length))

    def run(batches):
        common, seen = np.unpackbits(bits).astype(bool), set()
        for _, sets in _each_set(batches, length):
            new = {d: s for s in sets if len(s) and (d := _digest(s)) not in seen}
            if new:
                seen.update(new)
                keys = [lane_keys(s, common, percent) for s in new.values()]
                nodes = np.repeat(np.fromiter(new, np.int64), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(nodes)],
                                                 ["key", "node"])

    return docs.mapInArrow(run, "key long, node long")


def _halved(bits: Column, size: Column) -> Column:
    """Parity bits of a set for ``size`` words of 64 parts, made from as many or twice as many."""
    return F.when(F.size(bits) == size, bits).otherwise(F.zip_with(
        F.slice(bits, 1, size), F.slice(bits, size + 1, size), lambda x, y: x.bitwiseXOR(y)))


def _near(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a, b``) that sizes and parity bits don't rule out."""
    x, y = (nodes.select(F.col("node").alias(c), F.col("n_shingles").alias(f"n{c}"), F.col("bits").alias(f"bits_{c}")) for c in "ab")
    sized = (pairs.join(x, "a").join(y, "b")
             .filter(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
             .withColumn("size", F.least(F.size("bits_a"), F.size("bits_b"))))
    differing = F.aggregate(F.zip_with(_halved(F.col("bits_a"), F.col("size")), _halved(F.col("bits_b"), F.col("size")),
                                       lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return sized.filter((100 + percent) * differing <= (100 - percent) * (F.col("na") + F.col("nb"))).select("a", "b")


def _near_in_blocks(members: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a, b``) within each lane, of different roots, that sizes and parity bits don't rule out.

    Each lane's members are dealt into blocks, and each two blocks are compared in a task of their own.  Texts alike
    share many lanes: a pair is left to the first of them, as far as both members' first ``EARLIER_LANES`` show it.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        key = rows["key"].iloc[0]
        earlier = np.full((len(rows), EARLIER_LANES), key)
        for i, lanes in enumerate(rows["lanes"]):
            earlier[i, :len(lanes)] = lanes
        words = rows["bits"].map(len).min()
        bits = np.stack([np.bitwise_xor.reduce(np.reshape(x, (-1, words)), axis=0) for x in rows["bits"]]).view(np.uint64)
        node, root, size = (rows[c].to_numpy() for c in ("node", "root", "n_shingles"))
        right = np.flatnonzero(rows["block"] == rows["second"])
        found = []
        for left in np.flatnonzero(rows["block"] == rows["first"]):
            apart = right[(root[right] != root[left]) & (node[right] != node[left])]
            differing = np.bitwise_count(bits[apart] ^ bits[left]).sum(axis=1, dtype=np.int64)
            small, large = np.minimum(size[apart], size[left]), np.maximum(size[apart], size[left])
            near = apart[((100 + percent) * differing <= (100 - percent) * (small + large)) & (100 * small >= percent * large)]
            known = np.isin(earlier[near], earlier[left][earlier[left] < key]).any(axis=1)
            found.append(np.column_stack([np.full(len(near), node[left]), node[near]])[~known])
        found = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        return pd.DataFrame(np.unique(np.sort(found, axis=1), axis=0), columns=["a", "b"])

    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS)
    lanes = members.groupBy("node").agg(F.slice(F.sort_array(F.collect_set("key")), 1, EARLIER_LANES).alias("lanes"))
    dealt = (members.join(lanes, "node").withColumn("block", F.pmod(F.xxhash64("node"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}))
    return dealt.groupBy("key", "first", "second").applyInPandas(compare, "a long, b long")


def _links(pairs: DataFrame, docs: DataFrame, sets: DataFrame, nodes: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (``a, b``) whose sets are as similar as asked for."""
    pairs = staged(_near(pairs, nodes, percent), "near-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    holders = (sets.select("doc_id", "node").join(wanted, "node", "left_semi").groupBy("node")
               .agg(F.min("doc_id").alias("holder")).select("holder").distinct())
    texts = docs.join(holders, F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
    full = staged(shingle_sets(texts, length, arrays=True).select("node", "shingles").filter("node is not null")
                  .dropDuplicates(["node"]), "sets")
    both = (pairs.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(full.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
            .select("a", "b", F.size("of_a").alias("na"), F.size("of_b").alias("nb"),
                    F.size(F.array_intersect("of_a", "of_b")).alias("shared")))
    near = both.filter(100 * F.col("shared") >= percent * (F.col("na") + F.col("nb") - F.col("shared"))).select("a", "b")
    return staged(near, "links")


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id, text``; other columns are ignored).

    Two documents link when their sets of ``length``-word shingles (A-Z lower-cased) have a Jaccard similarity
    of ``percent`` or more; ``component_id`` is the smallest id that links reach.  A text with fewer words is one
    shingle; a null or blank text has none, links with nothing and keeps its own id.  Rows that repeat an id are
    compared like any others; a null id never becomes a component's id unless all its rows lack one.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be from 75 to 100: below, a sketch can have too few filled lanes")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sets = staged(shingle_sets(docs, length), "shingle-sets")

    nodes = staged(sets.filter("node is not null").select("node", "n_shingles", "bits").dropDuplicates(["node"]), "nodes")

    by_key = Window.partitionBy("key")
    members = staged(_lanes(docs, length, percent)
                     .select("key", "node", F.min("node").over(by_key).alias("low"), F.max("node").over(by_key).alias("high"),
                             F.count("*").over(by_key).alias("members"))
                     .filter("low != high").select("key", "node", "low", "members"), "lane-members")
    # Two members of each lane are compared with all others.  One is the member whose lanes have most members: in a
    # group of edited copies that is the text nearest to all, so the group needs no comparison of each with each.
    central = members.groupBy("node").agg(F.struct(F.sum("members").alias("score"), "node").alias("central"))
    hubs = F.array("low", F.max("central").over(by_key)["node"])
    first = (members.join(central, "node").select("node", hubs.alias("hubs")).select("node", F.explode(F.array_distinct("hubs")).alias("hub")).filter("node != hub")
             .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())
    links = _links(first, docs, sets, nodes, length, percent)
    roots = connected_components(links)

    # Members of a lane that are still apart can link to each other without linking to those few.
    placed = (members.select("key", "node").distinct().join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node"))
              .withColumns({"r0": F.min("root").over(by_key), "r1": F.max("root").over(by_key), "members": F.count("*").over(by_key)})
              .filter("r0 != r1").select("key", "node", "root", "members"))
    placed = staged(placed, "lane-members")
    few = placed.filter(F.col("members") <= FEW_MEMBERS).join(nodes.select("node", "n_shingles"), "node")
    x, y = few.alias("x"), few.alias("y")
    rest = (x.join(y, F.expr("x.key = y.key and x.node < y.node and x.root != y.root and 100 * least(x.n_shingles, y.n_shingles)"
                             f" >= {percent} * greatest(x.n_shingles, y.n_shingles)"))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    many = placed.filter(F.col("members") > FEW_MEMBERS).join(nodes, "node")
    more = _links(rest.union(_near_in_blocks(many, percent)).distinct(), docs, sets, nodes, length, percent)
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    rooted = sets.drop("bits").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = rooted.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return (rooted.join(lowest, "root", "left")
            .select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))

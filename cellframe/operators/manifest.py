"""Manifests of published stores: union, diff, merge and sync plans as joins.

A manifest row is one file of a store: ``(store, rel_path, length, digest)``.
Every operation is an equi-join or a grouped ``min``/``max`` of structs keyed
by ``rel_path`` (or ``(store, rel_path)``), so it runs with partial
aggregation and never gathers a store on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellframe.sinks.store import stored

# Root metadata files that a merged store writes afresh instead of copying.
ROOT_METADATA = (".zattrs", ".zmetadata")


def manifest(files: DataFrame, location: str) -> DataFrame:
    """Files of one location with exact repeats counted once."""
    return (files.filter(F.col("location") == location)
            .dropDuplicates(["location", "store", "rel_path"])
            .select("store", "rel_path", "length", "mtime", "digest"))


def without_root_metadata(m: DataFrame) -> DataFrame:
    return m.filter(~F.col("rel_path").isin(list(ROOT_METADATA)))


def same_content(a_len: Column, a_dig: Column, b_len: Column, b_dig: Column) -> Column:
    """Length and digest equal, NULL digests comparing equal to each other."""
    return (a_len == b_len) & a_dig.eqNullSafe(b_dig)


def store_ranks(m: DataFrame, stores: Sequence[str] | None = None) -> DataFrame:
    """``(store, rank)``: the place in the given order, or the store's name, so that ranks sort by name."""
    if stores is not None:
        spark = m.sparkSession
        return spark.createDataFrame([(s, i) for i, s in enumerate(stores)], "store string, rank int")
    return m.select("store").distinct().withColumn("rank", F.col("store"))


def union_first(m: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per ``rel_path`` the entry of the first-ranked store holding it."""
    ranked = m.join(ranks, "store")
    best = ranked.groupBy("rel_path").agg(
        F.min(F.struct("rank", "store", "length", "digest")).alias("_b"))
    return best.select("rel_path", "_b.store", "_b.length", "_b.digest")


def merge_plan(m: DataFrame, ranks: DataFrame) -> DataFrame:
    """First-ranked entry per ``rel_path`` plus ``conflict``: a later store holds other content."""
    ranked = m.join(ranks, "store")
    first = union_first(m, ranks)
    later = ranked.alias("l").join(first.alias("f"), "rel_path").filter(
        ~same_content(F.col("l.length"), F.col("l.digest"), F.col("f.length"), F.col("f.digest")))
    conflicts = later.select("rel_path").distinct().withColumn("conflict", F.lit(True))
    return (first.join(conflicts, "rel_path", "left")
            .withColumn("conflict", F.coalesce(F.col("conflict"), F.lit(False))))


def compare_pairs(m: DataFrame, pairs: DataFrame) -> DataFrame:
    """Entries of store pairs ``(a, b)`` that differ: ``left_only``, ``right_only`` or ``different``."""
    left = m.join(pairs, m.store == pairs.a).select(
        "a", "b", "rel_path", F.col("length").alias("la"), F.col("digest").alias("da"))
    right = m.join(pairs, m.store == pairs.b).select(
        "a", "b", "rel_path", F.col("length").alias("lb"), F.col("digest").alias("db"))
    j = left.join(right, ["a", "b", "rel_path"], "full_outer")
    status = (F.when(F.col("lb").isNull(), "left_only").when(F.col("la").isNull(), "right_only")
              .when(~same_content(F.col("la"), F.col("da"), F.col("lb"), F.col("db")), "different"))
    return j.select("a", "b", "rel_path", status.alias("status")).filter(F.col("status").isNotNull())


def adjacent_pairs(m: DataFrame) -> DataFrame:
    """``(a, b)`` for each store and the next one by name.

    Names are sorted in ranges; only the first name of each range is needed to pair up the last ones.
    """
    names = m.select("store").distinct().repartitionByRange("store").withColumn("part", F.spark_partition_id())
    names = stored(names, "store-names")
    next_part = names.groupBy("part").agg(F.min("store").alias("first")).select(
        "part", F.lead("first").over(Window.orderBy("part")).alias("beyond"))
    within = F.lead("store").over(Window.partitionBy("part").orderBy("store"))
    return (names.select("part", F.col("store").alias("a"), within.alias("within")).join(next_part, "part")
            .select("a", F.coalesce("within", "beyond").alias("b")).filter("b is not null"))


def sync_plan(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Actions to make ``dst`` match ``src`` per ``(store, rel_path)``.

    ``copy_missing`` (no destination entry), ``copy_changed`` (length or digest
    differ; a NULL digest on either side counts as different), ``extra`` (a
    destination entry the source lacks), ``unchanged`` otherwise.
    """
    s = src.select("store", "rel_path", F.col("length").alias("sl"), F.col("digest").alias("sd"),
                   F.col("mtime").alias("sm"))
    d = dst.select("store", "rel_path", F.col("length").alias("dl"), F.col("digest").alias("dd"),
                   F.col("mtime").alias("dm"))
    j = s.join(d, ["store", "rel_path"], "full_outer")
    same = (F.col("sl") == F.col("dl")) & (F.col("sd") == F.col("dd"))
    action = (F.when(F.col("dl").isNull(), "copy_missing").when(F.col("sl").isNull(), "extra")
              .when(F.coalesce(same, F.lit(False)), "unchanged").otherwise("copy_changed"))
    return j.withColumn("action", action)


def latest_values(attrs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys`` the ``value`` with the latest ``written_at`` (ties: the larger value)."""
    return (attrs.groupBy(*keys).agg(F.max(F.struct("written_at", "value")).alias("_v"))
            .select(*keys, F.col("_v.value").alias("value")))


def merge_global_attributes(attrs: DataFrame, ranks: DataFrame) -> DataFrame:
    """Global attributes merged by key, the last-ranked store holding a key winning."""
    glob = latest_values(attrs.filter(F.col("variable").isNull()), ["store", "key"])
    ranked = glob.join(ranks, "store")
    best = ranked.groupBy("key").agg(F.max(F.struct("rank", "store", "value")).alias("_b"))
    return best.select("key", F.col("_b.value").alias("value"), F.col("_b.store").alias("store"))

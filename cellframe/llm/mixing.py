"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots.  Slot k belongs to the source in whose share of the weights the k-th golden-ratio point
falls, so every stretch of the mix is close to the targets.  A source's slots, in order, take equal blocks of words
from its documents, laid out in shuffled order and repeated as needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellframe.sources.tables import read_table

from .staging import staged
from .words import word_count

GOLDEN = 0.6180339887498949
#: Words in a slot on average; a source's own blocks differ a little, so that its slots add up to its target.
SLOT_WORDS = 8192
#: Documents, and slots, are ranked within parts of about this size and the parts' totals then added up.
PART_ROWS = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """``source, source_size, weight, target``: words to take from each source.

    Sources get ``weights`` in turn, by code point with null last, and share all words by weight; none gives more
    than ``most_repeats`` times its size, and what it can't give goes to the others by weight.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("rank") % len(weights) + 1).cast("double")
    full = ranked.withColumn("weight", weight).withColumn("most", F.lit(float(most_repeats)) * F.col("source_size"))
    # Sources reach their limit in the order of limit per weight.
    order = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
             - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    # The level that remains after the first k limits rises as long as those sources are above it, then falls.
    highest = F.max("level").over(Window.partitionBy(F.lit(1)))
    return full.withColumn("level", level).select(
        "source", "source_size", "weight", F.least("most", highest * F.col("weight")).alias("target"))


def _running(rows: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row, by ``keys`` and ``part``, then ``order``.

    No task sorts more than one part of a key.
    """
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(*keys, "part").agg(F.sum(value).alias("total"))
             .select(*keys, "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("earlier")))
    return (rows.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0))).join(parts, [*keys, "part"])
            .withColumn(name, F.col(name) + F.col("earlier")).drop("earlier"))


def schedule(targets: DataFrame, slot_words: int = SLOT_WORDS) -> DataFrame:
    """``slot, key, rank, slots``: each slot's source, its place among the source's slots, and how many those are.

    A source too small for any point gets one slot at the end.
    """
    spark = targets.sparkSession
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    n_slots = max(1, round(total / slot_words)) if total else 0
    order = Window.orderBy("key")
    bounds = targets.filter("target >= 0.5").select(
        "key", (F.sum("target").over(order) / total).alias("high") if total else F.lit(1.0).alias("high"))
    bounds = bounds.withColumn("low", F.coalesce(F.lag("high").over(order), F.lit(0.0)))
    bounds = bounds.withColumn("high", F.when(F.lead("key").over(order).isNull(), 2.0).otherwise(F.col("high")))
    cells = 256  # shares are looked up by the cells of [0, 1) that they reach into
    shares = bounds.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells - 1)))))
    point = F.pmod((F.col("id") + 1) * F.lit(GOLDEN), F.lit(1.0))
    points = spark.range(n_slots).select(F.col("id").alias("slot"), point.alias("point")).withColumn("cell", F.floor(F.col("point") * cells))
    slots = (points.join(shares, "cell").filter("low <= point and point < high").select("slot", "key")
             .withColumns({"part": F.floor(F.col("slot") / PART_ROWS), "one": F.lit(1)}))
    slots = _running(slots, ["key"], ["slot"], "one", "rank").select("slot", "key", "rank")
    missed = bounds.join(slots, "key", "left_anti").select(F.lit(n_slots).cast("long").alias("slot"), "key", F.lit(0).cast("long").alias("rank"))
    slots = slots.union(missed)
    return slots.join(slots.groupBy("key").agg(F.count("*").alias("slots")), "key")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (``doc_id, text, source``) and the documents' places, as two tables.

    The mix has ``slot, key, row, first_word, n_words``: which words of which document each slot takes, in order of
    ``slot, first_word``; the places have ``row, doc_id, size, source, source_size, target``.  Documents are shuffled by
    a hash of id, text and ``seed``, so reruns agree.  Null or blank texts have size 0 and aren't taken; a null source
    is one of its own.  Rows that repeat an id are documents of their own.
    """
    shuffled = F.xxhash64(F.lit(seed), "doc_id", "text")
    sizes = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), shuffled.alias("at"),
                               F.monotonically_increasing_id().alias("row")), "document-sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    counts = sizes.groupBy("source").agg(F.count("*").alias("n_docs"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    targets = targets.join(counts, same(targets, counts)).drop(counts["source"])
    targets = staged(targets.withColumn("key", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("t"))), "source-targets")
    docs_at = sizes.withColumn("key", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("t"))).drop("source").join(targets, "key")
    parts = F.ceil(F.col("n_docs") / PART_ROWS)
    docs_at = docs_at.withColumn("part", F.floor((F.shiftrightunsigned("at", 32) / F.lit(float(1 << 32))) * parts))
    placed = staged(_running(docs_at, ["key"], ["at", "doc_id", "size", "row"], "size", "start")
                    .select("row", "doc_id", "key", "source", "size", "start", "source_size", "target"), "document-places")

    # Stored, as its size then tells Spark to send it to the documents, not a large source to one task.
    slots = staged(schedule(targets), "slots")
    quota = (slots.select("key", "slots").distinct().join(targets.select("key", F.round("target").cast("long").alias("words")), "key"))
    copies = (placed.filter("size > 0").join(quota, "key")
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.floor((F.col("words") - 1) / F.col("source_size")).cast("int"))))
              .withColumn("from", F.col("start") + F.col("copy") * F.col("source_size")).filter("from < words")
              .withColumn("to", F.least(F.col("from") + F.col("size"), F.col("words"))))
    block = lambda word: F.floor(F.col(word) * (F.col("slots") / F.col("words")))
    pieces = copies.withColumn("rank", F.explode(F.sequence(F.greatest(block("from") - 1, F.lit(0)), F.least(block("to") + 1, F.col("slots") - 1))))
    edge = lambda rank: F.floor(rank * (F.col("words") / F.col("slots")))
    end = F.when(F.col("rank") + 1 == F.col("slots"), F.col("words")).otherwise(edge(F.col("rank") + 1))
    pieces = (pieces.withColumns({"a": F.greatest(edge(F.col("rank")), "from"), "b": F.least(end, "to")}).filter("a < b")
              .select("key", "rank", "row", (F.col("a") - F.col("from")).alias("first_word"), (F.col("b") - F.col("a")).alias("n_words")))
    return pieces.join(slots.select("slot", "key", "rank"), ["key", "rank"]).drop("rank"), placed


def taken_words(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken, first_slot, n_slots`` for each row of ``docs``.

    ``taken`` is how many of its words the mix takes, in ``n_slots`` places of the schedule from ``first_slot`` on: reading
    documents by ``first_slot`` gives each stretch of the mix its sources.  Documents that aren't taken have no slot.
    """
    mix, placed = mix_sources(docs)
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"), F.count("*").alias("n_slots"))
    return (placed.join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
                    "first_slot", F.coalesce("n_slots", F.lit(0)).cast("long").alias("n_slots")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document the standard mix takes."""
    return taken_words(read_table(spark, tables_dir, "documents"))

"""A training corpus from raw documents: quality, near duplicates, benchmark leaks, secrets and the source mix.

Stages find their verdicts by a key of each row's id and text, so repeated or missing ids don't mix up documents;
rows that are equal in both share a verdict.  Columns beyond ``doc_id, text, lang, source`` pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.llm.decontaminate import leaked_items
from cellframe.llm.jaccard_join import near_duplicates
from cellframe.llm.mixing import taken_words
from cellframe.llm.quality_rules import judge_quality
from cellframe.llm.secret_scan import redacted, scan_secrets
from cellframe.llm.staging import staged
from cellframe.sources.tables import read_table


def _key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def _keyed(docs: DataFrame) -> DataFrame:
    """The columns that operators read, with the row's key as its id."""
    return docs.select(_key(docs).alias("doc_id"), "text", "lang", "source")


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    gone = keys.select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, _key(docs) == gone["_gone"], "left_anti")


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _without(docs, judge_quality(_keyed(docs)).filter("not kept"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one of equal rows."""
    groups = staged(near_duplicates(_keyed(docs)), "near-duplicates")
    repeated = groups.filter("doc_id = component_id").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    unique = _without(docs, groups.filter("doc_id != component_id").select("doc_id").union(repeated))
    if repeated.isEmpty():
        return unique
    same = repeated.select(F.col("doc_id").alias("_same"))
    return unique.union(docs.join(same, _key(docs) == same["_same"], "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, leaked_items(_keyed(docs), read_table(spark, tables_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark and count ``n_chars`` anew."""
    found = (scan_secrets(_keyed(docs)).filter(F.size("found") > 0).dropDuplicates(["doc_id"])
             .select(F.col("doc_id").alias("_key"), F.col("found").alias("_found")))
    joined = docs.join(found, _key(docs) == found["_key"], "left")
    text = F.when(found["_found"].isNull(), docs["text"]).otherwise(redacted(docs["text"], found["_found"]))
    columns = {"text": text.alias("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(found["_found"].isNull(), docs["n_chars"]).otherwise(F.length(text)).cast("long").alias("n_chars")
    return joined.select(*(columns.get(c, docs[c]) for c in docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the source mix takes, with ``mix_words``: how many words it takes, repeats counted.

    Equal rows share what is taken of them.
    """
    taken = (taken_words(_keyed(docs)).groupBy("doc_id").agg(F.ceil(F.avg("taken")).alias("mix_words"))
             .filter("mix_words > 0").withColumnRenamed("doc_id", "_key"))
    return docs.join(taken, _key(docs) == taken["_key"]).select(*(docs[c] for c in docs.columns if c != "mix_words"), taken["mix_words"])


STAGES = [
    ("quality rules", keep_quality),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read back before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)

"""Secret scans: find credentials in texts and tell live-looking ones from widely copied examples.

Patterns give candidates.  For the doubtful kind, unlabelled high-entropy strings, the whole corpus decides: a
value seen with several owners or in many repositories is a copied example, one that stays with its owner is
taken for a live credential.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.sources.tables import read_table

from .staging import staged

#: Kind, pattern, group that is the value, and its least length, in the order in which kinds are listed.
PATTERNS = [
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
#: Unlabelled strings that may be credentials.
KEY_LIKE = r"[A-Za-z0-9+/_-]{24,}"
LEAST_ENTROPY = 3.5


def _compiled() -> list[tuple]:
    # Runs of a class and at least so long: the same matches as filtering all runs, found faster.
    quick = {"access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}
    return [(kind, re.compile(quick.get(kind, pattern)), group, least) for kind, pattern, group, least in PATTERNS]


def _key_like(value: str) -> bool:
    counts = Counter(value).values()
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts)
    return (entropy >= LEAST_ENTROPY and any(c.isdigit() for c in value) and any(c.islower() for c in value)
            and any(c.isupper() for c in value))


def find_candidates(text: str, patterns: list[tuple], key_like: re.Pattern) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of all matches, code points, by start and kind; kind ``key`` is the doubtful one."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(patterns):
        if kind == "assign" and ":" not in text and "=" not in text or kind == "access" and "AKIA" not in text:
            continue
        found += [(m.start(), rank, m.end(), kind, m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    found.sort()
    keys, passed, reach = [], 0, 0
    for m in key_like.finditer(text):  # one pass over both: ``reach`` is the furthest end of matches that start before m's end
        while passed < len(found) and found[passed][0] < m.end():
            reach = max(reach, found[passed][2])
            passed += 1
        if reach <= m.start() and _key_like(m[0]):
            keys.append((m.start(), len(patterns), m.end(), "key", m[0]))
    return [(start, end, kind, value) for start, _, end, kind, value in sorted(found + keys)]


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "source", most_owners: int = 1,
                 most_repositories: int = 3) -> DataFrame:
    """``doc_id, found`` for each row of ``docs``, where ``found`` lists the secrets in its text.

    ``found`` has ``start, end, kind, owners, repositories, live`` by start: code points, end exclusive, how many
    owners and repositories of the corpus have the value, and whether few enough do for it to look live.  Labelled
    and well-known forms are always listed; unlabelled ones (kind ``key``) only if they look live.  ``owner`` and
    ``repository`` name the columns of ``docs`` that tell who holds a text and where; nulls count as one of each.
    A null or blank text has no secrets.  Rows that repeat an id keep their own results.
    """
    def run(batches: Iterator[pa.RecordBatch]):
        patterns, key_like = _compiled(), re.compile(KEY_LIKE)
        for batch in batches:
            rows = [[dict(zip(("start", "end", "kind", "value"), x)) for x in find_candidates(t, patterns, key_like)]
                    for t in (x.as_py() for x in batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "owner", "repository")), pa.array(rows, kind)],
                ["doc_id", "owner", "repository", "candidates"])

    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("value", pa.string())]))
    rows = docs.select("doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                       F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                       F.coalesce("text", F.lit("")).alias("text"))
    found = rows.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, owner string, repository string, "
                                 "candidates array<struct<start: long, end: long, kind: string, value: string>>")
    found = staged(found.select("doc_id", "owner", "repository", F.monotonically_increasing_id().alias("row"),
                                F.transform("candidates", lambda c: F.struct(
                                    c.start.alias("start"), c.end.alias("end"), c.kind.alias("kind"),
                                    F.sha2(c.value, 256).alias("digest"))).alias("candidates")), "secret-candidates")
    each = found.select("row", "owner", "repository", F.explode("candidates").alias("c"))
    spread = (each.select("c.digest", "owner", "repository").distinct().groupBy("digest")
              .agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories")))
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    order = F.when(F.col("c.kind") == "assign", 0).when(F.col("c.kind") == "access", 1).when(F.col("c.kind") == "hex", 2).otherwise(3)
    judged = (each.select("row", "c", F.col("c.digest").alias("digest")).join(spread, "digest").withColumn("live", live)
              .filter("live or c.kind != 'key'")
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  F.col("c.start"), order.alias("rank"), F.col("c.end"), F.col("c.kind"), "owners", "repositories", "live"))).alias("found")))
    kept = F.transform("found", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"),
                                                   s.owners.alias("owners"), s.repositories.alias("repositories"), s.live.alias("live")))
    empty = F.array().cast("array<struct<start: long, end: long, kind: string, owners: long, repositories: long, live: boolean>>")
    return (found.select("doc_id", "row").join(judged, "row", "left")
            .select("doc_id", F.coalesce(kept, empty).alias("found")))


def redact(text: str, starts: Iterable[int], ends: Iterable[int], mark: str) -> str:
    """``text`` with ``mark`` in place of each stretch of spans, which come by start and may overlap."""
    pieces, at = [], 0
    for start, end in zip(starts, ends):
        if start >= at:
            pieces += [text[at:start], mark]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def redacted(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch of ``found`` spans replaced by ``mark``; null without text."""
    def run(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else redact(t, a, b, mark) for t, a, b in zip(texts, starts, ends)], dtype=object)

    held = F.when(F.size(found) > 0, text)  # texts without secrets stay out of Python
    return F.coalesce(F.pandas_udf(run, "string")(held, F.transform(found, lambda s: s.start), F.transform(found, lambda s: s.end)), text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers and places of secrets in every document.

    ``base_sha256`` is the digest of the spans of the pattern kinds, ``spans`` lists all spans as kind:start:end.
    """
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("found", lambda s: s.kind != "key")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
                        F.size(F.filter("found", lambda s: s.live)).cast("long").alias("n_live"))

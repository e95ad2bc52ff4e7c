"""URL filters: judge URLs by host and path rules through an equi-join on short hash prefixes.

A rule names a host and the start of a path.  Each URL is expanded into suffixes of its host, each with folders of
its path, as deep as the deepest rule goes; each rule is keyed by its host and its path's last folder.  Both sides meet
on the first hex digits of their digests, then full digests and the rule's path decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.sources.tables import read_table

#: Hex digits of a digest in the join key.
KEY_DIGITS = 8

#: (host, path, verdict)
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for a null url or one without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder).cast("binary"), 256)


def _suffixes(host: Column, most: int) -> Column:
    """The last label of ``host``, the last two, and so on, up to ``most``."""
    labels = F.slice(F.reverse(F.split(host, r"\.")), 1, most)
    return F.transform(labels, lambda _, i: F.array_join(F.reverse(F.slice(labels, 1, i + 1)), "."))


def _folders(path: Column, most: int) -> Column:
    """The empty path and the first ``most`` starts of ``path`` that end with a slash."""
    parts = F.split(path, "/")
    before = F.slice(parts, 1, F.least(F.size(parts) - 1, F.lit(most)))
    inner = F.transform(before, lambda _, i: F.concat(F.array_join(F.slice(before, 1, i + 1), "/"), F.lit("/")))
    return F.concat(F.array(F.lit("")), inner)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages`` (``page_id, url``).

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all subdomains where the URL's path starts with
    the rule's path; the longest rule wins, then the longer host, then ``allow``.  Without a fitting rule, as for
    null URLs and those without ``://``, ``rule`` is null and the verdict is ``default``.  URLs are judged once for
    each distinct host and path, so repeated pages and very common hosts add nothing to the join.  The work on a URL
    grows with its length and the depth of the rules, which one row tells.
    """
    pages = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keyed = (rules.select(F.col("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
             .withColumn("rule_digest", _digest(F.col("rule_host"), F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0)))
             .withColumn("key", F.substring("rule_digest", 1, KEY_DIGITS)))
    slashes = F.length("rule_path") - F.length(F.replace("rule_path", F.lit("/"), F.lit("")))
    deepest = keyed.agg(F.max(F.size(F.split("rule_host", r"\."))).alias("labels"), F.max(slashes).alias("folders")).first()
    urls = pages.select("host", "path").filter("host != ''").distinct()
    expanded = (urls.withColumn("suffix", F.explode(_suffixes(F.col("host"), deepest.labels or 0)))
                .withColumn("folder", F.explode(_folders(F.col("path"), deepest.folders or 0)))
                .select("host", "path", _digest(F.col("suffix"), F.col("folder")).alias("digest"))
                .withColumn("key", F.substring("digest", 1, KEY_DIGITS)))
    rule = F.concat("rule_host", "rule_path")
    order = F.struct(F.length(rule).alias("size"), F.length("rule_host").alias("host_size"),
                     (F.col("verdict") == "allow").alias("allows"), rule.alias("rule"), F.col("verdict"))
    judged = (expanded.join(keyed, "key").filter("digest = rule_digest and startswith(path, rule_path)")
              .groupBy("host", "path").agg(F.max(order).alias("best")))
    return (pages.join(judged, ["host", "path"], "left")
            .select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL under the standard rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)

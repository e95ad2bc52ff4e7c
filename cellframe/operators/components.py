"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.sinks.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``) but the roots themselves.

    ``root`` is the smallest node of the component.  Each pass links every node's neighbours to the
    smallest one near it, which halves long chains; aggregation before each join keeps a node with very
    many neighbours from landing in one task.  An empty table gives an empty result.
    """
    links = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("node"),
                                                 F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.union(links.select("root", "node"))
        low = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("low", "node").alias("low"))
        up = (both.join(low, "node").filter("root > node")
              .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        up = stored(up, "links")
        low = up.groupBy("node").agg(F.min("root").alias("low"))
        down = up.join(low, "node").filter("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = stored(down.union(low).distinct(), "links")
    return links


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

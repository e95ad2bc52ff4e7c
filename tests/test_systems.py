"""Cell neighbours, rain systems and run pairs against brute-force versions."""

import datetime
import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from cellframe.functions.healpix import edge_neighbours
from cellframe.operators import manifest
from cellframe.operators.clean import with_own_zoom
from cellframe.operators.components import connected_components

BASE = [{1, 3, 4, 5}, {0, 2, 5, 6}, {1, 3, 6, 7}, {0, 2, 4, 7}, {0, 3, 8, 11}, {0, 1, 8, 9}, {1, 2, 9, 10}, {2, 3, 10, 11},
        {4, 5, 9, 11}, {5, 6, 8, 10}, {6, 7, 9, 11}, {4, 7, 8, 10}]


def neighbours(spark, zoom):
    cells = spark.range(12 * 4 ** zoom).select("id", edge_neighbours(F.col("id"), F.lit(zoom)).alias("near"))
    return {r.id: r.near for r in cells.collect()}


def test_neighbours_share_an_edge(spark):
    """Each level follows from the one above: cells side by side lie in one parent, or in parents side by side."""
    above = {c: set(near) for c, near in neighbours(spark, 0).items()}
    assert above == dict(enumerate(BASE))
    for zoom in (1, 2, 4):
        near = neighbours(spark, zoom)
        parents = {c: set(n) for c, n in neighbours(spark, zoom - 1).items()}
        for cell, found in near.items():
            assert len(set(found)) == 4 and all(cell in near[n] for n in found)
            outside = [n >> 2 for n in found if n >> 2 != cell >> 2]
            assert len(outside) == 2 and set(outside) <= parents[cell >> 2]


def roots(nodes, edges):
    """The smallest node that each one reaches."""
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 300)] + [(5, i) for i in range(400, 500)] + [(7, 7), (450, 9), (9, 450)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: r for n, r in roots({x for e in edges for x in e}, edges).items() if n != r}


def test_neighbouring_stores_pair_up_over_all_ranges(spark):
    names = [f"store-{i:04d}" for i in range(300)]
    found = manifest.adjacent_pairs(spark.createDataFrame([(n,) for n in names * 2], "store string").repartition(8)).collect()
    assert sorted(map(tuple, found)) == list(zip(names, names[1:]))

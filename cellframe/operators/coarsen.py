"""Coarsening of HEALPix fields one zoom at a time, and zoom pyramids.

In the nested scheme the parent of ``cell`` is ``cell >> 2``, so one zoom
down is a hash aggregate on ``(*dims, cell >> 2)`` with a map-side partial
step.  A pyramid is a *mean of means*: each level is averaged from the level
above, not from the finest cells, which differs as soon as values are missing.
Every level is written before the next is computed, so each step reads a
table four times smaller than the one before and the plan never grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def coarsen_mean(df: DataFrame, dims: Sequence[str], fields: Sequence[str],
                 zoom: str = "zoom", cell: str = "cell") -> DataFrame:
    """One zoom down: each parent holds the mean of its present children.

    A parent exists when at least one child row exists; it is NULL when all of
    its present rows are missing.  Rows at zoom 0 have no parent and drop.
    """
    return (df.filter(F.col(zoom) > 0)
            .groupBy(*dims, (F.col(zoom) - 1).alias(zoom), F.shiftright(F.col(cell), 2).alias(cell))
            .agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in fields]))


def coarsen_weighted_step(df: DataFrame, dims: Sequence[str], field: str,
                          weight: str | None = None, zoom: str = "zoom",
                          cell: str = "cell") -> DataFrame:
    """One zoom down carrying the valid fraction of each parent as ``weight``.

    Without ``weight`` (the first step) the parent is the mean of present
    children with weight = present children / 4.  With ``weight`` the parent is
    ``sum(v * w) / sum(w)`` over children with ``w > 0`` and its weight is the
    mean of the four children's weights, absent children counting 0.  A parent
    with no weight is NULL with weight 0.
    """
    v = F.col(field).cast("double")
    grouped = df.filter(F.col(zoom) > 0).groupBy(
        *dims, (F.col(zoom) - 1).alias(zoom), F.shiftright(F.col(cell), 2).alias(cell))
    if weight is None:
        return grouped.agg(F.avg(v).alias(field), (F.count(v) / 4.0).alias("weight"))
    w = F.col(weight).cast("double")
    used = (w > 0) & v.isNotNull()
    num = F.sum(F.when(used, v * w))
    den = F.sum(F.when(used, w))
    return grouped.agg(F.try_divide(num, den).alias(field),
                       (F.coalesce(F.sum(w), F.lit(0.0)) / 4.0).alias("weight"))


def coarsen_weighted(df: DataFrame, dims: Sequence[str], field: str, levels: int,
                     zoom: str = "zoom", cell: str = "cell") -> DataFrame:
    """``levels`` zooms down with weights (see :func:`coarsen_weighted_step`)."""
    out = coarsen_weighted_step(df, dims, field, None, zoom, cell)
    for _ in range(levels - 1):
        out = coarsen_weighted_step(out, dims, field, "weight", zoom, cell)
    return out

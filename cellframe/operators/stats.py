"""Field statistics: area means, ranges, colour limits, missing counts, coverage.

Aggregations are grouped first on the wide table (one hash aggregate with a
partial, map-side step per variable) and only the small per-group result is
unpivoted to one row per variable.  A run holding a third of all rows
therefore costs one partial-aggregate row per task, not a hot shuffle key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def diverging(vmin: Column, vmax: Column) -> Column:
    """A field is diverging when ``abs(max + min) / (max - min) < 0.5`` (strict).

    A constant field (``max = min``) or a field with no present value is not.
    """
    ratio = F.try_divide(F.abs(vmax + vmin), vmax - vmin)
    return F.coalesce((vmax > vmin) & (ratio < 0.5), F.lit(False))


def symmetric_limits(p_lo: Column, p_hi: Column, is_diverging: Column) -> tuple[Column, Column]:
    """``(-m, m)`` with ``m = max(abs(p_lo), abs(p_hi))`` for diverging fields, else NULLs."""
    m = F.greatest(F.abs(p_lo), F.abs(p_hi))
    vmax = F.when(is_diverging, m)
    return -vmax, vmax


def unpivot_stats(df: DataFrame, ids: Sequence[str], variables: Sequence[str],
                  stats: Sequence[str]) -> DataFrame:
    """Turn columns named ``{stat}__{variable}`` into rows ``(*ids, variable, *stats)``."""
    entries = [F.struct(F.lit(v).alias("variable"),
                        *[F.col(f"{s}__{v}").alias(s) for s in stats]) for v in variables]
    return (df.select(*ids, F.explode(F.array(*entries)).alias("_e"))
            .select(*ids, "_e.variable", *[f"_e.{s}" for s in stats]))


def field_range(df: DataFrame, by: Sequence[str], variables: Sequence[str]) -> DataFrame:
    """Per group and variable: min and max of present values and the diverging flag."""
    aggs = []
    for v in variables:
        aggs += [F.min(F.col(v).cast("double")).alias(f"min__{v}"),
                 F.max(F.col(v).cast("double")).alias(f"max__{v}")]
    wide = df.groupBy(*by).agg(*aggs)
    long = unpivot_stats(wide, by, variables, ["min", "max"])
    return long.withColumn("diverging", diverging(F.col("min"), F.col("max")))


def missing_count(df: DataFrame, by: Sequence[str], variables: Sequence[str]) -> DataFrame:
    """Per group and variable: rows missing the variable, and the group's row count."""
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(F.col(v).isNull()).alias(f"missing__{v}") for v in variables]
    wide = df.groupBy(*by).agg(*aggs).withColumns(
        {f"total__{v}": F.col("total") for v in variables})
    return unpivot_stats(wide, by, variables, ["missing", "total"])


def area_mean(df: DataFrame, by: Sequence[str], fields: dict[str, Column]) -> DataFrame:
    """Mean over HEALPix cells per group: cells have equal area, so the plain mean.

    ``fields`` maps output names to expressions; NULL values are skipped and a
    mean over no present value is NULL.  ``cells`` counts the rows.
    """
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("cells"),
                               *[F.avg(e.cast("double")).alias(n) for n, e in fields.items()])


def first_steps(df: DataFrame, by: str = "run_id", time: str = "time") -> DataFrame:
    """Rows of each group's first time step.

    The first time per group is a small aggregate; a semi join keeps the rows
    of that step (Spark broadcasts the aggregate when it is small at runtime).
    """
    firsts = df.groupBy(by).agg(F.min(time).alias(time))
    return df.join(firsts, [by, time], "left_semi")


def exact_percentiles(values: DataFrame, by: Sequence[str], accuracy: int = 1000) -> DataFrame:
    """``(*by, p2, p98)`` of the column ``x``, interpolated linearly between order statistics.

    A sketch of bounded size gives each percentile a bracket of values.  Values below it are only counted; those
    inside, some ``4 / accuracy`` of all, are counted by value and ranked.  No task holds a group's values.
    ``values`` is read twice.
    """
    rows = values.filter("x is not null")
    shares, margin = {"p2": 0.02, "p98": 0.98}, 2 / accuracy
    marks = [p for s in shares.values() for p in (s - margin, s + margin)]
    sketch = rows.groupBy(*by).agg(F.count("*").alias("n"), F.min("x").alias("least"), F.max("x").alias("most"),
                                   F.percentile_approx("x", marks, accuracy).alias("marks"))
    few = F.col("n") < 4 * accuracy  # the sketch's error is below one rank only in larger groups
    brackets = F.array(*[F.struct(
        F.lit(name).alias("name"), ((F.col("n") - 1) * F.lit(share)).alias("rank"),
        F.when(few, F.col("least")).otherwise(F.col("marks")[2 * i]).alias("low"),
        F.when(few, F.col("most")).otherwise(F.col("marks")[2 * i + 1]).alias("high"))
        for i, (name, share) in enumerate(shares.items())])
    near = (rows.join(sketch.select(*by, brackets.alias("brackets")), list(by))
            .select(*by, "x", F.explode("brackets").alias("b")).filter("x <= b.high")
            .groupBy(*by, "b.name", "b.rank", F.when(F.col("x") >= F.col("b.low"), F.col("x")).alias("x")).count())
    order = Window.partitionBy(*by, "name").orderBy(F.col("x").asc_nulls_first())
    near = near.withColumn("after", F.sum("count").over(order))
    at = lambda rank: F.min(F.when(F.col("after") > rank, F.col("x")))
    found = near.groupBy(*by, "name", "rank").agg(at(F.floor("rank")).alias("a"), at(F.ceil("rank")).alias("b"))
    value = F.col("a") + (F.col("b") - F.col("a")) * (F.col("rank") - F.floor("rank"))
    return found.groupBy(*by).agg(*[F.max(F.when(F.col("name") == name, value)).alias(name) for name in shares])


def percentile_limits(df: DataFrame, by: Sequence[str], variables: Sequence[str],
                      approx_accuracy: int | None = None) -> DataFrame:
    """Per group and variable: 2nd and 98th percentiles, range and colour limits.

    Percentiles are exact (see :func:`exact_percentiles`), or with ``approx_accuracy`` those of a sketch
    (``percentile_approx``), which takes one pass.
    """
    wide = df.groupBy(*by).agg(*[
        x for v in variables for x in (F.min(F.col(v).cast("double")).alias(f"_min__{v}"), F.max(F.col(v).cast("double")).alias(f"_max__{v}"),
                                       *([F.percentile_approx(F.col(v).cast("double"), [0.02, 0.98], approx_accuracy).alias(f"_p__{v}")]
                                         if approx_accuracy else []))])
    if approx_accuracy:
        stats = unpivot_stats(wide, by, variables, ["_p", "_min", "_max"]).withColumns(
            {"p2": F.col("_p")[0], "p98": F.col("_p")[1]})
    else:
        values = F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("x")) for v in variables]))
        exact = exact_percentiles(df.select(*by, values.alias("v")).select(*by, "v.*"), [*by, "variable"])
        stats = unpivot_stats(wide, by, variables, ["_min", "_max"]).join(exact, [*by, "variable"], "left")
    vmin, vmax = symmetric_limits(F.col("p2"), F.col("p98"), diverging(F.col("_min"), F.col("_max")))
    return stats.select(*by, "variable", "p2", "p98", vmin.alias("vmin"), vmax.alias("vmax"), "_min", "_max")

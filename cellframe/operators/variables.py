"""Variable and axis selection on field tables.

A field table holds key columns (``run_id``, ``time``, ``level``, ``cell``,
...) and one column per variable.  These operators pick, rename, drop and
retype variables, select along an axis by position, label or day, and extend
grids periodically.  Each is one projection, filter or small join, so
Catalyst prunes the columns and pushes the filters into the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cellframe.functions.derive import rename_columns


def select_variables(df: DataFrame, keys: Sequence[str], only: Iterable[str] | None) -> DataFrame:
    """Keys plus the listed variables; ``None`` keeps all, unknown names are ignored."""
    if only is None:
        return df
    wanted = set(only)
    return df.select(*keys, *[c for c in df.columns if c in wanted and c not in keys])


def rename_mapping(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename variables and key columns at once; identity entries are allowed."""
    return rename_columns(df, mapping)


def drop_variables(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named variables; names the table lacks are ignored."""
    return df.drop(*names)


def drop_dimension(tables: Mapping[str, DataFrame], dim: str) -> dict[str, DataFrame]:
    """Leave out every table (group of variables) keyed by ``dim``."""
    return {name: t for name, t in tables.items() if dim not in t.columns}


def axis_positions(df: DataFrame, axis: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct ``axis`` values per ``by`` with their 0-based position in ascending order."""
    w = Window.partitionBy(*by).orderBy(axis) if by else Window.orderBy(axis)
    return (df.select(*by, axis).distinct()
            .withColumn("position", (F.row_number().over(w) - 1).cast("int")))


def select_by_position(df: DataFrame, axis: str, index: int | slice, by: Sequence[str] = ()) -> DataFrame:
    """Rows at 0-based axis position ``index`` (the axis column drops) or in a half-open slice.

    Positions are numbered on the distinct axis values only (one row per step),
    then joined back, so the full table is never sorted.
    """
    pos = axis_positions(df, axis, by)
    if isinstance(index, slice):
        if index.step not in (None, 1):
            raise ValueError("only contiguous slices are supported")
        cond = F.lit(True)
        if index.start is not None:
            cond = cond & (F.col("position") >= index.start)
        if index.stop is not None:
            cond = cond & (F.col("position") < index.stop)
        return df.join(pos.filter(cond).drop("position"), [*by, axis], "left_semi")
    picked = pos.filter(F.col("position") == index).drop("position")
    return df.join(picked, [*by, axis], "left_semi").drop(axis)


def select_by_label(df: DataFrame, **labels) -> DataFrame:
    """Rows whose coordinates equal the given values exactly (pushed into the scan)."""
    cond = F.lit(True)
    for name, value in labels.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.filter(cond)


def select_day(df: DataFrame, day: str, time: str = "time") -> DataFrame:
    """Rows of one calendar day given as ``YYYY-MM-DD``: a half-open range on ``time``."""
    start = dt.datetime.fromisoformat(day)
    stop = start + dt.timedelta(days=1)
    return df.filter((F.col(time) >= F.lit(start)) & (F.col(time) < F.lit(stop)))


def downcast_floats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Double variables become float32; keys and non-floating columns keep their type."""
    return df.select(*[F.col(f.name).cast(FloatType()).alias(f.name)
                       if isinstance(f.dataType, DoubleType) and f.name not in keys else F.col(f.name)
                       for f in df.schema.fields])


def split_static(df: DataFrame, static: Sequence[str], key: Sequence[str],
                 time: str = "time") -> tuple[DataFrame, DataFrame]:
    """``(static table, time table)``: variables without a time axis are kept once per ``key``."""
    once = df.select(*key, *static).dropDuplicates(list(key))
    return once, df.drop(*static)


def drop_missing(df: DataFrame, variable: str) -> DataFrame:
    """Rows whose ``variable`` is present: NaN and NULL both count as missing."""
    v = F.col(variable)
    return df.filter(v.isNotNull() & ~F.isnan(v))


def flip_latitude(df: DataFrame, ilat: str = "ilat", nlat: str = "nlat") -> DataFrame:
    """Reverse the latitude index: ``nlat - 1 - ilat``."""
    return df.withColumn(ilat, F.col(nlat) - 1 - F.col(ilat))


def coords_to_degrees(df: DataFrame, lon: str = "clon", lat: str = "clat") -> DataFrame:
    """Longitude and latitude columns converted from radians to degrees."""
    return df.withColumn(lon, F.degrees(lon)).withColumn(lat, F.degrees(lat))


def periodic_extend(points: DataFrame, lon: str = "lon") -> DataFrame:
    """Each point three times, at ``lon - 360``, ``lon`` and ``lon + 360``, keeping its id."""
    return (points.withColumn("_shift", F.explode(F.array(F.lit(-360.0), F.lit(0.0), F.lit(360.0))))
            .withColumn(lon, F.col(lon) + F.col("_shift")).drop("_shift"))


def add_cyclic_column(points: DataFrame, lon: str = "lon", by: Sequence[str] = ("grid_id",)) -> DataFrame:
    """Append a copy of each grid's first longitude column at ``lon + 360``."""
    first = points.groupBy(*by).agg(F.min(lon).alias("_first"))
    copy = (points.join(first, list(by)).filter(F.col(lon) == F.col("_first"))
            .withColumn(lon, F.col(lon) + 360.0).drop("_first"))
    return points.unionByName(copy)


def order_datasets(df: DataFrame, name: str = "run_id", first: str | None = None,
                   second: str | None = None) -> DataFrame:
    """Add ``rank``: ``first`` sorts as ``A``, ``second`` as ``AA``, the others by name.

    The ranking runs over one row per dataset, never over the fields; the join
    back is left to adaptive execution, which broadcasts the list when small.
    """
    key = F.col(name)
    if first is not None:
        key = F.when(F.col(name) == first, F.lit("A")).otherwise(key)
    if second is not None:
        key = F.when(F.col(name) == second, F.lit("AA")).otherwise(key)
    names = df.select(name).distinct()
    ranked = names.withColumn("rank", F.row_number().over(Window.orderBy(key, F.col(name))).cast("int"))
    return df.join(ranked, name)


def first_step(df: DataFrame, by: str = "run_id", time: str = "time") -> DataFrame:
    """Rows at each dataset's first time step (a semi join against the per-dataset minimum)."""
    firsts = df.groupBy(by).agg(F.min(time).alias(time))
    return df.join(firsts, [by, time], "left_semi")

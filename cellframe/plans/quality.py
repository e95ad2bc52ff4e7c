"""Quality and exploration jobs over the raw hourly surface table.

Each job takes ``(spark, tables_dir)``, reads ``surface_fields`` from that
folder, works on the *current* rows (valid cells, latest delivery per key,
conflicting keys dropped, NaN as NULL) and returns a DataFrame.  The
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables
and serve as reference checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellframe.functions.healpix import block_cells, npix, valid_cell
from cellframe.model import SURFACE_KEY, SURFACE_VARIABLES
from cellframe.operators import clean, stats
from cellframe.operators.clean import CURRENT_SURFACE_SQL
from cellframe.operators.variables import select_day
from cellframe.session import fresh_dir
from cellframe.sinks.store import read_data, stored, write_table
from cellframe.sources.tables import read_table

_W = "WITH " + CURRENT_SURFACE_SQL + "\n"

# Variables shown with colour limits (winds, stresses and sensible heat flux).
LIMIT_VARIABLES = ["u10", "v10", "ewss", "nsss", "sshf"]


def current(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Current rows of ``surface_fields`` under ``tables_dir``."""
    return clean.current_surface(read_table(spark, tables_dir, "surface_fields"), keep=keep)


def stored_current(spark: SparkSession, tables_dir: str, *columns) -> DataFrame:
    """Current rows (``columns`` of them, or all), cleaned once and stored, for jobs that read them more than once."""
    cur = current(spark, tables_dir)
    return stored(cur.select(*columns) if columns else cur, "current")


def dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per (run, time, cell): latest delivery, copies once, conflicts out."""
    return clean.dedupe_redeliveries(read_table(spark, tables_dir, "surface_fields"))


def quarantine_bad_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that cannot be published (off-grid cells, conflicting deliveries)."""
    return clean.quarantine_bad_cells(read_table(spark, tables_dir, "surface_fields"))


# Reference SQL: the current row of every valid key, columns unchanged.
DEDUPE_REDELIVERIES_SQL = _W + "SELECT * FROM current_raw"

# Reference SQL: rejected raw rows with their reason.
QUARANTINE_BAD_CELLS_SQL = """WITH bad AS (
    SELECT *, 'cell_out_of_range' AS reason FROM surface_fields
    WHERE NOT (value >= 0 AND value < 12 * (1::BIGINT << (2 * zoom)))),
valid AS (
    SELECT * FROM surface_fields
    WHERE value >= 0 AND value < 12 * (1::BIGINT << (2 * zoom))),
latest AS (
    SELECT * FROM valid
    QUALIFY received_at = max(received_at) OVER (PARTITION BY run_id, time, value)),
kinds AS (
    SELECT run_id, time, value FROM (SELECT DISTINCT * FROM latest)
    GROUP BY ALL HAVING count(*) > 1)
SELECT * FROM bad
UNION ALL
SELECT latest.*, 'conflict' AS reason FROM latest SEMI JOIN kinds USING (run_id, time, value)"""


def global_mean_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-mean near-surface temperature and precipitation rate per run and time."""
    cur = current(spark, tables_dir)
    return stats.area_mean(cur, ["run_id", "time"], {
        "tas_mean": F.col("t2m"),
        "pr_mean": F.col("tp").cast("double") * (1000.0 / 3600.0),
    })


GLOBAL_MEAN_SERIES_SQL = _W + """SELECT run_id, time, count(*) AS cells,
       avg(t2m::DOUBLE) AS tas_mean, avg(tp::DOUBLE * (1000.0 / 3600.0)) AS pr_mean
FROM current GROUP BY run_id, time"""


def daily_global_mean(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Area-mean near-surface temperature per run and calendar day, read back from a published store.

    Each time step counts once, however many cells it has.  ``day`` (``YYYY-MM-DD``) picks one day.
    """
    store = fresh_dir(spark, "published")
    write_table(current(spark, tables_dir).select("run_id", "time", "cell", F.col("t2m").alias("tas")), f"{store}/data")
    fields = read_data(spark, store)
    steps = stats.area_mean(select_day(fields, day) if day else fields, ["run_id", "time"], {"tas": F.col("tas")})
    daily = steps.filter("tas is not null").groupBy("run_id", F.to_date("time").alias("day")).agg(
        F.count("*").alias("steps"), F.avg("tas").alias("tas_mean"), F.min("tas").alias("tas_min"), F.max("tas").alias("tas_max"))
    return daily.withColumn("plausible", (F.col("tas_min") > 273.15) & (F.col("tas_max") < 300.0))


DAILY_GLOBAL_MEAN_SQL = _W + """, steps AS (
  SELECT run_id, time, avg(t2m::DOUBLE) AS tas FROM current WHERE t2m IS NOT NULL GROUP BY run_id, time)
SELECT run_id, time::DATE AS day, count(*) AS steps, avg(tas) AS tas_mean, min(tas) AS tas_min, max(tas) AS tas_max,
       min(tas) > 273.15 AND max(tas) < 300 AS plausible
FROM steps GROUP BY run_id, day"""


def plausibility_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily pooled mean and spread of near-surface temperature with a plausibility flag."""
    cur = current(spark, tables_dir).filter(F.col("t2m").isNotNull())
    t = F.col("t2m").cast("double")
    daily = cur.groupBy("run_id", F.to_date("time").alias("day")).agg(
        F.avg(t).alias("tas_mean"), F.stddev_pop(t).alias("tas_std"),
        F.count(F.lit(1)).alias("values"))
    return daily.withColumn(
        "plausible", (F.col("tas_mean") > 273.15) & (F.col("tas_mean") < 300.0))


PLAUSIBILITY_CHECK_SQL = _W + """SELECT run_id, time::DATE AS day, avg(t2m::DOUBLE) AS tas_mean,
       stddev_pop(t2m::DOUBLE) AS tas_std, count(*) AS "values",
       avg(t2m::DOUBLE) > 273.15 AND avg(t2m::DOUBLE) < 300 AS plausible
FROM current WHERE t2m IS NOT NULL GROUP BY run_id, day"""


def missing_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values of every variable in every run, against the run's current rows."""
    cur = current(spark, tables_dir)
    return stats.missing_count(cur, ["run_id"], SURFACE_VARIABLES).select(
        "run_id", "variable", "missing", "total")


MISSING_COUNT_SQL = _W + """SELECT run_id, variable, count(*) FILTER (WHERE x IS NULL) AS missing,
       count(*) AS total
FROM current UNPIVOT INCLUDE NULLS (x FOR variable IN (""" + ", ".join(SURFACE_VARIABLES) + """))
GROUP BY run_id, variable"""


def field_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and variable: range of present values and whether the field diverges."""
    cur = current(spark, tables_dir)
    return stats.field_range(cur, ["run_id"], SURFACE_VARIABLES).select(
        "run_id", "variable", "min", "max", "diverging")


FIELD_RANGE_SQL = _W + """SELECT run_id, variable, min(x::DOUBLE) AS min, max(x::DOUBLE) AS max,
       coalesce(max(x) > min(x) AND abs(max(x::DOUBLE) + min(x::DOUBLE))
                / (max(x::DOUBLE) - min(x::DOUBLE)) < 0.5, false) AS diverging
FROM current UNPIVOT INCLUDE NULLS (x FOR variable IN (""" + ", ".join(SURFACE_VARIABLES) + """))
GROUP BY run_id, variable"""


def robust_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symmetric colour limits from exact 2nd/98th percentiles of each run's first step."""
    cur = stats.first_steps(stored_current(spark, tables_dir, "run_id", "time", *LIMIT_VARIABLES))
    return stats.percentile_limits(cur, ["run_id"], LIMIT_VARIABLES).select(
        "run_id", "variable", "p2", "p98", "vmin", "vmax")


ROBUST_LIMITS_SQL = _W + """, first AS (
    SELECT * FROM current SEMI JOIN (SELECT run_id, min(time) AS time FROM current GROUP BY run_id)
    USING (run_id, time)),
s AS (
    SELECT run_id, variable, quantile_cont(x::DOUBLE, 0.02) AS p2, quantile_cont(x::DOUBLE, 0.98) AS p98,
           min(x::DOUBLE) AS lo, max(x::DOUBLE) AS hi
    FROM first UNPIVOT INCLUDE NULLS (x FOR variable IN (""" + ", ".join(LIMIT_VARIABLES) + """))
    GROUP BY run_id, variable)
SELECT run_id, variable, p2, p98,
       CASE WHEN hi > lo AND abs(hi + lo) / (hi - lo) < 0.5 THEN -greatest(abs(p2), abs(p98)) END AS vmin,
       CASE WHEN hi > lo AND abs(hi + lo) / (hi - lo) < 0.5 THEN greatest(abs(p2), abs(p98)) END AS vmax
FROM s"""


def robust_limits_approx(spark: SparkSession, tables_dir: str,
                         accuracy: int = 10000) -> DataFrame:
    """Colour limits over all time steps, percentiles from a bounded-memory sketch.

    ``accuracy`` bounds the rank error to ``n / accuracy``; 10000 keeps it far
    inside one percent of the count while each group's buffer stays small.
    """
    cur = current(spark, tables_dir)
    return stats.percentile_limits(cur, ["run_id"], LIMIT_VARIABLES, accuracy).select(
        "run_id", "variable", "p2", "p98", "vmin", "vmax")


def validate_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and time step: does the raw field cover the grid, and can it be coarsened?

    All raw rows count, repeats and bad cells included.  Three aggregations,
    each with a map-side partial step: copies per cell, children per parent,
    then the per-step summary.
    """
    raw = read_table(spark, tables_dir, "surface_fields").select("run_id", "zoom", "time", "value")
    per_cell = raw.groupBy("run_id", "time", "value").agg(
        F.count(F.lit(1)).alias("n"), F.max("zoom").alias("zoom"))
    per_parent = per_cell.groupBy("run_id", "time", F.shiftright("value", 2).alias("parent")).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("children"),
        F.min("value").alias("min_cell"), F.max("value").alias("max_cell"),
        F.max("zoom").alias("zoom"),
        F.bool_and(valid_cell(F.col("value"), F.col("zoom"))).alias("in_range"))
    per_step = per_parent.groupBy("run_id", "time").agg(
        F.max("zoom").alias("zoom"), F.sum("rows").alias("rows"),
        F.sum("children").alias("cells"), F.min("min_cell").alias("min_cell"),
        F.max("max_cell").alias("max_cell"), F.bool_and("in_range").alias("in_range"),
        F.min("children").alias("min_children"))
    expected = npix(F.col("zoom"))
    return per_step.select(
        "run_id", "time", "zoom", "rows", "cells", "min_cell", "max_cell",
        expected.alias("expected"),
        ((F.col("cells") == expected) & (F.col("min_cell") == 0)
         & (F.col("max_cell") == expected - 1) & (F.col("rows") == F.col("cells"))).alias("complete"),
        ((F.col("zoom") > 0) & F.col("in_range") & (F.col("min_children") == 4)).alias("coarsenable"))


VALIDATE_GRID_SQL = """WITH s AS (
    SELECT run_id, time, max(zoom) AS zoom, count(*) AS rows, count(DISTINCT value) AS cells,
           min(value) AS min_cell, max(value) AS max_cell,
           bool_and(value >= 0 AND value < 12 * (1::BIGINT << (2 * zoom))) AS in_range
    FROM surface_fields GROUP BY run_id, time),
p AS (
    SELECT run_id, time, min(c) AS min_children FROM (
        SELECT run_id, time, value >> 2 AS parent, count(DISTINCT value) AS c
        FROM surface_fields GROUP BY ALL) GROUP BY ALL)
SELECT run_id, time, zoom, rows, cells, min_cell, max_cell,
       12 * (1::BIGINT << (2 * zoom)) AS expected,
       cells = 12 * (1::BIGINT << (2 * zoom)) AND min_cell = 0
           AND max_cell = 12 * (1::BIGINT << (2 * zoom)) - 1 AND rows = cells AS complete,
       zoom > 0 AND in_range AND min_children = 4 AS coarsenable
FROM s JOIN p USING (run_id, time)"""


def regional_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage blocks of the grid each run holds, with the fraction of cells present."""
    cur = current(spark, tables_dir).select("run_id", "zoom", "cell")
    c = block_cells(F.col("zoom"))
    # A cell counts once per block even when a run delivers it at several zooms.
    cells = (cur.withColumn("block", F.floor(F.col("cell") / c).cast("long"))
             .groupBy("run_id", "block", "cell").agg(F.max("zoom").alias("zoom")))
    per_block = cells.groupBy("run_id", "block").agg(
        F.count(F.lit(1)).alias("cells"), F.max("zoom").alias("zoom"))
    block_size = F.least(block_cells(F.col("zoom")), npix(F.col("zoom")))
    return per_block.select("run_id", "block", "cells", block_size.alias("block_cells"),
                            (F.col("cells") / block_size).alias("fraction"))


REGIONAL_COVERAGE_SQL = _W + """, b AS (
    SELECT run_id, max(zoom) AS zoom,
           cell // CASE WHEN zoom < 8 THEN 12 * (1::BIGINT << (2 * zoom)) ELSE 262144 END AS block,
           count(DISTINCT cell) AS cells
    FROM current GROUP BY run_id, block)
SELECT run_id, block, cells,
       least(CASE WHEN zoom < 8 THEN 12 * (1::BIGINT << (2 * zoom)) ELSE 262144 END,
             12 * (1::BIGINT << (2 * zoom))) AS block_cells,
       cells / least(CASE WHEN zoom < 8 THEN 12 * (1::BIGINT << (2 * zoom)) ELSE 262144 END,
             12 * (1::BIGINT << (2 * zoom))) AS fraction
FROM b"""


def time_axis(cur: DataFrame) -> DataFrame:
    """Each run's time axis: ``(run_id, time, position, next_time, steps)``.

    Built on the distinct (run, time) pairs only, so the window per run holds
    one row per time step, never the run's data.
    """
    times = cur.select("run_id", "time").distinct()
    w = Window.partitionBy("run_id").orderBy("time")
    return times.select(
        "run_id", "time",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        F.lead("time").over(w).alias("next_time"),
        F.count(F.lit(1)).over(Window.partitionBy("run_id")).alias("steps"))


def axis_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of every time step of each run and the step that follows it."""
    return time_axis(current(spark, tables_dir).select("run_id", "time")).drop("steps")


AXIS_INDEX_SQL = _W + """SELECT run_id, time,
       (row_number() OVER (PARTITION BY run_id ORDER BY time) - 1)::INTEGER AS position,
       lead(time) OVER (PARTITION BY run_id ORDER BY time) AS next_time
FROM (SELECT DISTINCT run_id, time FROM current)"""


def compare_simulations_job(spark: SparkSession, tables_dir: str,
                            hot_run: str = "nest-z8-hot") -> DataFrame:
    """One variable (``uas``) from every run at its own zoom and first step, in display order.

    The display order puts ``hot_run`` (the fine global run) first under the
    key ``'A'`` and the others by name; each row carries range and limits.
    """
    cur = stats.first_steps(stored_current(spark, tables_dir, "run_id", "zoom", "time", F.col("u10").alias("uas")))
    x = F.col("uas").cast("double")
    per_run = cur.groupBy("run_id").agg(
        F.max("zoom").alias("zoom"), F.min("time").alias("time"),
        F.count(F.lit(1)).alias("cells"), F.min(x).alias("uas_min"), F.max(x).alias("uas_max"))
    per_run = per_run.join(stats.exact_percentiles(cur.select("run_id", x.alias("x")), ["run_id"]), "run_id", "left")
    div = stats.diverging(F.col("uas_min"), F.col("uas_max"))
    vmin, vmax = stats.symmetric_limits(F.col("p2"), F.col("p98"), div)
    order_key = F.when(F.col("run_id") == hot_run, F.lit("A")).otherwise(F.col("run_id"))
    # One row per run: this global window sorts a table as long as the run list.
    rank = F.row_number().over(Window.orderBy(order_key, F.col("run_id"))).cast("int")
    return per_run.select("run_id", rank.alias("rank"), "zoom", "time", "cells",
                          "uas_min", "uas_max", div.alias("diverging"),
                          vmin.cast("double").alias("vmin"), vmax.cast("double").alias("vmax"))


COMPARE_SIMULATIONS_JOB_SQL = _W + """, first AS (
    SELECT * FROM current SEMI JOIN (SELECT run_id, min(time) AS time FROM current GROUP BY run_id)
    USING (run_id, time)),
s AS (
    SELECT run_id, max(zoom) AS zoom, min(time) AS time, count(*) AS cells,
           min(u10::DOUBLE) AS uas_min, max(u10::DOUBLE) AS uas_max,
           quantile_cont(u10::DOUBLE, 0.02) AS p2, quantile_cont(u10::DOUBLE, 0.98) AS p98
    FROM first GROUP BY run_id)
SELECT run_id,
       row_number() OVER (ORDER BY CASE WHEN run_id = 'nest-z8-hot' THEN 'A' ELSE run_id END, run_id)::INTEGER AS rank,
       zoom, time, cells, uas_min, uas_max,
       coalesce(uas_max > uas_min AND abs(uas_max + uas_min) / (uas_max - uas_min) < 0.5, false) AS diverging,
       CASE WHEN uas_max > uas_min AND abs(uas_max + uas_min) / (uas_max - uas_min) < 0.5
            THEN -greatest(abs(p2), abs(p98)) END AS vmin,
       CASE WHEN uas_max > uas_min AND abs(uas_max + uas_min) / (uas_max - uas_min) < 0.5
            THEN greatest(abs(p2), abs(p98)) END AS vmax
FROM s"""

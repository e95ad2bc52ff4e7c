"""Harmonisation jobs: derived variable sets, standard names, units and CRS, publishing.

Every job reads the raw tables, cleans deliveries, computes all outputs in a
single projection and writes one clustered table with attributes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellframe.functions import derive
from cellframe.functions.healpix import block_cells
from cellframe.functions.names import clean_names
from cellframe.model import LEVEL_KEY, LEVEL_VARIABLES, SURFACE_VARIABLES, TIME_BLOCK_STEPS
from cellframe.operators import clean
from cellframe.operators.clean import CURRENT_SURFACE_SQL, sql_nan_to_null
from cellframe.plans.quality import current, stored_current, time_axis
from cellframe.session import fresh_dir
from cellframe.sinks import store
from cellframe.sources.tables import read_table

_W = "WITH " + CURRENT_SURFACE_SQL + "\n"

# Cells per block and levels per block of the default level layout.
LEVELS_PER_BLOCK = 5


def _blocked(df: DataFrame, by_level: bool = False) -> DataFrame:
    """Add ``time_block`` (24 steps of the run's axis) and ``cell_block`` columns."""
    axis = time_axis(df.select("run_id", "time"))
    out = (df.join(axis.select("run_id", "time", "position"), ["run_id", "time"])
           .withColumn("time_block", F.floor(F.col("position") / TIME_BLOCK_STEPS).cast("int"))
           .withColumn("cell_block", F.floor(F.col("cell") / block_cells(F.col("zoom"))).cast("long"))
           .drop("position"))
    if by_level:
        ranks = (df.select("run_id", "level").distinct()
                 .withColumn("_lrank", F.dense_rank().over(
                     Window.partitionBy("run_id").orderBy(F.col("level").desc())) - 1))
        out = (out.join(ranks, ["run_id", "level"])
               .withColumn("level_block", F.floor(F.col("_lrank") / LEVELS_PER_BLOCK).cast("int"))
               .drop("_lrank"))
    return out


def _units_attrs(runs: DataFrame, outputs: list[str]) -> DataFrame:
    rows = []
    for v in outputs:
        if v in derive.UNITS:
            rows.append(F.struct(F.lit(v).alias("variable"), F.lit("units").alias("key"),
                                 F.lit(derive.UNITS[v]).alias("value")))
        rows.append(F.struct(F.lit(v).alias("variable"), F.lit("grid_mapping").alias("key"),
                             F.lit("crs").alias("value")))
    return (runs.select("run_id", F.explode(F.array(*rows)).alias("_e"))
            .select("run_id", "_e.variable", "_e.key", "_e.value"))


def attributes_for(runs: DataFrame, outputs: list[str]) -> DataFrame:
    """Attributes of a harmonised store: units and grid mapping per output, plus the CRS."""
    return _units_attrs(runs, outputs).unionByName(store.crs_attributes(runs))


def _publish(spark: SparkSession, data: DataFrame, runs: DataFrame, outputs: list[str],
             label: str, cluster: list[str], out_dir: str | None) -> str:
    path = out_dir or fresh_dir(spark, label)
    store.write_table(store.with_units(data, derive.UNITS), f"{path}/data",
                      cluster_by=cluster, sort_by=[*cluster, "cell"])
    store.write_attributes(attributes_for(runs, outputs), path)
    return path


def derive_hourly_surface_job(spark: SparkSession, tables_dir: str,
                              only: list[str] | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Harmonised hourly surface set per run, time and cell, published as one store.

    Exact and superseded redeliveries are dropped, rows with off-grid cells
    set aside in ``set_aside/`` beside the store's data, ``value`` becomes ``cell``, every formula runs in one projection, units
    and the HEALPix nested CRS (per run zoom) are attached, and the table is
    clustered by (run, time block, cell block).  ``only`` limits the outputs.
    """
    spec = derive.select_spec(derive.HOURLY_SURFACE, only)
    cur = stored_current(spark, tables_dir)
    data = derive.derive_columns(cur, spec, ["run_id", "time", "cell", "zoom"])
    outputs = [c for c in data.columns if c not in ("run_id", "time", "cell", "zoom")]
    data = _blocked(data)
    runs = cur.select("run_id", "zoom").distinct()
    path = _publish(spark, data.drop("zoom"), runs, outputs, "hourly-surface",
                    ["run_id", "time_block", "cell_block"], out_dir)
    raw = read_table(spark, tables_dir, "surface_fields")
    store.write_table(raw.filter(~clean.in_grid(raw)).withColumn("reason", F.lit("cell_out_of_range")), f"{path}/set_aside")
    return store.read_data(spark, path).select("run_id", "time", "cell", *outputs)


def _sql_outputs(spec: Mapping, present: set[str]) -> str:
    parts = []
    for name, how in spec.items():
        if isinstance(how, str):
            parts.append(f"{how}::FLOAT AS {name}")
        else:
            args = derive.inputs_of(how)
            # Evaluate the Python formula on text names to get its SQL.
            expr = how(*[_SqlExpr(f"{a}::DOUBLE") for a in args])
            parts.append(f"({expr.text})::FLOAT AS {name}")
    return ",\n       ".join(parts)


class _SqlExpr:
    """Builds SQL text by running a formula on symbolic operands."""

    def __init__(self, text: str):
        self.text = text

    @staticmethod
    def _t(o) -> str:
        return o.text if isinstance(o, _SqlExpr) else repr(float(o))

    def _op(self, op, o, rev=False):
        a, b = (self._t(o), self.text) if rev else (self.text, self._t(o))
        return _SqlExpr(f"({a} {op} {b})")

    def __add__(self, o): return self._op("+", o)
    def __radd__(self, o): return self._op("+", o, True)
    def __sub__(self, o): return self._op("-", o)
    def __rsub__(self, o): return self._op("-", o, True)
    def __mul__(self, o): return self._op("*", o)
    def __rmul__(self, o): return self._op("*", o, True)
    def __truediv__(self, o): return self._op("/", o)
    def __rtruediv__(self, o): return self._op("/", o, True)


DERIVE_HOURLY_SURFACE_JOB_SQL = (_W + "SELECT run_id, time, cell,\n       "
                                 + _sql_outputs(derive.HOURLY_SURFACE, set(SURFACE_VARIABLES))
                                 + "\nFROM current")


def monthly_means(cur: DataFrame, variables: list[str]) -> DataFrame:
    """Calendar-month means per run and cell of present values (one hash aggregate)."""
    month = F.date_trunc("month", F.col("time")).cast("timestamp_ntz")
    # One row per (run, month, cell) even if a run's zoom changed within the month.
    return cur.groupBy("run_id", month.alias("time"), "cell").agg(
        F.max("zoom").alias("zoom"), *[F.avg(F.col(v).cast("double")).alias(v) for v in variables])


def derive_monthly_surface_job(spark: SparkSession, tables_dir: str,
                               only: list[str] | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Monthly surface set: hourly formulas except ``swe`` and ``mrso`` on monthly means.

    The monthly input is the calendar-month mean of the current hourly rows;
    accumulations are then divided by the hour, as for hourly input.
    """
    spec = derive.select_spec(derive.MONTHLY_SURFACE, only)
    cur = stored_current(spark, tables_dir)
    monthly = monthly_means(cur, SURFACE_VARIABLES)
    data = derive.derive_columns(monthly, spec, ["run_id", "time", "cell", "zoom"])
    outputs = [c for c in data.columns if c not in ("run_id", "time", "cell", "zoom")]
    data = _blocked(data)
    runs = cur.select("run_id", "zoom").distinct()
    path = _publish(spark, data.drop("zoom"), runs, outputs, "monthly-surface",
                    ["run_id", "time_block", "cell_block"], out_dir)
    return store.read_data(spark, path).select("run_id", "time", "cell", *outputs)


DERIVE_MONTHLY_SURFACE_JOB_SQL = (
    _W + ", monthly AS (SELECT run_id, date_trunc('month', time)::TIMESTAMP AS time, cell, "
    + ", ".join(f"avg({v}::DOUBLE) AS {v}" for v in SURFACE_VARIABLES)
    + " FROM current GROUP BY ALL)\nSELECT run_id, time, cell,\n       "
    + _sql_outputs(derive.MONTHLY_SURFACE, set(SURFACE_VARIABLES)) + "\nFROM monthly")


def derive_variables(spark: SparkSession, tables_dir: str,
                     spec: Mapping[str, "str | Callable[..., Column]"] | None = None) -> DataFrame:
    """Caller-defined outputs over the current surface rows.

    ``spec`` maps output names to an input name or a function whose parameter
    names select its inputs; by default the hourly surface set.
    """
    cur = current(spark, tables_dir)
    return derive.derive_columns(cur, spec or derive.HOURLY_SURFACE, ["run_id", "time", "cell"])


def derive_pressure_levels_job(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Harmonised pressure-level set per run, time, level and cell, published as one store."""
    raw = read_table(spark, tables_dir, "level_fields")
    lv = clean.latest_unique(raw, LEVEL_KEY, None)
    lv = lv.select("run_id", "time", "level", F.col("value").alias("cell"),
                   *[clean.null_if_nan(v) for v in LEVEL_VARIABLES])
    runs = read_table(spark, tables_dir, "surface_fields").groupBy("run_id").agg(
        F.max("zoom").alias("zoom"))
    data = derive.derive_columns(lv, derive.PRESSURE_LEVELS, ["run_id", "time", "level", "cell"])
    outputs = [c for c in data.columns if c not in ("run_id", "time", "level", "cell")]
    data = _blocked(data.join(runs, "run_id", "left")
                    .withColumn("zoom", F.coalesce(F.col("zoom"), F.lit(0))), by_level=True)
    path = _publish(spark, data.drop("zoom"), runs, outputs, "pressure-levels",
                    ["run_id", "time_block", "level_block", "cell_block"], out_dir)
    return store.read_data(spark, path).select("run_id", "time", "level", "cell", *outputs)


DERIVE_PRESSURE_LEVELS_JOB_SQL = """WITH lv AS (
    SELECT * FROM (SELECT DISTINCT * FROM level_fields)
    QUALIFY count(*) OVER (PARTITION BY run_id, time, level, value) = 1),
n AS (SELECT run_id, time, level, value AS cell, """ + ", ".join(
    f"{sql_nan_to_null(v)} AS {v}" for v in LEVEL_VARIABLES) + """ FROM lv)
SELECT run_id, time, level, cell,
       """ + _sql_outputs(derive.PRESSURE_LEVELS, set(LEVEL_VARIABLES)) + "\nFROM n"


def derived_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributes each harmonised hourly store carries, per run: units, grid mapping, CRS."""
    runs = read_table(spark, tables_dir, "surface_fields").groupBy("run_id").agg(
        F.max("zoom").alias("zoom"))
    return attributes_for(runs, list(derive.HOURLY_SURFACE))


def _sql_attrs() -> str:
    rows = []
    for v in derive.HOURLY_SURFACE:
        if v in derive.UNITS:
            rows.append(f"('{v}', 'units', '{derive.UNITS[v]}')")
        rows.append(f"('{v}', 'grid_mapping', 'crs')")
    return """WITH runs AS (SELECT run_id, max(zoom) AS zoom FROM surface_fields GROUP BY run_id),
a(variable, key, value) AS (VALUES """ + ", ".join(rows) + """)
SELECT run_id, variable, key, value FROM runs, a
UNION ALL SELECT run_id, 'crs', 'grid_mapping_name', 'healpix' FROM runs
UNION ALL SELECT run_id, 'crs', 'healpix_nside', (1::BIGINT << zoom)::VARCHAR FROM runs
UNION ALL SELECT run_id, 'crs', 'healpix_order', 'nest' FROM runs"""


DERIVED_ATTRIBUTES_SQL = _sql_attrs()


def standardize_publish_job(spark: SparkSession, tables_dir: str, zoom: int = 8,
                            out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Publish output already on HEALPix: clean names, float32, nested CRS, chunked layout.

    Only runs at ``zoom``.  Names lose ``_averaged``/``_snapshot`` tags (a
    collision is an error), NaN becomes NULL, values are unchanged.  The data
    is laid out in blocks of 24 time steps x 4**7 cells, one folder per run.
    An existing target is refused unless ``overwrite``.
    """
    names = clean_names(SURFACE_VARIABLES)
    cur = stored_current(spark, tables_dir).filter(F.col("zoom") == zoom)
    data = cur.select("run_id", "time", "cell", "zoom",
                      *[F.col(v).cast("float").alias(names[v]) for v in SURFACE_VARIABLES])
    axis = time_axis(data.select("run_id", "time"))
    data = (data.join(axis.select("run_id", "time", "position"), ["run_id", "time"])
            .withColumn("time_block", F.floor(F.col("position") / TIME_BLOCK_STEPS).cast("int"))
            .withColumn("cell_block", F.shiftright(F.col("cell"), 14))
            .drop("position", "zoom"))
    path = out_dir or fresh_dir(spark, "standardized")
    store.write_table(data, f"{path}/data", mode="overwrite" if overwrite else "errorifexists",
                      partition_by=["run_id"], cluster_by=["run_id", "time_block", "cell_block"],
                      sort_by=["time_block", "cell_block", "cell", "time"])
    runs = cur.select("run_id", "zoom").distinct()
    store.write_attributes(store.crs_attributes(runs), path,
                           mode="overwrite" if overwrite else "errorifexists")
    out = [names[v] for v in SURFACE_VARIABLES]
    return store.read_data(spark, path).select("run_id", "time", "cell", *out)


STANDARDIZE_PUBLISH_JOB_SQL = (_W + "SELECT run_id, time, cell, "
                               + ", ".join(f"{v}::FLOAT AS {v}" for v in SURFACE_VARIABLES)
                               + " FROM current WHERE zoom = 8")


def rename_publish_job(spark: SparkSession, tables_dir: str,
                       surface_renames: Mapping[str, str] = derive.RAW_SURFACE_RENAMES,
                       level_renames: Mapping[str, str] = derive.IFS_LEVEL_RENAMES,
                       out_dir: str | None = None) -> DataFrame:
    """Rename surface and level output to standard names and publish each run's zoom.

    Renames apply in one projection.  Surface and level data go to one store,
    partitioned by zoom (and by ``kind``: ``surface`` or ``levels``); the
    surface table is returned.
    """
    raw = read_table(spark, tables_dir, "surface_fields")
    cur = clean.dedupe_redeliveries(raw).select(
        "run_id", "zoom", "time", "value", *[clean.null_if_nan(v) for v in SURFACE_VARIABLES])
    surface = derive.rename_columns(cur, surface_renames)
    lv = clean.latest_unique(read_table(spark, tables_dir, "level_fields"), LEVEL_KEY, None)
    lv = lv.select("run_id", "time", "level", "value", *[clean.null_if_nan(v) for v in LEVEL_VARIABLES])
    zooms = raw.groupBy("run_id").agg(F.max("zoom").alias("zoom"))
    levels = derive.rename_columns(lv.join(zooms, "run_id"), {**level_renames, "value": "cell"})
    path = out_dir or fresh_dir(spark, "renamed")
    store.write_table(surface, f"{path}/surface", partition_by=["zoom"],
                      cluster_by=["run_id", "time"], sort_by=["run_id", "time", "cell"])
    store.write_table(levels, f"{path}/levels", partition_by=["zoom"],
                      cluster_by=["run_id", "time"], sort_by=["run_id", "time", "level", "cell"])
    store.write_attributes(store.crs_attributes(zooms), path)
    return spark.read.parquet(f"{path}/surface")

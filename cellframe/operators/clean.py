"""Cleaning of raw deliveries: bad cells, redeliveries, conflicts and NaN fill.

Raw model output arrives more than once: exact redeliveries, corrected
redeliveries with a later ``received_at``, and now and then two different rows
stamped with the same arrival time.  The *current* row of a key is the one with
the latest ``received_at``; when distinct rows share that time the key is in
conflict and is set aside rather than guessed.

All of it is one hash shuffle on the delivery key followed by window
aggregates over that same partitioning, so the key's rows meet in one task
without a second exchange.  The key includes time and cell, so even a run that
holds a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellframe.functions.healpix import valid_cell
from cellframe.model import SURFACE_KEY, SURFACE_VARIABLES


def null_if_nan(name: str, dtype: str = "float") -> Column:
    """``name`` with NaN fill turned into NULL, keeping its type.

    Spark's ``avg`` and ``max`` propagate NaN; NULL is skipped by aggregates.
    """
    return F.when(F.isnan(F.col(name)), F.lit(None).cast(dtype)).otherwise(F.col(name)).alias(name)


def in_grid(df: DataFrame, cell: str = "value", zoom: str = "zoom") -> Column:
    """Rows whose cell index lies on the grid of their zoom."""
    return valid_cell(F.col(cell), F.col(zoom))


def _mark_latest(df: DataFrame, key: Sequence[str], order: str | None) -> DataFrame:
    """Keep the rows at the key's latest ``order`` and flag keys whose rows there differ."""
    w = Window.partitionBy(*key)
    rest = [c for c in df.columns if c not in key]
    if order is not None:
        df = (df.withColumn("_latest", F.max(order).over(w))
              .filter(F.col(order) == F.col("_latest")).drop("_latest"))
    # Few keys have several rows; only those compare whole rows.
    row = F.when(F.col("_rows") > 1, F.struct(*[F.col(c) for c in rest]))
    return (df.withColumn("_rows", F.count("*").over(w))
            .withColumn("_lo", F.min(row).over(w))
            .withColumn("_hi", F.max(row).over(w))
            .withColumn("_conflict", ~F.col("_lo").eqNullSafe(F.col("_hi")))
            .drop("_rows", "_lo", "_hi"))


def latest_unique(df: DataFrame, key: Sequence[str], order: str | None = None) -> DataFrame:
    """One row per key: the row with the latest ``order`` (all rows if ``None``).

    Exact copies count once; a key whose rows at the latest ``order`` differ is
    dropped.  The result does not depend on row order.
    """
    marked = _mark_latest(df, key, order).filter(~F.col("_conflict")).drop("_conflict")
    # The window above left the data hash-partitioned on the key, so this
    # de-duplication of exact copies needs no further shuffle.
    return marked.dropDuplicates(list(key))


def dedupe_redeliveries(raw: DataFrame, key: Sequence[str] = SURFACE_KEY,
                        order: str = "received_at") -> DataFrame:
    """Current row per (run, time, cell) of the raw surface stream, columns unchanged.

    Rows off the grid are left out first; among the rest the latest delivery
    wins, exact copies count once and keys with conflicting latest rows drop.
    """
    return latest_unique(raw.filter(in_grid(raw)), key, order).select(*raw.columns)


def quarantine_bad_cells(raw: DataFrame, key: Sequence[str] = SURFACE_KEY,
                         order: str = "received_at") -> DataFrame:
    """Rows that cannot be published, each input row kept, with a ``reason``.

    ``cell_out_of_range`` for cells off the grid; ``conflict`` for rows at their
    key's latest delivery when another distinct row shares that delivery.
    Superseded older deliveries are not rejected.  Together with
    :func:`dedupe_redeliveries` every valid key is accounted for once.
    """
    ok = in_grid(raw)
    bad = raw.filter(~ok).withColumn("reason", F.lit("cell_out_of_range"))
    conflicts = (_mark_latest(raw.filter(ok), key, order)
                 .filter(F.col("_conflict")).drop("_conflict")
                 .withColumn("reason", F.lit("conflict")))
    return bad.unionByName(conflicts.select(*raw.columns, "reason"))


def current_surface(raw: DataFrame, variables: Sequence[str] = SURFACE_VARIABLES,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Current surface rows as ``(run_id, zoom, time, cell, *keep, *variables)``, NaN as NULL.

    ``keep`` names extra raw columns (such as ``received_at``) to carry along.
    """
    # Conflict detection must see every column of the delivery, not only the
    # projected ones: two deliveries differing in an unrequested variable are
    # still a conflict for the key.
    current = dedupe_redeliveries(raw)
    out = [F.col("run_id"), F.col("zoom"), F.col("time"), F.col("value").alias("cell")]
    out += [F.col(c) for c in keep]
    out += [null_if_nan(v) for v in variables]
    return current.select(*out)


def with_own_zoom(rows: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """``rows`` with one ``zoom`` for each run, the largest among its rows, or among those of ``runs``."""
    largest = (rows if runs is None else runs).groupBy("run_id").agg(F.max("zoom").alias("zoom"))
    return rows.drop("zoom").join(largest, "run_id")


def level_keys_once(raw: DataFrame, key: Sequence[str] = ("run_id", "time", "level", "value")) -> DataFrame:
    """Pressure-level rows with exact copies counted once and differing copies dropped."""
    return latest_unique(raw, list(key), None).select(*raw.columns)


def sql_nan_to_null(expr: str) -> str:
    """DuckDB expression turning NaN into NULL.

    The test is done on the text form: DuckDB's Parquet statistics carry no
    NaN count, and its optimizer folds ``isnan`` on such columns to false.
    """
    return f"CASE WHEN lower({expr}::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {expr} END"


def _sql_current_surface() -> str:
    nulled = ",\n           ".join(f"{sql_nan_to_null(v)} AS {v}" for v in SURFACE_VARIABLES)
    return f"""valid AS (
    SELECT * FROM surface_fields
    WHERE value >= 0 AND value < 12 * (1::BIGINT << (2 * zoom))),
latest AS (
    SELECT DISTINCT * FROM valid
    QUALIFY received_at = max(received_at) OVER (PARTITION BY run_id, time, value)),
current_raw AS (
    SELECT * FROM latest
    QUALIFY count(*) OVER (PARTITION BY run_id, time, value) = 1),
current AS (
    SELECT run_id, zoom, time, value AS cell, received_at,
           {nulled}
    FROM current_raw)"""


# DuckDB common table expressions naming the current surface rows ``current``
# (and the raw current rows ``current_raw``); queries' reference SQL starts
# with ``WITH`` + this text.
CURRENT_SURFACE_SQL = _sql_current_surface()

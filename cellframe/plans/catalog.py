"""Archive and catalog jobs: file selection, store names, catalog resolution and zoom tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cellframe.functions import names
from cellframe.functions.healpix import block_cells, npix, zoom_of_nside
from cellframe.sources import catalog, datasets, zarr
from cellframe.sources.tables import read_table

# Frequencies, methods and zooms the conversion jobs pick input files for.
INPUT_TIMES = ("PT1H", "PT6H")
INPUT_METHODS = ("inst", "mean")
INPUT_ZOOMS = (5, 7, 8, 9)


def pick_input_files(files: DataFrame, times: Sequence[str] = INPUT_TIMES,
                     methods: Sequence[str] = INPUT_METHODS, zooms: Sequence[int] = INPUT_ZOOMS,
                     variables: Sequence[str] | None = None) -> DataFrame:
    """Files per (model, time, method, zoom) from an archive listing.

    A file qualifies for ``model_time_zZOOM_`` names; ``mean`` needs
    ``_averaged_`` in the file name and ``inst`` a path without ``averaged``;
    ``mean`` with 6-hourly output is not a valid request and selects nothing.
    With ``variables`` the path must contain ``_VAR_`` for one of them.
    """
    path = F.col("path")
    f = files.select("path",
                     names.file_part(path, "model").alias("model"),
                     names.file_part(path, "frequency").alias("time"),
                     names.file_part(path, "zoom").alias("_z"))
    f = f.filter((F.col("model") != "") & F.col("time").isin(list(times)))
    f = f.withColumn("zoom", F.col("_z").cast("int")).filter(F.col("zoom").isin(list(zooms)))
    is_mean = names.file_name(path).contains("_averaged_")
    is_inst = ~path.contains("averaged")
    options = F.array(*[F.lit(m) for m in methods])
    f = f.withColumn("method", F.explode(options)).filter(
        ((F.col("method") == "mean") & is_mean & (F.col("time") != "PT6H"))
        | ((F.col("method") == "inst") & is_inst))
    if variables:
        f = f.filter(F.exists(F.array(*[F.lit(f"_{v}_") for v in variables]),
                              lambda tag: F.col("path").contains(tag)))
    return f.select("model", "time", "method", "zoom", "path")


def select_input_files(spark: SparkSession, tables_dir: str,
                       variables: Sequence[str] | None = None) -> DataFrame:
    """Raw archive files for each model, frequency, averaging method and zoom."""
    return pick_input_files(read_table(spark, tables_dir, "source_files"), variables=variables)


SELECT_INPUT_FILES_SQL = """WITH f AS (SELECT path, regexp_extract(path, '[^/]*$') AS fname FROM source_files),
models AS (SELECT DISTINCT regexp_extract(fname, '^([^_/]+)_([^_/]+)_z([0-9]+)_', 1) AS model FROM f),
combos AS (SELECT model, t AS time, m AS method, z AS zoom
           FROM models, (VALUES ('PT1H'), ('PT6H')) a(t), (VALUES ('inst'), ('mean')) b(m),
                (VALUES (5), (7), (8), (9)) c(z) WHERE model <> '')
SELECT c.model, c.time, c.method, c.zoom, f.path
FROM combos c JOIN f ON starts_with(f.fname, c.model || '_' || c.time || '_z' || c.zoom || '_')
WHERE NOT (c.method = 'mean' AND c.time = 'PT6H')
  AND ((c.method = 'mean' AND strpos(f.fname, '_averaged_') > 0)
       OR (c.method = 'inst' AND strpos(f.path, 'averaged') = 0))"""


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variable names from raw file names, with averaging and snapshot tags removed."""
    files = read_table(spark, tables_dir, "source_files")
    raw = names.raw_variable(F.col("path"))
    return files.select("path", raw.alias("raw_name"), names.strip_tags(raw).alias("name"))


NORMALIZE_NAMES_SQL = """WITH f AS (
    SELECT path, regexp_replace(regexp_extract(regexp_extract(path, '[^/]*$'),
                                '^([^_/]+)_([^_/]+)_z([0-9]+)_(.*)$', 4),
                                '_[0-9]{8}_[0-9]+\\.nc$', '') AS raw_name
    FROM source_files)
SELECT path, raw_name, regexp_replace(raw_name, '_averaged|_snapshot', '', 'g') AS name FROM f"""


def dataset_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published store name and file count per model, frequency, method and zoom."""
    files = read_table(spark, tables_dir, "source_files")
    path = F.col("path")
    f = files.select(names.file_part(path, "model").alias("model"),
                     names.file_part(path, "frequency").alias("frequency"),
                     names.method_of(path).alias("method"),
                     names.file_part(path, "zoom").alias("_z")).filter(F.col("model") != "")
    g = f.groupBy("model", "frequency", "method", F.col("_z").cast("int").alias("zoom")).agg(
        F.count(F.lit(1)).alias("files"))
    return g.withColumn("store", names.store_name(F.col("model"), F.col("frequency"),
                                                  F.col("method"), F.col("zoom")))


DATASET_NAMES_SQL = """WITH f AS (
    SELECT regexp_extract(path, '[^/]*$') AS fname FROM source_files),
p AS (
    SELECT regexp_extract(fname, '^([^_/]+)_([^_/]+)_z([0-9]+)_', 1) AS model,
           regexp_extract(fname, '^([^_/]+)_([^_/]+)_z([0-9]+)_', 2) AS frequency,
           CASE WHEN strpos(fname, '_averaged_') > 0 THEN 'mean' ELSE 'inst' END AS method,
           regexp_extract(fname, '^([^_/]+)_([^_/]+)_z([0-9]+)_', 3)::INTEGER AS zoom
    FROM f WHERE regexp_matches(fname, '^([^_/]+)_([^_/]+)_z([0-9]+)_'))
SELECT model, frequency, method, zoom, count(*) AS files,
       model || '_' || CASE frequency WHEN 'PT1H' THEN '1hr' WHEN 'PT6H' THEN '6hr' ELSE frequency END
             || '_' || method || '_z' || lpad(zoom::VARCHAR, 2, '0') || '.zarr' AS store
FROM p GROUP BY ALL"""


def catalog_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and resolved location of every catalog request."""
    req = read_table(spark, tables_dir, "catalog_requests")
    ent = read_table(spark, tables_dir, "catalog_entries")
    return catalog.resolve_requests(req, ent).select("request_id", "status", "url")


def open_resolved(spark: SparkSession, resolved: Row, root: str = "") -> DataFrame:
    """Open the dataset of one ``ok`` request (a row of :func:`catalog.resolve_requests`) below the folder ``root``.

    Chunked array stores open as tables of their axes and variables; raw files as one row each, for ``ingest_files``.
    """
    if resolved["status"] != "ok":
        raise ValueError(f"request {resolved['request_id']} is {resolved['status']}")
    location = root + resolved["url"]
    return zarr.open_store(spark, location) if resolved["driver"] == "zarr" else spark.read.format("binaryFile").load(location)


def open_requests(requests: DataFrame, entries: DataFrame, variable: str, root: str = "") -> DataFrame:
    """Open the datasets of all requests below the folder ``root``; one row for each request.

    ``status`` is that of :func:`catalog.resolve_requests` for requests that can't be resolved, else ``opened``, ``no_data`` if
    the dataset is absent or has no present value of ``variable``, or ``failed`` if a part of it can't be read (``error`` tells
    why).  ``runs``, ``values`` and ``mean`` describe opened datasets.  A dataset that many requests name is read once.
    """
    resolved = catalog.resolve_requests(requests, entries)
    located = resolved.filter("status = 'ok'").select(F.concat(F.lit(root), "url").alias("url"), "driver").distinct()
    # Values are first added up by store or file, errors being part of the key: a maximum of texts would have all values sorted.
    parts = datasets.open_datasets(located, variable).groupBy("url", "part", "error").agg(
        F.count("value").alias("values"), F.sum(F.col("value").cast("double")).alias("total"))
    opened = parts.groupBy("url").agg(
        F.count_distinct(F.when(F.col("values") > 0, F.col("part"))).alias("runs"), F.sum("values").alias("values"),
        F.try_divide(F.sum("total"), F.sum("values")).alias("mean"), F.max("error").alias("error"))
    found = resolved.withColumn("url", F.concat(F.lit(root), "url")).join(opened, "url", "left")
    status = (F.when(F.col("status") != "ok", F.col("status")).when(F.col("error").isNotNull(), "failed")
              .when(F.coalesce("values", F.lit(0)) == 0, "no_data").otherwise("opened"))
    return found.select("request_id", status.alias("status"), *[F.when(status == "opened", F.col(c)).alias(c) for c in ("runs", "values", "mean")], "error")


CATALOG_RESOLVE_SQL = """WITH r AS (
    SELECT q.request_id, q.params, e.urlpath, e.parameters
    FROM catalog_requests q LEFT JOIN catalog_entries e ON e.name = q.entry),
s AS (
    SELECT request_id, params, urlpath, parameters,
      CASE WHEN urlpath IS NULL THEN 'unknown_entry'
           WHEN len(list_filter(map_keys(params), lambda k: NOT list_contains(map_keys(parameters), k))) > 0
             THEN 'unknown_parameter'
           WHEN len(list_filter(map_keys(params),
                    lambda k: NOT coalesce(list_contains(parameters[k].allowed, params[k]), false))) > 0
             THEN 'not_allowed'
           ELSE 'ok' END AS status
    FROM r)
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN list_reduce(
           list_prepend(urlpath, map_keys(parameters)),
           lambda acc, k: replace(acc, '{{ ' || k || ' }}', coalesce(params[k], parameters[k].default))) END AS url
FROM s"""


def grid_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HEALPix nside, cell count and block size of each catalog entry's allowed zooms."""
    ent = read_table(spark, tables_dir, "catalog_entries")
    z = (ent.filter(F.array_contains(F.map_keys("parameters"), "zoom"))
         .select("name", F.explode(F.col("parameters")["zoom"]["allowed"]).alias("_z"))
         .select("name", F.col("_z").cast("int").alias("zoom")).filter(F.col("zoom").isNotNull())
         .distinct())
    nside = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("zoom"))
    out = z.select("name", "zoom", nside.alias("nside"), npix(F.col("zoom")).alias("npix"),
                   block_cells(F.col("zoom")).alias("block"))
    # zoom = log2(nside) holds by construction; checked on every row.
    return out.filter(F.assert_true(zoom_of_nside(F.col("nside")) == F.col("zoom")).isNull())


GRID_RESOLUTION_SQL = """SELECT DISTINCT name, z::INTEGER AS zoom, (1::BIGINT << z::INTEGER) AS nside,
       12 * (1::BIGINT << (2 * z::INTEGER)) AS npix,
       CASE WHEN z::INTEGER < 8 THEN 12 * (1::BIGINT << (2 * z::INTEGER)) ELSE 262144 END AS block
FROM (SELECT name, unnest(parameters['zoom'].allowed) AS z FROM catalog_entries
      WHERE list_contains(map_keys(parameters), 'zoom'))
WHERE TRY_CAST(z AS INTEGER) IS NOT NULL"""


def available_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parameter combination of the catalog, marked ``found`` or ``skipped``.

    Each combination's URL is tested on the executors (local paths and glob
    patterns, or any filesystem pyarrow can open).
    """
    ent = read_table(spark, tables_dir, "catalog_entries")
    checked = catalog.existing_stores(catalog.parameter_combinations(ent))
    return checked.select("name", "params", "url", "exists",
                          F.when(F.col("exists"), "found").otherwise("skipped").alias("status"))

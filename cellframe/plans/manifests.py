"""Store publishing jobs over file manifests: union, sync, merge, inventory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.operators import manifest as mf
from cellframe.session import fresh_dir
from cellframe.sinks import store, sync
from cellframe.sources.tables import read_table

SOURCE, DESTINATION = "hpc", "objstore"

_HPC = """hpc AS (SELECT DISTINCT ON (store, rel_path) store, rel_path, length, digest
        FROM store_files WHERE location = 'hpc')"""
_OBJ = """obj AS (SELECT DISTINCT ON (store, rel_path) store, rel_path, length, digest
        FROM store_files WHERE location = 'objstore')"""


def _files(spark, tables_dir, location):
    return mf.manifest(read_table(spark, tables_dir, "store_files"), location)


def union_manifests(spark: SparkSession, tables_dir: str,
                    stores: Sequence[str] | None = None) -> DataFrame:
    """One file list for several stores, the first-ranked store winning per relative name."""
    m = mf.without_root_metadata(_files(spark, tables_dir, SOURCE))
    return mf.union_first(m, mf.store_ranks(m, stores))


UNION_MANIFESTS_SQL = "WITH " + _HPC + """
SELECT rel_path, arg_min(store, store) AS store, arg_min(length, store) AS length,
       arg_min(digest, store) AS digest
FROM hpc WHERE rel_path NOT IN ('.zattrs', '.zmetadata') GROUP BY rel_path"""


def sync_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files to copy so each store's copy matches its source, and stale extra files."""
    plan = mf.sync_plan(_files(spark, tables_dir, SOURCE), _files(spark, tables_dir, DESTINATION))
    return plan.filter(F.col("action") != "unchanged").select("store", "rel_path", "action")


SYNC_PLAN_SQL = "WITH " + _HPC + ", " + _OBJ + """
SELECT coalesce(h.store, o.store) AS store, coalesce(h.rel_path, o.rel_path) AS rel_path,
       CASE WHEN o.rel_path IS NULL THEN 'copy_missing' WHEN h.rel_path IS NULL THEN 'extra'
            ELSE 'copy_changed' END AS action
FROM hpc h FULL OUTER JOIN obj o ON h.store = o.store AND h.rel_path = o.rel_path
WHERE h.rel_path IS NULL OR o.rel_path IS NULL OR h.length <> o.length
   OR h.digest IS NULL OR o.digest IS NULL OR h.digest <> o.digest"""


def sync_stores_job(spark: SparkSession, tables_dir: str, source_root: str | None = None,
                    target_root: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Copy missing or changed files to the object store and report each file's outcome.

    The roots are the folders that hold the stores.  The destination's new manifest is written to
    ``{out_dir}/manifest``, for the next run.  Without roots nothing is copied: the result is what a sync would do.
    """
    plan = mf.sync_plan(_files(spark, tables_dir, SOURCE), _files(spark, tables_dir, DESTINATION))
    outcome = store.stored(sync.execute(plan, source_root, target_root), "synced-files")
    if source_root and target_root:
        path = out_dir or fresh_dir(spark, "synced")
        sync.destination_manifest(outcome, DESTINATION).write.mode("errorifexists").parquet(f"{path}/manifest")
    return outcome.drop("mtime")


SYNC_STORES_JOB_SQL = "WITH " + _HPC + ", " + _OBJ + """
SELECT coalesce(h.store, o.store) AS store, coalesce(h.rel_path, o.rel_path) AS rel_path,
       CASE WHEN h.rel_path IS NULL THEN 'extra'
            WHEN o.rel_path IS NULL OR h.length <> o.length OR h.digest IS NULL OR o.digest IS NULL
                 OR h.digest <> o.digest THEN 'copied'
            ELSE 'unchanged' END AS status,
       CASE WHEN h.rel_path IS NULL THEN o.length ELSE h.length END AS length,
       CASE WHEN h.rel_path IS NULL THEN o.digest
            WHEN o.rel_path IS NULL OR h.length <> o.length OR h.digest IS NULL OR o.digest IS NULL
                 OR h.digest <> o.digest THEN h.digest ELSE o.digest END AS digest
FROM hpc h FULL OUTER JOIN obj o ON h.store = o.store AND h.rel_path = o.rel_path"""


def merge_conflicts(spark: SparkSession, tables_dir: str, a: str | None = None,
                    b: str | None = None) -> DataFrame:
    """Entries two stores to be merged do not share, or share with different content.

    By default every pair of adjacent stores in name order is compared.
    """
    m = mf.without_root_metadata(_files(spark, tables_dir, SOURCE))
    if a is not None and b is not None:
        pairs = spark.createDataFrame([(a, b)], "a string, b string")
    else:
        pairs = mf.adjacent_pairs(m)
    return mf.compare_pairs(m, pairs)


MERGE_CONFLICTS_SQL = "WITH " + _HPC + """,
m AS (SELECT * FROM hpc WHERE rel_path NOT IN ('.zattrs', '.zmetadata')),
s AS (SELECT store AS a, lead(store) OVER (ORDER BY store) AS b FROM (SELECT DISTINCT store FROM m)),
p AS (SELECT * FROM s WHERE b IS NOT NULL),
l AS (SELECT p.a, p.b, m.rel_path, m.length, m.digest FROM p JOIN m ON m.store = p.a),
r AS (SELECT p.a, p.b, m.rel_path, m.length, m.digest FROM p JOIN m ON m.store = p.b)
SELECT coalesce(l.a, r.a) AS a, coalesce(l.b, r.b) AS b, coalesce(l.rel_path, r.rel_path) AS rel_path,
       CASE WHEN r.rel_path IS NULL THEN 'left_only' WHEN l.rel_path IS NULL THEN 'right_only'
            ELSE 'different' END AS status
FROM l FULL OUTER JOIN r ON l.a = r.a AND l.b = r.b AND l.rel_path = r.rel_path
WHERE l.rel_path IS NULL OR r.rel_path IS NULL OR l.length <> r.length
   OR l.digest IS DISTINCT FROM r.digest"""


def merge_attributes(spark: SparkSession, tables_dir: str,
                     stores: Sequence[str] | None = None) -> DataFrame:
    """Global attributes of several stores merged by key, the last store winning."""
    attrs = read_table(spark, tables_dir, "store_attrs")
    ranks = mf.store_ranks(attrs.select("store"), stores)
    return mf.merge_global_attributes(attrs, ranks)


MERGE_ATTRIBUTES_SQL = """WITH g AS (
    SELECT store, key, arg_max(value, (written_at, value)) AS value
    FROM store_attrs WHERE variable IS NULL GROUP BY store, key)
SELECT key, arg_max(value, store) AS value, max(store) AS store FROM g GROUP BY key"""


def merge_stores_job(spark: SparkSession, tables_dir: str, stores: Sequence[str] | None = None,
                     source_root: str | None = None, target: str | None = None) -> DataFrame:
    """Merge several stores into one new store: chosen files and merged attributes.

    Per relative name the first-ranked store's entry is chosen and flagged when a later store holds other content.
    Any conflict keeps the merged store from being published; the flagged rows tell why.  Otherwise ``target``, which
    must not exist, gets the list of files, the merged global attributes and, given the folder ``source_root`` that
    holds the stores, the files themselves.
    """
    m = mf.without_root_metadata(_files(spark, tables_dir, SOURCE))
    plan = store.stored(mf.merge_plan(m, mf.store_ranks(m, stores)), "merge-plan")
    if plan.filter("conflict").isEmpty():
        path = target or fresh_dir(spark, "merged-store")
        plan.write.mode("errorifexists").parquet(f"{path}/links")
        attrs = read_table(spark, tables_dir, "store_attrs")
        ranks = mf.store_ranks(attrs.select("store"), stores)
        mf.merge_global_attributes(attrs, ranks).write.mode("errorifexists").parquet(f"{path}/attributes")
        if source_root:
            sync.copy_files(plan, source_root, f"{path}/files")
    return plan.select("rel_path", "store", "length", "digest", "conflict")


MERGE_STORES_JOB_SQL = "WITH " + _HPC + """,
m AS (SELECT * FROM hpc WHERE rel_path NOT IN ('.zattrs', '.zmetadata')),
f AS (SELECT rel_path, arg_min(store, store) AS store, arg_min(length, store) AS length,
             arg_min(digest, store) AS digest FROM m GROUP BY rel_path)
SELECT f.rel_path, f.store, f.length, f.digest,
       EXISTS (SELECT 1 FROM m WHERE m.rel_path = f.rel_path AND m.store > f.store
               AND (m.length <> f.length OR m.digest IS DISTINCT FROM f.digest)) AS conflict
FROM f"""


def describe_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of every store: variables, chunk counts, bytes, units and long names.

    Only manifests and attribute rows are read, never chunk data.
    """
    m = _files(spark, tables_dir, SOURCE)
    seg = F.split(F.col("rel_path"), "/")
    first = seg[0]
    last = F.element_at(seg, -1)
    is_chunk = (F.size(seg) > 1) & ~last.startswith(".")
    per_var = (m.groupBy("store", first.alias("variable")).agg(
        F.bool_or(F.col("rel_path") == F.concat(first, F.lit("/.zarray"))).alias("_is_var"),
        F.count_if(is_chunk).alias("chunks"),
        F.coalesce(F.sum(F.when(is_chunk, F.col("length"))), F.lit(0)).cast("long").alias("bytes"))
        .filter("_is_var").drop("_is_var"))
    attrs = read_table(spark, tables_dir, "store_attrs").filter(
        F.col("key").isin("units", "long_name") & F.col("variable").isNotNull())
    latest = mf.latest_values(attrs, ["store", "variable", "key"])
    wide = latest.groupBy("store", "variable").agg(
        F.max(F.when(F.col("key") == "units", F.col("value"))).alias("units"),
        F.max(F.when(F.col("key") == "long_name", F.col("value"))).alias("long_name"))
    return per_var.join(wide, ["store", "variable"], "left").select(
        "store", "variable", "chunks", "bytes", "units", "long_name")


DESCRIBE_DATASET_SQL = "WITH " + _HPC + """,
v AS (SELECT store, split_part(rel_path, '/', 1) AS variable,
             bool_or(rel_path = split_part(rel_path, '/', 1) || '/.zarray') AS is_var,
             count(*) FILTER (WHERE strpos(rel_path, '/') > 0
                              AND NOT starts_with(regexp_extract(rel_path, '[^/]*$'), '.')) AS chunks,
             coalesce(sum(length) FILTER (WHERE strpos(rel_path, '/') > 0
                              AND NOT starts_with(regexp_extract(rel_path, '[^/]*$'), '.')), 0)::BIGINT AS bytes
      FROM hpc GROUP BY ALL),
a AS (SELECT store, variable, key, arg_max(value, (written_at, value)) AS value
      FROM store_attrs WHERE variable IS NOT NULL AND key IN ('units', 'long_name') GROUP BY ALL)
SELECT v.store, v.variable, v.chunks, v.bytes,
       (SELECT value FROM a WHERE a.store = v.store AND a.variable = v.variable AND a.key = 'units') AS units,
       (SELECT value FROM a WHERE a.store = v.store AND a.variable = v.variable AND a.key = 'long_name') AS long_name
FROM v WHERE is_var"""


def list_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of each store from its metadata keys: paths ending in ``.zgroup``, cut by 8 characters.

    The root group (``.zgroup``) comes out as the empty name.
    """
    m = _files(spark, tables_dir, SOURCE)
    g = m.filter(F.col("rel_path").endswith(".zgroup"))
    cut = F.expr("substring(rel_path, 1, greatest(length(rel_path) - 8, 0))")
    return g.select("store", cut.alias("group")).distinct()

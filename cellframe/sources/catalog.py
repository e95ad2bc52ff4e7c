"""Catalog lookups: resolve requests against entries, enumerate parameter combinations.

A catalog entry has a URL template with ``{{ name }}`` placeholders and typed
parameters, each with a default and a list of allowed values.  The catalog
is a small table; requests are many, so requests are the distributed side
and the catalog joins to them.
"""

from __future__ import annotations

import glob
import os

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_template(urlpath: Column, keys: Column, value_of) -> Column:
    """Replace each ``{{ key }}`` in ``urlpath`` by ``value_of(key)``, for every key in ``keys``."""
    return F.aggregate(keys, urlpath, lambda acc, k: F.replace(
        acc, F.concat(F.lit("{{ "), k, F.lit(" }}")), F.coalesce(value_of(k), F.lit(""))))


def resolve_requests(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Check each request and fill its URL.

    ``status`` is the first that applies: ``unknown_entry`` (the entry name must
    match exactly), ``unknown_parameter``, ``not_allowed`` (values must be in the
    allowed list exactly), else ``ok``; for ``ok`` missing parameters take their
    defaults in ``settings`` and ``url`` is the template filled with them, otherwise both are NULL.
    """
    cat = entries.select(F.col("name").alias("entry"), "driver", "urlpath", "parameters")
    r = requests.join(F.broadcast(cat), "entry", "left")
    req_keys = F.map_keys(F.col("params"))
    known = F.map_keys(F.col("parameters"))
    unknown = F.exists(req_keys, lambda k: ~F.array_contains(known, k))
    bad = F.exists(req_keys, lambda k: ~F.coalesce(F.array_contains(
        F.col("parameters")[k]["allowed"], F.col("params")[k]), F.lit(False)))
    status = (F.when(F.col("urlpath").isNull(), "unknown_entry")
              .when(unknown, "unknown_parameter")
              .when(bad, "not_allowed").otherwise("ok"))
    setting = lambda k: F.coalesce(F.col("params")[k], F.col("parameters")[k]["default"])
    settings = F.map_from_arrays(known, F.transform(known, setting))
    return r.select("request_id", "entry", "driver", status.alias("status"),
                    F.when(status == "ok", fill_template(F.col("urlpath"), known, setting)).alias("url"),
                    F.when(status == "ok", settings).alias("settings"))


def parameter_combinations(entries: DataFrame) -> DataFrame:
    """Every combination of allowed parameter values of each entry, with its filled URL.

    Parameters are expanded one after another with ``explode`` over their
    allowed lists; the catalog is small and does not grow with the data.
    """
    keyed = entries.select("name", "urlpath", "parameters",
                           F.array_sort(F.map_keys("parameters")).alias("_keys"))
    combos = keyed.withColumn("_choices", F.transform(
        "_keys", lambda k: F.transform(F.col("parameters")[k]["allowed"],
                                       lambda v: F.struct(k.alias("key"), v.alias("value")))))
    combos = combos.withColumn("_prod", F.aggregate(
        "_choices", F.array(F.array().cast("array<struct<key:string,value:string>>")),
        lambda acc, opts: F.flatten(F.transform(
            acc, lambda partial: F.transform(opts, lambda o: F.concat(partial, F.array(o)))))))
    out = combos.select("name", "urlpath", F.explode("_prod").alias("_c"))
    out = out.withColumn("params", F.map_from_entries("_c"))
    return out.select("name", "params", fill_template(
        F.col("urlpath"), F.map_keys("params"), lambda k: F.col("params")[k]).alias("url"))


def _exists(batches):
    for pdf in batches:
        def found(url: str) -> bool:
            if url is None:
                return False
            if "://" in url:
                import pyarrow.fs as pafs
                fs, path = pafs.FileSystem.from_uri(url)
                return fs.get_file_info(path).type != pafs.FileType.NotFound
            return bool(glob.glob(url)) if any(ch in url for ch in "*?[") else os.path.exists(url)
        yield pd.DataFrame({"name": pdf["name"], "url": pdf["url"],
                            "exists": [found(u) for u in pdf["url"]]})


def existing_stores(combos: DataFrame) -> DataFrame:
    """Test each URL for a store, on the executors; adds ``exists``."""
    checked = combos.select("name", "url").mapInPandas(_exists, "name string, url string, exists boolean")
    return combos.join(checked, ["name", "url"])

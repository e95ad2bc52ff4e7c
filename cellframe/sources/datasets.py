"""Open many datasets at once, their locations being rows of a table.

A dataset is a chunked array store, a folder of such stores, or a pattern of raw files for a decoder.  Tasks look up
what each location holds and then read it chunk by chunk or file by file, so one plan opens all datasets, whatever
their number and size.  What can't be read is reported beside the rows of the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.session import fresh_dir, spread
from cellframe.sinks.zarr import _fs, get

from .files import Decoder, npz_decoder
from .zarr import scan_zarr


FILES_PER_TASK = 64


def _children(folder: str, recursive: bool = False) -> Iterator[str]:
    import pyarrow.fs as pafs
    fs, path = _fs(folder)
    for info in fs.get_file_info(pafs.FileSelector(path, allow_not_found=True, recursive=recursive)):
        yield folder + info.path[len(path):]


def stores_at(location: str) -> list[str]:
    """The complete stores at a location: itself, or those in its folder."""
    return [s for s in [location, *_children(location)] if get(f"{s}/.zmetadata") is not None]


def files_at(pattern: str) -> list[tuple[str, str]]:
    """The files that match a pattern, each with what the first ``*`` (any part of one folder's name) stands for."""
    folder = pattern.split("*")[0].rsplit("/", 1)[0]
    shape = re.compile("([^/]*)".join(map(re.escape, pattern.split("*"))))
    found = ((shape.fullmatch(path), path) for path in _children(folder, recursive=True))
    return [(path, match[1] if match.groups() else "") for match, path in found if match]


def _listing(locations: DataFrame) -> DataFrame:
    """``url, path, part, error`` of each location's stores or files."""
    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for url, driver in zip(batch["url"], batch["driver"]):
                try:
                    found = [(s, s.rsplit("/", 1)[-1]) for s in stores_at(url)] if driver == "zarr" else files_at(url)
                    rows += [(url, driver, path, part, None) for path, part in found]
                except Exception as error:
                    rows.append((url, driver, None, None, repr(error)))
            yield pd.DataFrame(rows, columns=["url", "driver", "path", "part", "error"])

    schema = "url string, driver string, path string, part string, error string"
    path = fresh_dir(locations.sparkSession, "dataset-parts")
    # The locations are few, but what they hold may be much: each is looked up in a task of its own.
    spread(locations.select("url", "driver").distinct(), 1, "url").mapInPandas(look, schema).write.parquet(path)
    return locations.sparkSession.read.schema(schema).parquet(path)


def open_datasets(locations: DataFrame, variable: str, decoder: Decoder = npz_decoder) -> DataFrame:
    """``url, part, value, error``: all values of a variable in the datasets at ``locations`` (``url, driver``).

    ``part`` names the store of a folder of stores, or what a file pattern's first ``*`` stands for.  Locations with driver
    ``zarr`` are array stores over time and cell, others raw files that ``decoder`` turns into rows.  Missing values are NULL.  A store, chunk
    or file that can't be read gives one row with its ``error`` instead of values; a location that holds nothing gives none.
    """
    listed = _listing(locations)
    stores = listed.filter("driver = 'zarr' and path is not null")
    scanned = scan_zarr(stores.select(F.col("path").alias("store")), [variable], failures=True)
    # One row for each store meets all of its values.
    arrays = (scanned.join(F.broadcast(stores.select("url", "part", F.col("path").alias("store"))), "store")
              .select("url", "part", F.col(variable).alias("value"), "error"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for url, path, part in zip(batch["url"], batch["path"], batch["part"]):
                try:
                    for rows in decoder(path, get(path)):
                        yield pd.DataFrame({"url": url, "part": part, "value": rows[variable].astype("float32"), "error": None})
                except Exception as error:
                    yield pd.DataFrame([(url, part, None, repr(error))], columns=["url", "part", "value", "error"])

    raw = spread(listed.filter("driver != 'zarr' and path is not null"), FILES_PER_TASK, "path")
    values = raw.mapInPandas(decode, "url string, part string, value float, error string")
    failed = listed.filter("error is not null").select("url", "part", F.lit(None).cast("float").alias("value"), "error")
    return arrays.union(values.withColumn("value", F.nanvl("value", F.lit(None)))).union(failed)

"""Chunked array stores as a Spark data source, whose chunks ordinary filters skip.

::

    array_source.register(spark)
    spark.read.format("array_store").load(path).filter("level = 850 and cell < 4096")

Comparisons of ``time``, ``level`` and ``cell`` with constants decide which chunks are read.  Option ``variables`` names the
ones to read (comma-separated), all of the store by default.
"""

from __future__ import annotations

import datetime
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In,
                                    InputPartition, LessThan, LessThanOrEqual)
from pyspark.sql.types import StructType

from .zarr import ARROW_TYPES, AXIS_TYPES, TASK_BYTES, arrays_of, chunk_names, chunk_rows


def register(spark: SparkSession) -> None:
    """Make the format ``array_store`` known to a session, and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArrayStoreSource)


class Chunks(InputPartition):
    """Some chunks of a store, for one task."""

    def __init__(self, names: list[str]):
        self.names = names


class ArrayStoreSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "array_store"

    def _columns(self) -> tuple[list[str], list[str]]:
        variables, axes = arrays_of(self.options["path"])
        chosen = self.options.get("variables")
        return [v.strip() for v in chosen.split(",")] if chosen else variables, axes

    def schema(self) -> str:
        variables, axes = self._columns()
        return ", ".join([f"{a} {AXIS_TYPES[a]}" for a in axes] + [f"`{v}` float" for v in variables])

    def reader(self, schema: StructType) -> DataSourceReader:
        return ArrayStoreReader(self.options["path"], *self._columns())


class ArrayStoreReader(DataSourceReader):
    def __init__(self, store: str, variables: list[str], axes: list[str]):
        self.store, self.variables, self.axes = store, variables, axes
        self.ranges: dict[str, tuple | None] = dict.fromkeys(axes)

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Narrow the axes' ranges.  All filters go back to Spark, which applies them to the rows of the chunks read."""
        for f in filters:
            axis = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if axis in self.ranges:
                self._narrow(axis, f)
            yield f

    def _narrow(self, axis: str, f: Filter) -> None:
        def number(value) -> float:
            if isinstance(value, datetime.datetime):
                return value.replace(tzinfo=value.tzinfo or datetime.timezone.utc).timestamp()
            return value

        low, high = self.ranges[axis] or (-np.inf, np.inf)
        above = lambda value: np.nextafter(float(value), np.inf)  # ranges leave out their upper end
        if isinstance(f, In):
            values = [number(v) for v in f.value if v is not None]
            low, high = (max(low, min(values)), min(high, above(max(values)))) if values else (0, 0)
        elif isinstance(f, EqualTo):
            low, high = max(low, number(f.value)), min(high, above(number(f.value)))
        elif isinstance(f, (GreaterThan, GreaterThanOrEqual)):
            low = max(low, number(f.value))
        elif isinstance(f, LessThan):
            high = min(high, number(f.value))
        elif isinstance(f, LessThanOrEqual):
            high = min(high, above(number(f.value)))
        self.ranges[axis] = low, high

    def partitions(self) -> list[InputPartition]:
        weight, names = chunk_names(self.store, self.variables, self.axes, self.ranges)
        together = max(1, TASK_BYTES // weight)
        return [Chunks(part) for part in iter(lambda: list(itertools.islice(names, together)), [])] or [Chunks([])]

    def read(self, partition: Chunks) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(a, ARROW_TYPES[a]) for a in self.axes] + [(v, pa.float32()) for v in self.variables])
        for chunk in partition.names:
            for columns in chunk_rows(self.store, chunk, self.variables, self.axes, self.ranges):
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

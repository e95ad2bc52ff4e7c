"""Caller functions applied to whole spatial fields.

Some computations need a whole field at once (a spectral filter, a
regridding library, a plot raster).  ``map_fields`` groups rows by the
non-spatial keys and hands each field to the function as a pandas frame;
the function may return any number of rows.  One field is bounded by the
grid size (12 * 4**zoom cells), never by the length of the record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def map_fields(df: DataFrame, dims: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
               schema: str) -> DataFrame:
    """Apply ``fn`` to each field (all rows sharing ``dims``); its rows form the result."""
    # A one-argument wrapper, so Spark always passes just the field's rows.
    def run(field: pd.DataFrame) -> pd.DataFrame:
        return fn(field)

    return df.groupBy(*dims).applyInPandas(run, schema)


def coarsen_field(field: pd.DataFrame, value: str = "tas") -> pd.DataFrame:
    """Example field function: one zoom down with NumPy, the mean of present children."""
    parent = field["cell"].to_numpy() >> 2
    x = field[value].to_numpy(dtype="float64", na_value=np.nan)
    out = (pd.DataFrame({"cell": parent, value: x}).groupby("cell", sort=True)[value]
           .mean().reset_index())
    for k in field.columns:
        if k not in ("cell", value):
            out[k] = field[k].iloc[0]
    if "zoom" in out:
        out["zoom"] = out["zoom"] - 1
    return out

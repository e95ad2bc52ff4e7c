"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

import datetime
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object and out[c].map(lambda v: isinstance(v, datetime.date)).any():
            out[c] = pd.to_datetime(out[c])
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                                else (str(v) if not isinstance(v, (str, bool)) else v))
    key = list(out.columns)
    return out.sort_values(key, na_position="first", kind="mergesort").reset_index(drop=True)


def assert_same(spark_df, tables_dir: str, sql: str, rtol: float = 2e-5, atol: float = 1e-6):
    got = spark_df.toPandas()
    want = duck(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    # Sort on the non-float columns first (exact), then compare floats approximately.
    exact = [c for c in got.columns if not pd.api.types.is_float_dtype(got[c])
             and not pd.api.types.is_float_dtype(want[c])]
    floats = [c for c in got.columns if c not in exact]
    g = got.copy()
    w = want.copy()
    for c in floats:
        g[c] = g[c].astype("float64")
        w[c] = w[c].astype("float64")
    g = _normalise(g[exact + floats])
    w = _normalise(w[exact + floats])
    for c in exact:
        gv = g[c].tolist()
        wv = w[c].tolist()
        gv = [None if (v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v))) else v for v in gv]
        wv = [None if (v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v))) else v for v in wv]
        if gv != wv:
            bad = [i for i, (a, b) in enumerate(zip(gv, wv)) if a != b][:5]
            raise AssertionError(f"column {c} differs at rows {bad}: "
                                 f"{[gv[i] for i in bad]} vs {[wv[i] for i in bad]}")
    for c in floats:
        a = g[c].to_numpy(dtype="float64")
        b = w[c].to_numpy(dtype="float64")
        same_nan = np.isnan(a) == np.isnan(b)
        assert same_nan.all(), f"column {c}: missing values differ at {np.where(~same_nan)[0][:5]}"
        ok = np.isclose(a, b, rtol=rtol, atol=atol, equal_nan=True)
        assert ok.all(), f"column {c} differs: {a[~ok][:5]} vs {b[~ok][:5]}"

"""Derived-variable formulas, rename tables and units.

A *variable spec* maps output names to either an input name (a copy) or a
function whose **parameter names** pick its inputs.  Functions receive Spark
``Column`` objects in double precision and return a ``Column``, so every
formula compiles into the same projection and runs inside generated code;
missing inputs (NULL) make the output NULL.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Spec = Mapping[str, "str | Callable[..., Column]"]

# Seconds in the accumulation period of hourly output.
HOUR = 3600.0

# Hourly surface set: output name -> input name or formula (accumulations are
# divided as they stand; nothing is differenced over time).
HOURLY_SURFACE: dict[str, str | Callable[..., Column]] = {
    "rlut": lambda ttr: ttr / -HOUR,
    "rlutcs": lambda ttrc: ttrc / -HOUR,
    "rluscs": lambda strc: strc / -HOUR,
    "hflsd": lambda slhf: slhf / HOUR,
    "hfssd": lambda sshf: sshf / HOUR,
    "rlds": lambda strd: strd / HOUR,
    "rsdt": lambda tisr: tisr / HOUR,
    "rsds": lambda ssrd: ssrd / HOUR,
    "rsdscs": lambda ssrdc: ssrdc / HOUR,
    "tauu": lambda ewss: ewss / HOUR,
    "tauv": lambda nsss: nsss / HOUR,
    "rsut": lambda tisr, tsr: (tisr - tsr) / HOUR,
    "rlus": lambda strd, str: (strd - str) / HOUR,
    "rsus": lambda ssrd, ssr: (ssrd - ssr) / HOUR,
    "rsuscs": lambda ssrdc, ssrc: (ssrdc - ssrc) / HOUR,
    "pr": lambda tp: tp * (1000.0 / HOUR),
    "prs": lambda sf: sf * (1000.0 / HOUR),
    "swe": lambda sd: sd * 1000.0,
    "mrso": lambda swvl1, swvl2, swvl3, swvl4: (7 * swvl1 + 21 * swvl2 + 72 * swvl3
                                                + 189 * swvl4) / 289.0,
    "psl": "msl",
    "ts": "skt",
    "uas": "u10",
    "vas": "v10",
    "tas": "t2m",
    "prw": "tcwv",
    "ps": "sp",
    "clt": "tcc",
    "siconc": "ci",
}

# Monthly surface set: the hourly formulas except snow water and soil moisture.
MONTHLY_SURFACE = {k: v for k, v in HOURLY_SURFACE.items() if k not in ("swe", "mrso")}

# Pressure-level set: standard names copied without conversion, total condensate summed.
PRESSURE_LEVELS: dict[str, str | Callable[..., Column]] = {
    "zg": "z", "ua": "u", "va": "v", "wa": "w", "ta": "t", "hur": "r", "hus": "q",
    "qall": lambda crwc, cswc, ciwc, clwc: crwc + cswc + ciwc + clwc,
    "clwc": "clwc", "ciwc": "ciwc", "crwc": "crwc", "cswc": "cswc", "cc": "cc", "pv": "pv",
}

# Units of the derived outputs.
UNITS = {
    "rlut": "W m-2", "rlutcs": "W m-2", "rluscs": "W m-2", "hflsd": "W m-2", "hfssd": "W m-2",
    "rlds": "W m-2", "rsdt": "W m-2", "rsds": "W m-2", "rsdscs": "W m-2", "rsut": "W m-2",
    "rlus": "W m-2", "rsus": "W m-2", "rsuscs": "W m-2",
    "tauu": "N m-2", "tauv": "N m-2",
    "pr": "kg m-2 s-1", "prs": "kg m-2 s-1",
    "swe": "mm",
    "mrso": "m3 m-3",
}

# Pressure-level renames of the IFS-style raw names (source -> target).
IFS_LEVEL_RENAMES = {"z": "zg", "u": "ua", "v": "va", "w": "wa", "t": "ta", "r": "hur", "q": "hus"}

# Renames of this archive's raw surface names to standard names (source -> target).
RAW_SURFACE_RENAMES = {
    "value": "cell", "t2m": "tas", "u10": "uas", "v10": "vas", "msl": "psl", "skt": "ts",
    "sp": "ps", "tcwv": "prw", "tcc": "clt", "ci": "siconc",
}


def inputs_of(fn: Callable[..., Column]) -> list[str]:
    """Input variable names of a formula: its parameter names, in order."""
    return list(inspect.signature(fn).parameters)


def select_spec(spec: Spec, only: list[str] | None) -> dict:
    """Keep the listed output names (``None`` keeps all; unknown names are ignored)."""
    if only is None:
        return dict(spec)
    return {k: v for k, v in spec.items() if k in set(only)}


def derive_columns(df: DataFrame, spec: Spec, keys: list[str],
                   out_type: str = "float") -> DataFrame:
    """One projection computing every output of ``spec`` that ``df`` has inputs for.

    Outputs whose inputs the table lacks are left out.  Arithmetic runs in
    double and results are stored as ``out_type``.  An output takes the
    attributes (column metadata) of its first input.
    """
    cols = set(df.columns)
    outs = []

    def output(value: Column, first: str | None, name: str) -> Column:
        attributes = df.schema[first].metadata if first else None
        value = value.cast(out_type)
        return value.alias(name, metadata=attributes) if attributes else value.alias(name)

    for name, how in spec.items():
        if isinstance(how, str):
            if how in cols:
                outs.append(output(F.col(how), how, name))
            continue
        args = inputs_of(how)
        if all(a in cols for a in args):
            expr = how(*[F.col(a).cast("double") for a in args])
            outs.append(output(expr, args[0] if args else None, name))
    return df.select(*keys, *outs)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all mapped columns at once (identity entries allowed); others keep their names."""
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])

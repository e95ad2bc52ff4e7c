"""Names of files, variables and published stores, as column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags that mark averaged or instantaneous output in raw variable names.
NAME_TAGS = ("_averaged", "_snapshot")

# Store labels of ISO 8601 output frequencies; other frequencies keep their text.
FREQUENCY_LABELS = {"PT1H": "1hr", "PT6H": "6hr"}

# Raw file names look like MODEL_FREQ_zZOOM_REST.
_FILE_PATTERN = r"^([^_/]+)_([^_/]+)_z([0-9]+)_(.*)$"


def file_name(path: Column) -> Column:
    """Last path segment."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_part(path: Column, part: str) -> Column:
    """``model``, ``frequency``, ``zoom`` or ``rest`` of a raw file name (empty if it does not parse)."""
    idx = {"model": 1, "frequency": 2, "zoom": 3, "rest": 4}[part]
    return F.regexp_extract(file_name(path), _FILE_PATTERN, idx)


def strip_tags(name: Column) -> Column:
    """Remove every ``_averaged`` and ``_snapshot`` from a variable name."""
    return F.regexp_replace(name, "|".join(NAME_TAGS), "")


def raw_variable(path: Column) -> Column:
    """Variable part of a raw file name: REST without its trailing ``_DATE_NUMBER.nc``."""
    return F.regexp_replace(file_part(path, "rest"), r"_[0-9]{8}_[0-9]+\.nc$", "")


def method_of(path: Column) -> Column:
    """``mean`` if the file name contains ``_averaged_``, else ``inst``."""
    return F.when(file_name(path).contains("_averaged_"), "mean").otherwise("inst")


def store_name(model: Column, frequency: Column, method: Column, zoom: Column) -> Column:
    """``model_LABEL_method_zNN.zarr`` with the frequency label and a two-digit zoom."""
    labels = F.create_map(*[F.lit(x) for kv in FREQUENCY_LABELS.items() for x in kv])
    label = F.coalesce(F.try_element_at(labels, frequency), frequency)
    return F.format_string("%s_%s_%s_z%02d.zarr", model, label, method, zoom.cast("int"))


def clean_names(names: Iterable[str]) -> dict[str, str]:
    """Map each name to its tag-free form; two names meeting in one is an error."""
    out: dict[str, str] = {}
    seen: dict[str, str] = {}
    for n in names:
        clean = n
        for tag in NAME_TAGS:
            clean = clean.replace(tag, "")
        if clean in seen and seen[clean] != n:
            raise ValueError(f"names {seen[clean]!r} and {n!r} both become {clean!r}")
        seen[clean] = n
        out[n] = clean
    return out

"""Names shared across jobs: table keys and variable sets."""

from __future__ import annotations

# Variables of the raw hourly surface table, in table order.
SURFACE_VARIABLES = [
    "ttr", "ttrc", "strc", "tisr", "tsr", "str", "strd", "ssr", "ssrd", "ssrc", "ssrdc",
    "slhf", "sshf", "ewss", "nsss", "tp", "sf", "sd", "swvl1", "swvl2", "swvl3", "swvl4",
    "t2m", "skt", "u10", "v10", "msl", "sp", "tcc", "tcwv", "ci",
]

# Variables of the raw pressure-level table, in table order.
LEVEL_VARIABLES = ["z", "u", "v", "w", "t", "r", "q", "crwc", "cswc", "ciwc", "clwc", "cc", "pv"]

# Delivery key of the raw surface stream: one run, one time, one nested cell.
SURFACE_KEY = ["run_id", "time", "value"]

# Delivery key of the raw level table.
LEVEL_KEY = ["run_id", "time", "level", "value"]

# Block length along time, in steps, used by resumable writes and layouts.
TIME_BLOCK_STEPS = 24

"""Delivery cleaning against a brute force over made-up deliveries with odd rows."""

import datetime as dt

from cellframe.operators import clean

T0 = dt.datetime(2020, 1, 20)
R1 = dt.datetime(2020, 1, 21)
R2 = dt.datetime(2020, 1, 22)
SCHEMA = "run_id string, zoom int, time timestamp_ntz, value long, t2m float, received_at timestamp_ntz"
# Made up for the test: each group of rows exercises one delivery case.
ROWS = [
    ("r", 0, T0, 0, 280.0, R1),                        # single delivery
    ("r", 0, T0, 1, 281.0, R1), ("r", 0, T0, 1, 281.0, R1),  # exact redelivery
    ("r", 0, T0, 2, 282.0, R1), ("r", 0, T0, 2, 290.0, R2),  # later correction wins
    ("r", 0, T0, 3, 283.0, R2), ("r", 0, T0, 3, 284.0, R2),  # conflicting latest: dropped
    ("r", 0, T0, 4, 200.0, R2), ("r", 0, T0, 4, 201.0, R1), ("r", 0, T0, 4, 202.0, R1),  # conflict only earlier
    ("r", 0, T0, 5, float("nan"), R1),                 # all-missing fill is still a delivery
    ("r", 0, T0, -1, 285.0, R1), ("r", 0, T0, 12, 286.0, R1),  # off the zoom-0 grid
]


def brute_current(rows):
    out = {}
    keys = {(r[0], r[2], r[3]) for r in rows if 0 <= r[3] < 12 * 4 ** r[1]}
    for k in keys:
        group = [r for r in rows if (r[0], r[2], r[3]) == k]
        latest = max(r[5] for r in group)
        distinct = {tuple("nan" if isinstance(v, float) and v != v else v for v in r)
                    for r in group if r[5] == latest}
        if len(distinct) == 1:
            out[k] = [r for r in group if r[5] == latest][0]
    return out


def test_dedupe_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.run_id, r.time, r.value): r.t2m for r in clean.dedupe_redeliveries(df).collect()}
    want = brute_current(ROWS)
    assert set(got) == set(want)
    for k, row in want.items():
        g, w = got[k], row[4]
        assert (g != g and w != w) or g == w


def test_quarantine_and_dedupe_account_for_every_key(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    bad = clean.quarantine_bad_cells(df).collect()
    reasons = sorted((r.value, r.reason) for r in bad)
    assert reasons == [(-1, "cell_out_of_range"), (3, "conflict"), (3, "conflict"), (12, "cell_out_of_range")]
    kept = {r.value for r in clean.dedupe_redeliveries(df).collect()}
    assert kept | {3} == {0, 1, 2, 3, 4, 5}

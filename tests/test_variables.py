"""Variable and axis selection operators on a small made-up table."""

import datetime as dt
import math

import pytest

from cellframe.operators import variables as V

T = [dt.datetime(2020, 1, 20, h) for h in (0, 6, 12, 18)] + [dt.datetime(2020, 1, 21, 0)]
SCHEMA = "run_id string, time timestamp_ntz, cell long, tas double, pr double, orog double"


@pytest.fixture
def table(spark):
    rows = [(r, t, c, 280.0 + c, (float("nan") if c == 1 else 0.1), 5.0 * c)
            for r in ("b", "a") for t in T for c in range(3)]
    return spark.createDataFrame(rows, SCHEMA)


def test_select_rename_drop(table):
    keys = ["run_id", "time", "cell"]
    assert V.select_variables(table, keys, ["pr", "nope"]).columns == keys + ["pr"]
    assert V.select_variables(table, keys, None).columns == table.columns
    renamed = V.rename_mapping(table, {"tas": "t2m", "cell": "cell"})
    assert renamed.columns == ["run_id", "time", "cell", "t2m", "pr", "orog"]
    assert "orog" not in V.drop_variables(table, ["orog", "nope"]).columns
    kept = V.drop_dimension({"surface": table, "levels": table.withColumn("level", table.cell)}, "level")
    assert list(kept) == ["surface"]


def test_select_by_position_and_label(table):
    second = V.select_by_position(table, "time", 1, by=["run_id"])
    assert "time" not in second.columns and second.count() == 6
    window = V.select_by_position(table, "time", slice(1, 3), by=["run_id"])
    assert sorted({r.time for r in window.collect()}) == T[1:3]
    assert V.select_by_label(table, cell=2, run_id="a").count() == 5
    assert V.select_day(table, "2020-01-20").count() == 24


def test_types_static_missing(table):
    down = V.downcast_floats(table, ["cell"])
    assert dict(down.dtypes)["tas"] == "float" and dict(down.dtypes)["cell"] == "bigint"
    static, timed = V.split_static(table, ["orog"], ["run_id", "cell"])
    assert static.count() == 6 and "orog" not in timed.columns
    assert V.drop_missing(table, "pr").count() == 20


def test_periodic_cyclic_order_first(spark, table):
    pts = spark.createDataFrame([("g", 0, 10.0), ("g", 1, 20.0)], "grid_id string, idx int, lon double")
    ext = sorted((r.idx, r.lon) for r in V.periodic_extend(pts).collect())
    assert ext == [(0, -350.0), (0, 10.0), (0, 370.0), (1, -340.0), (1, 20.0), (1, 380.0)]
    cyc = sorted(r.lon for r in V.add_cyclic_column(pts).collect())
    assert cyc == [10.0, 20.0, 370.0]
    ranks = {r.run_id: r.rank for r in V.order_datasets(table, first="b").select("run_id", "rank").distinct().collect()}
    assert ranks == {"b": 1, "a": 2}
    assert {r.time for r in V.first_step(table).collect()} == {T[0]}
    deg = V.coords_to_degrees(spark.createDataFrame([(math.pi, -math.pi / 2)], "clon double, clat double")).first()
    assert math.isclose(deg.clon, 180.0) and math.isclose(deg.clat, -90.0)

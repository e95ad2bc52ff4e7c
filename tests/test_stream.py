"""Streaming ingest: the stored table does not depend on batch split or restarts."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cellframe.model import SURFACE_VARIABLES
from cellframe.operators import clean
from cellframe.streaming import ingest

T0 = dt.datetime(2020, 1, 20)


def deliveries(spark):
    # Made up for the test: corrections, redeliveries, a conflict and off-grid cells.
    base = spark.range(0, 600).select(
        F.lit("run-a").alias("run_id"), F.lit(1).alias("zoom"),
        (F.lit(T0) + F.make_interval(hours=(F.col("id") % 5).cast("int"))).alias("time"),
        (F.col("id") % 50 - 1).alias("value"),
        *[(F.col("id") * 0.5 + i).cast("float").alias(v) for i, v in enumerate(SURFACE_VARIABLES)],
        (F.lit(T0) + F.make_interval(mins=(F.col("id") % 97).cast("int"))).alias("received_at"),
        F.lit("file").alias("source_file"))
    return base.withColumn("time", F.col("time").cast("timestamp_ntz")).withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz"))


def land(df, folder, parts):
    df.repartitionByRange(parts, "received_at").write.parquet(folder)


def test_split_and_restart_independence(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    raw = deliveries(spark)
    want = clean.current_surface(raw, keep=["received_at"]).drop("zoom")
    results = []
    for parts, per_batch, compacted in ((1, None, True), (6, 1, False), (6, 4, True)):
        landing = os.path.join(root, f"landing-{parts}-{per_batch}")
        land(raw, landing, parts)
        table = os.path.join(root, f"table-{parts}-{per_batch}")
        ckpt = os.path.join(root, f"ckpt-{parts}-{per_batch}")
        ingest.run_ingest(spark, landing, table, ckpt, files_per_batch=per_batch)
        # A second run with the same checkpoint finds nothing new and changes nothing.
        ingest.run_ingest(spark, landing, table, ckpt, files_per_batch=per_batch)
        results.append(ingest.current_table(spark, table))
        if compacted:
            ingest.compact(spark, table)
            ingest.compact(spark, table)  # finds nothing new
            results.append(ingest.current_table(spark, table))
    cols = ["run_id", "time", "cell", *SURFACE_VARIABLES, "received_at"]
    expected = sorted(map(tuple, want.select(*cols).collect()))
    for got in results:
        assert sorted(map(tuple, got.select(*cols).collect())) == expected


def test_deliveries_after_a_compaction_and_a_replayed_batch(spark):
    """A batch that comes twice, as after a restart, changes nothing; later corrections reach compacted days."""
    table, raw = tempfile.mkdtemp(prefix="stream-test-"), deliveries(spark)
    early = F.minute("received_at") < 40
    ingest.append_batch(raw.filter(early), 0, table)
    ingest.append_batch(raw.filter(early), 0, table)
    ingest.compact(spark, table)
    ingest.append_batch(raw.filter(~early), 1, table)
    cols = ["run_id", "time", "cell", *SURFACE_VARIABLES, "received_at"]
    want = sorted(map(tuple, clean.current_surface(raw, keep=["received_at"]).select(*cols).collect()))
    assert sorted(map(tuple, ingest.current_table(spark, table).select(*cols).collect())) == want
    ingest.compact(spark, table)
    assert sorted(map(tuple, ingest.current_table(spark, table).select(*cols).collect())) == want
    assert spark.read.parquet(f"{table}/quarantine").count() == raw.filter("value < 0 or value >= 48").count()


def test_a_compacted_table_is_read_without_a_shuffle(spark, capsys):
    table, raw = tempfile.mkdtemp(prefix="stream-test-"), deliveries(spark)
    ingest.append_batch(raw, 0, table)
    ingest.current_table(spark, table).explain()
    assert "Exchange" in capsys.readouterr().out
    ingest.compact(spark, table)
    ingest.current_table(spark, table).explain()
    assert "Exchange" not in capsys.readouterr().out

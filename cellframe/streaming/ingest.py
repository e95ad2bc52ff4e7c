"""Incremental ingest of raw surface deliveries with Structured Streaming.

Raw files land in a folder; a file stream picks them up.  Each micro-batch appends what it brings:

* off-grid rows go to a quarantine table, one folder per batch;
* of each key's other rows the latest deliveries go to a table of changes, one folder per batch.

Readers take the latest delivery of each key over all changes; keys whose latest rows differ are in conflict until a
later delivery clears them.  So a batch writes in proportion to its own size, and the result does not depend on how
arrivals are split into batches.  A batch replayed after a restart (the checkpoint records progress) writes its own
folders anew.  :func:`compact` merges the changes into day blocks now and then, which makes reading cheaper but
changes no result: the blocks note which keys are in conflict, so they are read without comparing rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellframe.model import SURFACE_VARIABLES
from cellframe.operators import clean
from cellframe.sinks import blocks

KEY = ["run_id", "time", "cell"]
SOURCE_COLUMNS = ["run_id", "zoom", "time", "value", *SURFACE_VARIABLES, "received_at", "source_file"]
PAYLOAD = ["zoom", *SURFACE_VARIABLES, "source_file"]


def latest_deliveries(rows: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """The distinct rows of each key's latest delivery: one, or several if they are in conflict."""
    delivered = F.max("received_at").over(Window.partitionBy(*key))
    return (rows.withColumn("_latest", delivered).filter(F.col("received_at") == F.col("_latest")).drop("_latest")
            .dropDuplicates([*key, "received_at", *PAYLOAD]))


def append_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Append one micro-batch's rows to the changes of ``table_dir``, and its off-grid rows to the quarantine."""
    ok = clean.in_grid(batch)
    latest = latest_deliveries(batch.filter(ok).withColumnRenamed("value", "cell"))
    for rows, name in ((batch.filter(~ok).withColumn("reason", F.lit("cell_out_of_range")), "quarantine"), (latest, "changes")):
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option("compression", "zstd")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{table_dir}/{name}"))


def _changes(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The changes that no compaction has merged yet."""
    try:
        changes = spark.read.parquet(f"{table_dir}/changes")
    except AnalysisException:
        return None
    return changes.filter(F.col("batch_id") > blocks.through(spark, table_dir))


def compact(spark: SparkSession, table_dir: str) -> None:
    """Merge all changes into the table's day blocks; only days with changes are rewritten.

    A compaction that stops half way leaves the table as it was.
    """
    changes = _changes(spark, table_dir)
    reached = changes and changes.agg(F.max("batch_id")).first()[0]
    if reached is None:
        return
    new = changes.filter(F.col("batch_id") <= reached).drop("batch_id").withColumn("day", F.to_date("time"))
    old = blocks.read_blocks(spark, table_dir, [r[0] for r in new.select("day").distinct().collect()])
    key = ["_block", *KEY]

    def merge(rows: DataFrame) -> DataFrame:
        return latest_deliveries(rows, key).withColumn("conflict", F.count("*").over(Window.partitionBy(*key)) > 1)

    blocks.replace_blocks(new if old is None else old.drop("conflict").unionByName(new), table_dir, "day", KEY, reached=reached, merge=merge)


def run_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
               files_per_batch: int | None = None, schema: str | None = None) -> None:
    """Process every file that has landed so far, then stop (``availableNow``).

    Progress lives in ``checkpoint_dir``: running again later picks up only
    files that arrived since, and a run stopped half way resumes without
    losing or repeating a batch.
    """
    if schema is None:
        schema = spark.read.parquet(landing_dir).select(*SOURCE_COLUMNS).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir).select(*SOURCE_COLUMNS)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: append_batch(df, bid, table_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested current rows: conflicting keys left out, NaN as NULL."""
    merged, changes = blocks.read_blocks(spark, table_dir), _changes(spark, table_dir)
    if merged is not None and (changes is None or changes.isEmpty()):
        rows = merged.filter(~F.col("conflict"))
    else:
        parts = [part.select(*KEY, "received_at", *PAYLOAD) for part in (merged, changes) if part is not None]
        if not parts:
            raise ValueError(f"nothing has been ingested into {table_dir}")
        rows = clean.latest_unique(parts[0] if len(parts) == 1 else parts[0].union(parts[1]), KEY, "received_at")
    return rows.select(*KEY, *[clean.null_if_nan(v) for v in SURFACE_VARIABLES], "received_at")

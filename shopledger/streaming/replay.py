"""Replay a stored event table as files arriving over time.

A stream reads a landing folder; this module lays the table out by arrival slot
(one Spark write, partitioned by slot) and then hands slots to the landing
folder one at a time, oldest first, so a streaming query sees the rows in the
order and grouping in which they were received. It is how a backfill or a test
drives a streaming job from a table that already holds every event.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def arrival_slot(col: str, slot_seconds: int) -> F.Column:
    """Whole slots of ``slot_seconds`` since the epoch of a timestamp column."""
    return F.floor(F.unix_micros(col) / F.lit(slot_seconds * 1_000_000)).cast("long")


def stage_by_arrival(ticks: DataFrame, staging_dir: str, arrival_col: str = "received_at", slot_seconds: int = 3600) -> list[int]:
    """Write ``ticks`` partitioned by arrival slot; return the slots in order.

    Events are brought together by slot first, so that a slot has one file, however many
    files the table has; Spark spreads a slot that is too large for one task over several.
    """
    staged = ticks.withColumn("_slot", arrival_slot(arrival_col, slot_seconds))
    staged.hint("rebalance", F.col("_slot")).write.mode("overwrite").partitionBy("_slot").parquet(staging_dir)
    return sorted(r[0] for r in staged.select("_slot").distinct().collect())


def deliver_slot(spark: SparkSession, staging_dir: str, landing_dir: str, slot: int) -> None:
    """Hand one staged slot's rows to the landing folder.

    A slot's only file is moved, which takes one step. Those of a larger slot could land in
    two micro-batches if moved one by one, so their rows are appended by one write.
    """
    staged = os.path.join(staging_dir, f"_slot={slot}")
    path = spark._jvm.org.apache.hadoop.fs.Path
    system = path(staged).getFileSystem(spark._jsc.hadoopConfiguration())
    files = [f.getPath() for f in system.listStatus(path(staged))]
    system.mkdirs(path(landing_dir))
    if len(files) != 1:
        spark.read.parquet(staged).write.mode("append").parquet(landing_dir)
    elif not system.rename(files[0], path(landing_dir, f"slot-{slot}-{files[0].getName()}")):
        raise OSError(f"cannot move {files[0]} to {landing_dir}")

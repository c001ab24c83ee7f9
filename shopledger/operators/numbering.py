"""Gap-free row numbering without a single-partition window.

``Window.orderBy`` without ``partitionBy`` moves the whole table into one task. Here
the table is range-partitioned on the ordering columns and sorted within each
partition; a row's number is its position inside its partition plus the number
of rows in all earlier partitions. The per-partition counts form a table with one
row per partition, which is the only thing ranked globally.

The range-partitioned frame is checkpointed to the shared folder first, so the
counts and the positions come from the same, fixed partitioning even if a task
is re-run on another executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.sources.workspace import materialise, shared_root


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "seq_id",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, ... without gaps in the order given by ``order``.

    ``order`` must be a total order over the rows (end it with a unique key) for
    the numbering to be reproducible.
    """
    spark = df.sparkSession
    shared_root(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # One range per shuffle partition (the setting a cluster sizes to its data),
    # unless the caller asks for another number.
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    # Position inside the partition: monotonically_increasing_id counts rows of a
    # partition consecutively from (partition index << 33).
    placed = placed.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)).drop("_mono")
    placed = materialise(placed)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = placed.join(F.broadcast(offsets), "_part", "inner")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long")).drop(
        "_part", "_pos", "_offset"
    )


def renumber_within(df: DataFrame, group: str, order: Sequence[Column | str], name: str) -> DataFrame:
    """Number rows 1, 2, ... within each ``group`` in ``order`` (small groups, e.g. an order's lines)."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))

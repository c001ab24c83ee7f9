"""Keep a curated order-line table current by merging return events day by day.

Layout under the table folder:

* ``base``    the priced lines with no event applied, written once;
* ``deltas``  one partition per merged UTC day of ``reported_at``: for each line
  touched that day, its latest usable event of the day (units, date and the
  event's ordering key), plus one marker row so that a day without usable events
  is still recorded as merged.

Merging a day is an upsert by line_id: the current table is ``base`` with each
line's latest usable event over all merged days (ties by return_id). The pending
events are checked against ``base`` once and stored by report day; then each day
is one commit that reads only its own events. Re-merging a day rewrites its
partition (idempotent), and a stopped run resumes with the first day that has no
partition yet. The newest merged day stays open: events can still be reported on
it, so every run merges it again until a later day exists.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions import utc_day_number
from shopledger.operators.pricing import apply_chosen_returns, event_order_key, price_lines
from shopledger.sources.workspace import run_folder

TABLE_COLUMNS = [
    "line_id",
    "order_id",
    "quantity",
    "net_amount",
    "is_returned",
    "return_quantity",
    "refund_amount",
    "return_date",
]


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet dataset; any other trouble with the storage is raised."""
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def initialise(spark: SparkSession, lines: DataFrame, products: DataFrame, table_dir: str) -> None:
    """Write the base table once: every line priced, no return applied.

    ``base-complete`` is written after it, so a run that stopped halfway starts it anew.
    """
    complete = os.path.join(table_dir, "base-complete")
    if _exists(spark, complete):
        return
    priced = price_lines(lines.select("line_id", "order_id", "product_id", "quantity", "price_factor", "discount_pct"), products)
    base = os.path.join(table_dir, "base")
    priced.select("line_id", "order_id", "quantity", "net_amount").write.mode("overwrite").parquet(base)
    spark.range(1).write.mode("overwrite").parquet(complete)


def merged_days(spark: SparkSession, table_dir: str) -> set[int]:
    """Days already merged (one partition each; a small set of day numbers)."""
    deltas = os.path.join(table_dir, "deltas")
    if not _exists(spark, deltas):
        return set()
    return {r[0] for r in spark.read.parquet(deltas).select("day").distinct().collect()}


def pending_days(events: DataFrame, done: set[int]) -> list[int]:
    """Days with events that are not merged yet or still open, in day order (one number per day)."""
    days = [r[0] for r in events.select(utc_day_number("reported_at").alias("d")).distinct().collect()]
    closed = done - {max(done, default=None)}
    return sorted(d for d in days if d is not None and d not in closed)


def merge_days(spark: SparkSession, events: DataFrame, table_dir: str, days: list[int]) -> None:
    """Merge the given days' events into the table, each day in a commit of its own."""
    if not days:
        return
    base = spark.read.parquet(os.path.join(table_dir, "base")).select("line_id", "quantity")
    batch = (
        events.withColumn("day", utc_day_number("reported_at"))
        .where(F.col("day").isin(days))
        .select("day", "line_id", "return_id", "return_quantity", "return_date", "reported_at")
    )
    usable = batch.join(base, "line_id", "inner").where(
        (F.col("return_quantity") >= 1) & (F.col("return_quantity") <= F.col("quantity"))
    )
    key = event_order_key()
    per_line = usable.groupBy("day", "line_id").agg(
        F.max(key).alias("key"),
        F.max_by("return_quantity", key).alias("units"),
        F.max_by("return_date", key).alias("date"),
    )
    markers = spark.createDataFrame([(d,) for d in days], "day long").select(
        "day",
        F.lit(None).cast("long").alias("line_id"),
        F.lit(None).cast("decimal(38,0)").alias("key"),
        F.lit(None).cast("int").alias("units"),
        F.lit(None).cast("date").alias("date"),
    )
    checked = run_folder(spark, "checked-returns")
    # Small days come whole to one task, and a day with very many events is split among several.
    per_line.unionByName(markers).hint("rebalance", "day").write.partitionBy("day").parquet(checked)
    for day in days:
        own = spark.read.schema(markers.drop("day").schema).parquet(os.path.join(checked, f"day={day}"))
        own.write.mode("overwrite").parquet(os.path.join(table_dir, "deltas", f"day={day}"))


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The curated lines with every merged day applied."""
    base = spark.read.parquet(os.path.join(table_dir, "base"))
    deltas_path = os.path.join(table_dir, "deltas")
    if _exists(spark, deltas_path):
        chosen = (
            spark.read.parquet(deltas_path)
            .where(F.col("line_id").isNotNull())
            .groupBy("line_id")
            .agg(F.max_by("units", "key").alias("_rq"), F.max_by("date", "key").alias("_rd"))
        )
    else:
        chosen = spark.createDataFrame([], "line_id long, _rq int, _rd date")
    return apply_chosen_returns(base, chosen).select(*TABLE_COLUMNS)


def merge_return_events(
    spark: SparkSession,
    lines: DataFrame,
    products: DataFrame,
    events: DataFrame,
    table_dir: str,
    max_days: int | None = None,
) -> DataFrame:
    """Merge pending days of return events, oldest first, and return the current table.

    ``max_days`` stops after that many new days (a later call resumes).
    """
    initialise(spark, lines, products, table_dir)
    done = merged_days(spark, table_dir)
    todo = pending_days(events, done)
    if max_days is not None:
        todo = todo[: max_days + len(done.intersection(todo))]
    merge_days(spark, events, table_dir, todo)
    return current_table(spark, table_dir)

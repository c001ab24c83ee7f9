"""Margin reports kept current as returns and their corrections arrive, day by day.

Layout under the report folder:

* ``city_segment`` and ``category_country``  the exact sums behind each report. ``day=0``
  holds all groups as they are without any return; ``day=N`` (days since 1970) the groups
  that had return events on that day, with their sums after it. The newest row of each
  group is the current report;
* ``merged``  one partition per merged day, written after both reports.

A refresh looks only at lines with new events and adds what their refunds changed to the
stored sums, so lines, orders and customers are not added up again. A stopped refresh
leaves its days unmerged, and the next one replaces what it wrote. The newest merged day
stays open, since more events may be reported on it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.functions import utc_day_number
from shopledger.operators import margins as M
from shopledger.operators.refunds import refund_history
from shopledger.plans.merging import _exists, pending_days
from shopledger.sources.workspace import materialise

REPORTS = {
    "city_segment": ("shipping_country", "shipping_city", "segment"),
    "category_country": ("shipping_country", "product_category"),
}
SUMS = [*M.MEASURES, "refunds_known", "line_count"]
LINE_COLUMNS = ["line_id", "order_id", "customer_id", "product_id", "quantity", "price_factor", "discount_pct"]


def _write(rows: DataFrame, path: str) -> None:
    """Replace the partitions of the days in ``rows`` and leave the others."""
    rows.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def _exact(totals: DataFrame, *more: str) -> DataFrame:
    """Sums wide enough to be added to later ones."""
    kinds = {c: "decimal(38,3)" for c in M.MEASURES if c != "returned_int"}
    return totals.select(*more, *[F.col(c).cast(kinds.get(c, "long")).alias(c) for c in SUMS])


def stored_sums(spark: SparkSession, folder: str, report: str, before: int | None = None) -> DataFrame:
    """The newest sums of every group of a report, optionally as they were before a day."""
    rows = spark.read.parquet(os.path.join(folder, report))
    rows = rows if before is None else rows.where(F.col("day") < before)
    keys = REPORTS[report]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*SUMS), "day").alias("_s")).select(*keys, "_s.*")


def _published(sums: DataFrame) -> DataFrame:
    """A group whose refunds are all unknown has no total refund."""
    return sums.withColumn("refund_amount", F.when(F.col("refunds_known") > 0, F.col("refund_amount")))


def city_segment_report(spark: SparkSession, folder: str) -> DataFrame:
    """``city_segment_metrics`` over all merged days."""
    return M.city_segment_metrics(_published(stored_sums(spark, folder, "city_segment")))


def category_country_report(spark: SparkSession, folder: str) -> DataFrame:
    """``category_country_metrics`` over all merged days."""
    return M.category_country_metrics(_published(stored_sums(spark, folder, "category_country")))


def changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the category report that each merged day changed, with their new values."""
    rows = spark.read.parquet(os.path.join(folder, "category_country")).where("changed and day > 0")
    found = rows.withColumn("merge_day", F.date_from_unix_date(F.col("day").cast("int")))
    return M.category_country_metrics(found, "merge_day")


def _changes(tables: dict[str, DataFrame], events: DataFrame, days: list[int]) -> DataFrame:
    """What the events of ``days`` change, per line and day, with the columns both reports group by."""
    new = events.where(utc_day_number("reported_at") >= days[0]).select("line_id").distinct()
    known = events.where(utc_day_number("reported_at") <= days[-1]).join(new, "line_id", "left_semi")
    history = refund_history(tables["order_lines"].select(*LINE_COLUMNS), tables["product_catalog"], known).where(F.col("day") >= days[0])
    placed = (
        history.join(tables["order_headers"].select("order_id", "shipping_country", "shipping_city"), "order_id")
        .join(tables["product_catalog"].select("product_id", F.col("category").alias("product_category")), "product_id", "left")
    )
    change, none = F.col("refund_change"), F.lit(0)
    lost = F.when(change.isNull(), -F.col("newly_returned")).otherwise(none)
    sums = {"refund_amount": change, "revenue_after_returns": -change, "margin_estimate": -change, "returned_int": F.col("newly_returned"), "refunds_known": lost}
    return M.with_segment(placed, tables["shoppers"]).select(
        "day", "shipping_country", "shipping_city", "segment", "product_category",
        *[sums.get(c, F.lit(None) if c in ("net_amount", "cost_estimate") else none).alias(c) for c in SUMS],
    )


def _start(tables: dict[str, DataFrame], events: DataFrame, folder: str) -> None:
    """Store both reports as they are without any event."""
    headers = M.with_buyer(tables["order_headers"], tables["shoppers"])
    lines = M.order_line_margins(tables["order_lines"], headers, tables["product_catalog"], events.where("false"))
    totals = materialise(M.margin_totals(lines, tables["shoppers"]))
    for report, keys in REPORTS.items():
        sums = M.summed(totals, *keys).withColumn("refunds_known", F.col("line_count"))
        _write(_exact(sums, *keys).withColumns({"changed": F.lit(True), "day": F.lit(0).cast("long")}), os.path.join(folder, report))


def refresh_margin_reports(tables: dict[str, DataFrame], events: DataFrame, folder: str, max_days: int | None = None) -> None:
    """Merge the days of ``events`` that are new since the last refresh into both stored reports.

    ``tables`` holds order_lines, order_headers, shoppers and product_catalog by name.
    ``max_days`` stops after that many new days; a later call goes on from there.
    """
    spark = events.sparkSession
    merged = os.path.join(folder, "merged")

    def mark(days: list[int]) -> None:
        _write(spark.createDataFrame([(d, d) for d in days], "number long, day long"), merged)

    if not _exists(spark, merged):
        _start(tables, events, folder)
        mark([0])
    done = {r[0] for r in spark.read.parquet(merged).select("number").collect()}
    days = pending_days(events, done)
    days = days if max_days is None else days[: max_days + len(done.intersection(days))]
    if not days:
        return
    changes = materialise(_changes(tables, events, days))
    for report, keys in REPORTS.items():
        touched = changes.groupBy("day", *keys).agg(*[F.sum(c).alias(c) for c in SUMS])
        moved = F.coalesce(F.col("revenue_after_returns") != 0, F.lit(False)) | (F.col("returned_int") != 0)
        touched = _exact(touched.withColumn("changed", moved), "day", *keys, "changed")
        before = stored_sums(spark, folder, report, before=days[0]).join(touched.select(*keys).distinct().toDF(*(f"_{k}" for k in keys)), _same(keys), "left_semi")
        rows = before.withColumns({"day": F.lit(0).cast("long"), "changed": F.lit(False)}).unionByName(touched)
        so_far = Window.partitionBy(*keys).orderBy("day")
        rows = materialise(rows.select("day", "changed", *keys, *[F.sum(c).over(so_far).alias(c) for c in SUMS]).where("day > 0"))
        _write(_exact(rows, *keys, "changed", "day"), os.path.join(folder, report))
    mark(days)


def _same(keys: tuple[str, ...]):
    """Null-safe equality of ``keys`` with columns of the same names behind an underscore."""
    match = F.lit(True)
    for k in keys:
        match &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    return match

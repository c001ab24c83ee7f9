"""How refunds develop while return events and their corrections arrive day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import utc_day_number
from shopledger.functions.money import as_count, exact_sum, money
from shopledger.operators.pricing import event_order_key, price_lines


def refund_history(lines: DataFrame, products: DataFrame, events: DataFrame) -> DataFrame:
    """One row per line and UTC day on which usable events for it were reported.

    Of all events up to the end of a day, the one reported last decides the line's
    refund, so the last one of each day is all that matters. Adds to the line's own
    columns ``day`` (days since 1970), ``refund_change`` (after the day less before it,
    null for a line without an amount) and ``newly_returned`` (1 on the first such day).
    """
    key = event_order_key()
    latest = (
        events.where("return_quantity >= 1")
        .groupBy("line_id", utc_day_number("reported_at").alias("day"), "return_quantity")
        .agg(F.max(key).alias("key"))
    )
    usable = latest.join(lines, "line_id").where("return_quantity <= quantity")
    last = usable.groupBy("line_id", "day").agg(
        F.max_by("return_quantity", "key").alias("units"), *[F.first(c).alias(c) for c in lines.columns if c != "line_id"]
    )
    priced = price_lines(last, products)
    refund = money(F.col("net_amount") * as_count(F.col("units")) / as_count(F.col("quantity")))
    days = Window.partitionBy("line_id").orderBy("day")
    before = F.lag("refund").over(days)
    first = F.row_number().over(days) == 1
    return priced.withColumn("refund", refund).select(
        *lines.columns,
        "day",
        (F.col("refund") - F.when(first, F.lit(0).cast("decimal(18,2)")).otherwise(before)).alias("refund_change"),
        first.cast("int").alias("newly_returned"),
    )


def refund_change_by_day(lines: DataFrame, products: DataFrame, events: DataFrame) -> DataFrame:
    """Per UTC day with reported events: lines whose refund changed, and by how much in all."""
    needed = lines.select("line_id", "product_id", "quantity", "price_factor", "discount_pct")
    changed = refund_history(needed, products, events).where("refund_change <> 0")
    moved = changed.groupBy("day").agg(F.count(F.lit(1)).alias("changed_lines"), exact_sum(F.col("refund_change")).alias("refund_change"))
    days = events.select(utc_day_number("reported_at").alias("day")).distinct()
    return days.join(moved, "day", "left").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("merge_day"),
        F.coalesce("changed_lines", F.lit(0)).cast("long").alias("changed_lines"),
        F.coalesce("refund_change", F.lit(0)).cast("decimal(28,2)").alias("refund_change"),
    )

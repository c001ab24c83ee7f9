"""Refunds still to come on orders placed so far, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import exact_sum
from shopledger.operators.pricing import price_lines
from shopledger.operators.refunds import refund_history
from shopledger.sources.workspace import materialise


def month_number(day: Column) -> Column:
    """Months since year 0, so that months can be subtracted."""
    return F.year(day) * 12 + F.month(day) - 1


def refund_development(lines: DataFrame, products: DataFrame, events: DataFrame) -> DataFrame:
    """Per month of sale (``sold``) and months passed since (``age``): net sales and the change of refunds.

    Sales stand at age 0. An event reported before its line was sold counts at age 0 too.
    The result has at most one row per pair of months, however many lines there are.
    """
    needed = lines.select("line_id", "product_id", "quantity", "price_factor", "discount_pct", "order_date")
    zero = F.lit(0).cast("decimal(28,2)")
    sales = price_lines(needed, products).select(
        month_number(F.col("order_date")).alias("sold"), F.lit(0).alias("age"), F.col("net_amount").cast("decimal(28,2)").alias("sales"), zero.alias("refund")
    )
    reported = month_number(F.date_from_unix_date(F.col("day").cast("int")))
    refunds = refund_history(needed, products, events).select(
        month_number(F.col("order_date")).alias("sold"),
        F.greatest(F.lit(0), reported - month_number(F.col("order_date"))).alias("age"),
        zero.alias("sales"),
        F.col("refund_change").cast("decimal(28,2)").alias("refund"),
    )
    sums = [F.coalesce(exact_sum(F.col(c)), zero).cast("decimal(28,2)").alias(c) for c in ("sales", "refund")]
    return sales.unionByName(refunds).groupBy("sold", "age").agg(*sums)


def refund_reserve(lines: DataFrame, products: DataFrame, events: DataFrame) -> DataFrame:
    """Per month end: refunds known by then, those that came later, and a forecast of these.

    The forecast uses only what was sold and reported by the month end. For each age, the
    refunds that sales of that age or older brought at it, as a share of these sales, are
    expected from all younger sales as well.
    """
    cells = materialise(refund_development(lines, products, events))
    months = cells.agg(F.min("sold").alias("first"), F.max("sold").alias("last")).where("first IS NOT NULL")
    ends = months.select(F.explode(F.sequence("first", "last")).alias("month"))
    by_then = F.col("sold") + F.col("age") <= F.col("month")
    sold = ends.join(cells, F.col("sold") <= F.col("month"))
    none = F.lit(0).cast("decimal(28,2)")
    totals = sold.groupBy("month").agg(
        F.sum(F.when(by_then, F.col("refund")).otherwise(none)).cast("decimal(28,2)").alias("refunds_known"),
        F.sum(F.when(by_then, none).otherwise(F.col("refund"))).cast("decimal(28,2)").alias("refunds_to_come"),
    )
    at_age = sold.where(by_then & (F.col("age") > 0)).groupBy("month", "age").agg(F.sum("refund").cast("double").alias("refund"))
    sales = cells.where("age = 0").select("sold", F.col("sales").cast("double").alias("sales"))
    reached = F.col("sold") + F.col("age") <= F.col("month")
    expected = (
        at_age.join(sales, F.col("sold") <= F.col("month"))
        .groupBy("month", "age")
        .agg(F.first("refund").alias("refund"), F.sum(F.when(reached, F.col("sales"))).alias("old"), F.sum(F.when(~reached, F.col("sales"))).alias("young"))
        .groupBy("month")
        .agg(F.sum(F.try_divide(F.col("refund") * F.col("young"), F.col("old"))).alias("forecast"))
    )
    month_end = F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)))
    return totals.join(expected, "month", "left").select(
        month_end.alias("month_end"), "refunds_known", "refunds_to_come", F.round(F.coalesce("forecast", F.lit(0.0)), 2).alias("forecast_to_come")
    )

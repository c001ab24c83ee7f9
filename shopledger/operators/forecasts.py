"""Daily demand per category, forecast by weekday and checked against the last four weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.sources.workspace import materialise

#: Days that a forecast covers, and the numbers of past weeks that it may average.
HORIZON, WEEKS = 28, (1, 2, 4, 8, 13, 26)


def daily_demand(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per ``category`` of the product and ``day``; unknown products have no category."""
    sold = lines.where("quantity >= 1").groupBy("product_id", F.col("order_date").alias("day")).agg(F.sum("quantity").alias("units"))
    return sold.join(products.select("product_id", "category"), "product_id", "left").groupBy("category", "day").agg(F.sum("units").alias("units"))


def calendar(daily: DataFrame, after: date) -> DataFrame:
    """Every category on each of the ``HORIZON`` days that follow ``after``, with its demand (0 on days without)."""
    days = F.explode(F.sequence(F.lit(after + timedelta(days=1)), F.lit(after + timedelta(days=HORIZON)))).alias("day")
    grid = daily.select("category").distinct().select("category", days)
    sold = daily.toDF("_category", "_day", "units")
    return grid.join(sold, F.col("category").eqNullSafe(F.col("_category")) & (F.col("day") == F.col("_day")), "left").select(
        "category", "day", F.coalesce("units", F.lit(0)).cast("long").alias("units")
    )


def weekday_means(days: DataFrame, daily: DataFrame, last: date) -> DataFrame:
    """For each row of ``days``, the mean demand on its weekday over the past 1, 2, 4 ... ``weeks`` up to ``last``."""
    age = F.datediff(F.lit(last), "day")
    weekday = F.dayofweek("day")
    weeks = F.explode(F.array(*map(F.lit, WEEKS))).alias("weeks")
    means = (
        daily.select("category", weekday.alias("weekday"), age.alias("age"), "units", weeks)
        .where((F.col("age") >= 0) & (F.col("age") < 7 * F.col("weeks")))
        .groupBy(F.col("category").alias("_category"), F.col("weekday").alias("_weekday"), F.col("weeks").alias("_weeks"))
        .agg((F.sum("units") / F.first("weeks")).alias("mean"))
    )
    same = F.col("category").eqNullSafe(F.col("_category")) & (F.dayofweek("day") == F.col("_weekday")) & (F.col("weeks") == F.col("_weeks"))
    return days.select("*", weeks).join(means, same, "left").select(*days.columns, "weeks", F.coalesce("mean", F.lit(0.0)).alias("mean"))


def forecast(daily: DataFrame, last: date) -> DataFrame:
    """Demand expected on the ``HORIZON`` days after ``last``: ``category``, ``day``, ``units``, ``forecast_units``.

    Only the demand up to ``last`` is used. The number of weeks to average is the one
    that would have been closest over the days just before, judged from still earlier ones.
    """
    before = last - timedelta(days=HORIZON)
    tried = weekday_means(calendar(daily, before), daily, before)
    best = tried.groupBy("weeks").agg(F.sum(F.abs(F.col("mean") - F.col("units"))).alias("miss")).orderBy("miss", F.desc("weeks")).first()
    return weekday_means(calendar(daily, last), daily, last).where(F.col("weeks") == best["weeks"]).select(
        "category", "day", "units", F.col("mean").alias("forecast_units")
    )


def demand_forecast(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Forecast for the four weeks after the last order date, and for the four before as a check.

    Each forecast sees only what was sold before its first day. ``units`` is null in the future.
    """
    daily = materialise(daily_demand(lines, products))
    last = lines.agg(F.max("order_date")).first()[0]
    if last is None or daily.isEmpty():
        return daily.select("category", "day", F.col("units").cast("long"), F.lit(0.0).alias("forecast_units"))
    check, ahead = forecast(daily, last - timedelta(days=HORIZON)), forecast(daily, last)
    return check.unionByName(ahead.withColumn("units", F.lit(None).cast("long")))

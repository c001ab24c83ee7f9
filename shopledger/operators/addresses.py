"""Where a customer's orders went over time: periods of equal shipping addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def address_history(headers: DataFrame, slot_seconds: int = 3600) -> DataFrame:
    """One row per period in which a customer's orders went to the same address.

    Orders without a customer, country or city take no part; the country's case and
    outer spaces make no difference. An account may place a large share of all orders,
    so they are never sorted in one task: periods are found per customer and slot of
    ``slot_seconds``, one row per slot tells whether its first period continues the one
    before, and the pieces of a period are then added up.
    """
    country, city = F.upper(F.trim("shipping_country")), F.trim("shipping_city")
    orders = headers.where("customer_id is not null and shipping_country is not null and shipping_city is not null").select(
        "customer_id",
        F.struct(country.alias("country"), city.alias("city")).alias("address"),
        "created_at",
        "order_id",
        F.floor(F.unix_micros("created_at") / F.lit(slot_seconds * 1_000_000)).alias("slot"),
    )
    inside = Window.partitionBy("customer_id", "slot").orderBy("created_at", "order_id")
    moved = F.coalesce(F.col("address") != F.lag("address").over(inside), F.lit(True))
    pieces = (
        orders.withColumn("moved", moved.cast("long"))
        .withColumn("piece", F.sum("moved").over(inside))
        .groupBy("customer_id", "slot", "piece")
        .agg(F.min("created_at").alias("start"), F.first("address").alias("address"), F.count(F.lit(1)).alias("orders"))
    )
    slots = pieces.groupBy("customer_id", "slot").agg(
        F.max("piece").alias("pieces"),
        F.min_by("address", "piece").alias("first"),
        F.max_by("address", "piece").alias("last"),
        F.min("start").alias("first_start"),
        F.min(F.when(F.col("piece") == 2, F.col("start"))).alias("second_start"),
    )
    ahead = Window.partitionBy("customer_id").orderBy("slot")
    goes_on = F.coalesce(F.col("first") == F.lag("last").over(ahead), F.lit(False))
    slots = slots.withColumn("goes_on", goes_on.cast("long"))
    # Periods counted before the slot, and the start of the first period that begins after it.
    earlier = F.sum(F.col("pieces") - F.col("goes_on")).over(ahead.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("goes_on") == 0, F.col("first_start")).otherwise(F.col("second_start"))
    behind = Window.partitionBy("customer_id").orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(
        "customer_id", "slot", "pieces", (F.coalesce(earlier, F.lit(0)) - F.col("goes_on")).alias("before"), F.min(begins).over(behind).alias("later")
    )
    following = F.lead("start").over(Window.partitionBy("customer_id", "slot").orderBy("piece"))
    return (
        pieces.withColumn("next", following)
        .join(slots, ["customer_id", "slot"])
        .groupBy("customer_id", (F.col("before") + F.col("piece")).cast("int").alias("period_number"))
        .agg(
            F.first("address").alias("address"),
            F.min("start").alias("valid_from"),
            F.max(F.coalesce("next", "later")).alias("valid_to"),
            F.sum("orders").alias("order_count"),
        )
        .select("customer_id", "period_number", "address.country", "address.city", "valid_from", "valid_to", "order_count")
    )

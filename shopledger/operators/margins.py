"""Margin and return metrics over the star join of lines, orders, shoppers and products.

``line_margins`` builds one row per line that has an order header: the order's
shipping address, the shopper's segment, the product category, the refund-aware
revenue and an estimated cost (catalogue price times full quantity times a cost
ratio). The two reports group it by place and segment, and by place and category.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.money import DEFAULT_COST_RATIO, as_count, literal_decimal, ratio
from shopledger.operators.pricing import apply_returns_by_order, price_lines

#: What the reports add up over the lines.
MEASURES = ["net_amount", "refund_amount", "revenue_after_returns", "cost_estimate", "margin_estimate", "returned_int"]

#: What ``with_buyer`` adds to order headers.
BUYER_COLUMNS = ["buyer", "buyer_segment"]

MARGIN_COLUMNS = [
    "line_id",
    "shipping_country",
    "shipping_city",
    "segment",
    "product_category",
    "net_amount",
    "refund_amount",
    "revenue_after_returns",
    "cost_estimate",
    "margin_estimate",
    "returned_int",
]


def priced_lines_with_returns(
    lines: DataFrame, products: DataFrame, events: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Lines priced from the catalogue with the return columns applied."""
    return apply_returns_by_order(price_lines(lines, products, carry=carry), events, lines)


def line_margins(
    lines: DataFrame,
    headers: DataFrame,
    shoppers: DataFrame,
    products: DataFrame,
    events: DataFrame,
    cost_ratio: Decimal = DEFAULT_COST_RATIO,
) -> DataFrame:
    """``order_line_margins`` with the segment of each line's customer."""
    margins = order_line_margins(lines, headers, products, events, cost_ratio)
    return with_segment(margins, shoppers).select(*MARGIN_COLUMNS)


def order_line_margins(
    lines: DataFrame,
    headers: DataFrame,
    products: DataFrame,
    events: DataFrame,
    cost_ratio: Decimal = DEFAULT_COST_RATIO,
) -> DataFrame:
    """Per-line revenue after returns, estimated cost and margin, with grouping fields.

    Lines join their header (inner) and product (left); inputs are projected first
    so each join moves only the columns it needs. Arithmetic is exact; nulls
    propagate, so an unknown product has null cost and margin while its revenue
    still counts. Columns that ``with_buyer`` added to the headers are kept.
    """
    priced = priced_lines_with_returns(
        lines.select(
            "line_id", "order_id", "customer_id", "product_id", "quantity", "price_factor", "discount_pct"
        ),
        products.withColumnRenamed("category", "product_category"),
        events,
        carry=("base_price", "product_category"),
    )
    buyer = [c for c in BUYER_COLUMNS if c in headers.columns]
    orders = headers.select("order_id", "shipping_country", "shipping_city", *buyer)
    return margin_columns(priced.join(orders, "order_id", "inner"), cost_ratio, *buyer)


def with_buyer(headers: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Add ``buyer``, the customer who placed the order, and ``buyer_segment``.

    Both are null unless ``shoppers`` has that customer exactly once, so no order is repeated.
    """
    copies = F.count(F.lit(1)).over(Window.partitionBy("customer_id"))
    once = shoppers.select(F.col("customer_id").alias("buyer"), F.col("segment").alias("buyer_segment"), copies.alias("_copies"))
    return headers.join(once.where("_copies = 1").drop("_copies"), F.col("customer_id") == F.col("buyer"), "left")


def with_segment(totals: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Add the segment of ``customer_id``; null for unknown customers."""
    return totals.join(shoppers.select("customer_id", "segment"), "customer_id", "left")


def order_line_margins_from_curated(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    cost_ratio: Decimal = DEFAULT_COST_RATIO,
) -> DataFrame:
    """``order_line_margins`` from curated tables whose lines already carry amounts and returns.

    ``lines`` needs line_id, order_id, customer_id, product_id, quantity,
    net_amount, refund_amount and is_returned; the catalogue supplies base price
    and category, the order its shipping address.
    """
    catalogue = products.select("product_id", "base_price", F.col("category").alias("product_category"))
    j = (
        lines.select(
            "line_id", "order_id", "customer_id", "product_id", "quantity", "net_amount", "refund_amount", "is_returned"
        )
        .join(orders.select("order_id", "shipping_country", "shipping_city"), "order_id", "inner")
        .join(catalogue, "product_id", "left")
    )
    return margin_columns(j, cost_ratio)


def margin_columns(j: DataFrame, cost_ratio: Decimal = DEFAULT_COST_RATIO, *more: str) -> DataFrame:
    """The line margin columns, and ``more``, from a joined line table with amounts, returns and grouping fields."""
    revenue = F.col("net_amount") - F.col("refund_amount")
    cost = (F.col("base_price") * as_count(F.col("quantity")) * literal_decimal(cost_ratio)).cast(
        "decimal(24,3)"
    )
    return j.select(
        "line_id",
        "customer_id",
        "shipping_country",
        "shipping_city",
        "product_category",
        "net_amount",
        "refund_amount",
        revenue.cast("decimal(19,2)").alias("revenue_after_returns"),
        cost.alias("cost_estimate"),
        (revenue - cost).cast("decimal(25,3)").alias("margin_estimate"),
        F.when(F.col("is_returned"), F.lit(1)).otherwise(F.lit(0)).alias("returned_int"),
        *more,
    )


def _round_double(col, places: int):
    return F.round(col, places).cast("double")


def summed(margins: DataFrame, *keys: str) -> DataFrame:
    """Exact sums of the line measures per ``keys``, with ``line_count``.

    Takes line margins or sums of them over finer keys, so a report can group the
    lines by customer first and join the customer table to what is left.
    """
    lines = F.sum("line_count") if "line_count" in margins.columns else F.count(F.lit(1))
    return margins.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in MEASURES], lines.alias("line_count"))


def margin_totals(margins: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Sums per shipping country, city, segment and category, from which both reports follow.

    Lines are summed per customer to find the segment. Where the headers came from
    ``with_buyer``, that is left to lines whose customer is not their order's buyer.
    """
    place = ("shipping_country", "shipping_city", "product_category")
    if "buyer" not in margins.columns:
        return summed(with_segment(summed(margins, "customer_id", *place), shoppers), "segment", *place)
    known = F.when(F.col("customer_id") == F.col("buyer"), F.col("buyer_segment"))
    margins = margins.withColumns({"customer_id": F.nullif("customer_id", "buyer"), "buyer_segment": known})
    sums = with_segment(summed(margins, "customer_id", "buyer_segment", *place), shoppers)
    return summed(sums.withColumn("segment", F.coalesce("buyer_segment", "segment")), "segment", *place)


def city_segment_metrics(totals: DataFrame) -> DataFrame:
    """Per shipping country, city and segment: rounded money sums, counts and rates.

    ``totals`` are margins with a segment, or sums of them. Sums are exact and rounded
    half away from zero to 2 places, null when every value is null. The margin ratio
    divides the rounded totals. Sorted by revenue after returns, descending.
    """
    g = summed(totals, "shipping_country", "shipping_city", "segment").select(
        "shipping_country",
        "shipping_city",
        "segment",
        _round_double(F.col("net_amount"), 2).alias("total_net"),
        _round_double(F.col("refund_amount"), 2).alias("total_refund"),
        _round_double(F.col("revenue_after_returns"), 2).alias("total_net_after_returns"),
        _round_double(F.col("cost_estimate"), 2).alias("total_cost_estimate"),
        _round_double(F.col("margin_estimate"), 2).alias("total_margin_estimate"),
        "line_count",
        F.col("returned_int").cast("long").alias("returned_line_count"),
    )
    g = g.withColumns(
        {
            "return_rate_lines": F.round(ratio(F.col("returned_line_count"), F.col("line_count")), 4),
            "margin_pct_estimate": F.round(
                ratio(F.col("total_margin_estimate"), F.col("total_net_after_returns")), 4
            ),
        }
    )
    return g.orderBy(
        F.desc_nulls_last("total_net_after_returns"),
        F.asc_nulls_last("shipping_country"),
        F.asc_nulls_last("shipping_city"),
        F.asc_nulls_last("segment"),
    )


def category_country_metrics(totals: DataFrame, *per: str) -> DataFrame:
    """Per shipping country and product category: unrounded sums, counts and return rate.

    ``totals`` are line margins, or sums of them. With column names in ``per``, there is
    one such report for each of their values.
    """
    g = summed(totals, *per, "shipping_country", "product_category").select(
        *per,
        "shipping_country",
        "product_category",
        F.col("revenue_after_returns").cast("double").alias("total_net_after_returns"),
        F.col("margin_estimate").cast("double").alias("total_margin_estimate"),
        "line_count",
        F.col("returned_int").cast("long").alias("returned_line_count"),
    )
    g = g.withColumn("return_rate_lines", ratio(F.col("returned_line_count"), F.col("line_count")))
    return g.orderBy(
        F.desc_nulls_last("total_net_after_returns"),
        F.asc_nulls_last("shipping_country"),
        F.asc_nulls_last("product_category"),
    )

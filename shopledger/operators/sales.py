"""Sales-feed operators: revenue per sale, the per-country report and revenue rankings.

The sales feed is a simple table of sales with a floating-point price. Revenue is
``price * quantity``; the report keeps non-positive revenue, the rankings keep
only positive revenue, and the two are deliberately separate queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions import month_start
from shopledger.operators.joins import validated_left_join
from shopledger.operators.ranking import top_k

SALE_COLUMNS = ["order_id", "customer_id", "price", "quantity", "product", "order_date"]


def with_revenue(sales: DataFrame) -> DataFrame:
    """Add ``revenue = price * quantity`` (null when either is null)."""
    return sales.withColumn("revenue", F.col("price") * F.col("quantity").cast("double"))


def positive_revenue(sales: DataFrame) -> DataFrame:
    """Sales with revenue above zero; zero, negative and null revenue drop out."""
    return with_revenue(sales).where(F.col("revenue") > 0)


def sales_with_country(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every sale, left-matched to its shopper's country, with its revenue."""
    countries = shoppers.select("customer_id", "country")
    j = sales.join(countries, "customer_id", "left")
    return with_revenue(j).select(
        "order_id", "customer_id", "country", "price", "quantity", "product", "revenue"
    )


def validated_customer_join(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Sales with their shopper's attributes after checking customer_id is unique."""
    dim = shoppers.select("customer_id", "name", "country", "city", "segment", "lat", "lon")
    return validated_left_join(sales, dim, "customer_id").select(
        *SALE_COLUMNS, "name", "country", "city", "segment", "lat", "lon"
    )


def _per_customer(sales: DataFrame, *keys: str) -> DataFrame:
    """Revenue, sales and sales with a revenue per customer (and ``keys``), summed before customers are joined.

    A customer with very many sales is thus reduced to a row per task before any shuffle.
    """
    return (
        with_revenue(sales)
        .groupBy("customer_id", *keys)
        .agg(F.sum("revenue").alias("revenue"), F.count("revenue").alias("priced"), F.count(F.lit(1)).alias("sales"))
    )


def sales_report(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per non-null shopper country: total, mean and row count of sale revenue.

    Fails if shoppers repeats a customer_id. Zero and negative revenue count;
    ``order_count`` counts rows, null revenue included; the total is 0 when every
    revenue is null and the mean is then null. Sorted by total descending.
    """
    joined = validated_left_join(_per_customer(sales), shoppers.select("customer_id", "country"), "customer_id")
    report = (
        joined.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
            F.try_divide(F.sum("revenue"), F.sum("priced")).alias("avg_order_value"),
            F.sum("sales").alias("order_count"),
        )
    )
    return report.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("country"))


def _positive_with_country(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Positive revenue per customer, summed before the country is joined.

    A customer with very many sales is thus reduced to a row per task before any shuffle.
    """
    pos = positive_revenue(sales.select("customer_id", "price", "quantity"))
    per_customer = pos.groupBy("customer_id").agg(F.sum("revenue").alias("revenue"))
    return per_customer.join(shoppers.select("customer_id", "country"), "customer_id", "left")


def revenue_by_country(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Positive sale revenue per shopper country; unmatched sales form the null country."""
    return (
        _positive_with_country(sales, shoppers)
        .groupBy("country")
        .agg(F.sum("revenue").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("country"))
    )


def revenue_by_customer(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Positive sale revenue per (sale customer_id, shopper country)."""
    return (
        _positive_with_country(sales, shoppers)
        .groupBy("customer_id", "country")
        .agg(F.sum("revenue").alias("total_revenue"))
        .orderBy(
            F.desc_nulls_last("total_revenue"),
            F.asc_nulls_last("customer_id"),
            F.asc_nulls_last("country"),
        )
    )


def top_customers_by_revenue(sales: DataFrame, shoppers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest positive revenue, ranked from 1."""
    return top_k(
        revenue_by_customer(sales, shoppers),
        k,
        [F.desc_nulls_last("total_revenue"), F.asc_nulls_last("customer_id"), F.asc_nulls_last("country")],
    ).select("rank", "customer_id", "country", "total_revenue")


def monthly_revenue_by_country(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Sale revenue and count per order month and shopper country (negatives included)."""
    monthly = _per_customer(sales.withColumn("month", month_start("order_date")), "month")
    return (
        monthly.join(shoppers.select("customer_id", "country"), "customer_id", "left")
        .groupBy("month", "country")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"), F.sum("sales").alias("sale_count"))
    )

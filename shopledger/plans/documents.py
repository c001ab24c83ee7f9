"""Orders as self-contained JSON documents, for a shop site or a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators.pricing import apply_returns_by_order, price_lines
from shopledger.sources.tables import read_table

LINE_FIELDS = ["line_id", "line_number", "product_id", "product_name", "quantity", "net_amount", "refund_amount"]


def order_documents(headers: DataFrame, lines: DataFrame, shoppers: DataFrame, products: DataFrame, events: DataFrame) -> DataFrame:
    """One row per order with its customer's name and its priced lines with their refunds.

    Lines come by line number, then id. ``net_after_returns`` adds up what is left of the
    lines with an amount. Lines, returns and orders meet in one shuffle by order.
    """
    priced = price_lines(lines.select("line_id", "order_id", "line_number", "product_id", "quantity", "price_factor", "discount_pct"), products, carry=("product_name",))
    with_returns = apply_returns_by_order(priced, events, lines)
    line = F.struct("line_number", "line_id", *[c for c in LINE_FIELDS if c not in ("line_number", "line_id")])
    per_order = with_returns.groupBy("order_id").agg(
        F.sort_array(F.collect_list(line)).alias("lines"), F.sum(F.col("net_amount") - F.col("refund_amount")).alias("left")
    )
    in_order = F.transform("lines", lambda x: F.struct(*[x[c].alias(c) for c in LINE_FIELDS]))
    # Names come to the headers alone, so that no lines travel to the customers.
    orders = headers.select("order_id", "customer_id", "order_date", "status")
    named = orders.join(shoppers.select("customer_id", F.col("name").alias("customer_name")), "customer_id", "left")
    return named.join(per_order, "order_id", "left").select(
        "order_id",
        "customer_id",
        "customer_name",
        "order_date",
        "status",
        F.coalesce("left", F.lit(0)).cast("decimal(28,2)").alias("net_after_returns"),
        F.coalesce(in_order, F.array().cast(per_order.select(in_order.alias("x")).schema["x"].dataType)).alias("lines"),
    )


def export_order_documents(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write every order as one JSON object per line, replacing earlier content, and read them back.

    Fields without a value are written as null, so every document has the same fields.
    """
    names = ("order_headers", "order_lines", "shoppers", "product_catalog", "line_returns")
    documents = order_documents(*(read_table(spark, data_dir, n) for n in names))
    documents.write.mode("overwrite").option("ignoreNullFields", False).json(output_dir)
    return spark.read.schema(documents.schema).option("mode", "FAILFAST").json(output_dir)

"""Batch jobs: read the raw tables, build reports or curated tables, write them, read back.

Each job takes the caller's session (it never stops it) and explicit folders, and
returns a DataFrame of what it wrote, read back from storage, so a caller can
check the output rather than trust the plan. Reports are small and bounded (one
row per country, city or category), so they are written as single files;
tables are written in parallel.
"""

from __future__ import annotations

import os
import sys
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.operators import margins as M
from shopledger.operators import orders as O
from shopledger.operators import pricing as P
from shopledger.operators import quality as Qa
from shopledger.operators import sales as S
from shopledger.plans import generate as G
from shopledger.sources.files import read_csv, write_csv, write_parquet
from shopledger.sources.schemas import CURATED_TABLES, RAW_TABLES
from shopledger.sources.tables import read_table

CITY_SEGMENT_DIR = "spark_city_segment_metrics"
CATEGORY_COUNTRY_DIR = "spark_category_country_metrics"
SALES_REPORT_FILE = "sales_report.parquet"
RANKINGS_FILE = "revenue_rankings.parquet"

# Columns of a customers.csv that comes with a sales.csv.
CUSTOMERS_CSV = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)

CITY_SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("shipping_country", T.StringType()),
        T.StructField("shipping_city", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("total_net", T.DoubleType()),
        T.StructField("total_refund", T.DoubleType()),
        T.StructField("total_net_after_returns", T.DoubleType()),
        T.StructField("total_cost_estimate", T.DoubleType()),
        T.StructField("total_margin_estimate", T.DoubleType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("returned_line_count", T.LongType()),
        T.StructField("return_rate_lines", T.DoubleType()),
        T.StructField("margin_pct_estimate", T.DoubleType()),
    ]
)

CATEGORY_COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("shipping_country", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("total_net_after_returns", T.DoubleType()),
        T.StructField("total_margin_estimate", T.DoubleType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("returned_line_count", T.LongType()),
        T.StructField("return_rate_lines", T.DoubleType()),
    ]
)

# Column order of the curated order-line table.
CURATED_LINE_COLUMNS = [
    "line_id",
    "order_id",
    "line_number",
    "customer_id",
    "product_id",
    "sku",
    "product_name",
    "category",
    "unit_price",
    "quantity",
    "discount_pct",
    "gross_amount",
    "discount_amount",
    "net_amount",
    "order_date",
    "is_returned",
    "return_quantity",
    "refund_amount",
    "return_date",
]


def _counts(pairs: list[tuple[str, DataFrame]], label: str, known: dict[str, int] | None = None) -> DataFrame:
    """One row per (name, frame): the name and the frame's row count, taken from ``known`` if it is there."""
    known = known or {}

    def one(name: str, df: DataFrame) -> DataFrame:
        if name in known:
            return df.sparkSession.range(1).select(F.lit(name).alias(label), F.lit(known[name]).cast("long").alias("row_count"))
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")

    return reduce(lambda a, b: a.unionByName(b), [one(n, df) for n, df in pairs])


def report_order(measure: str, *keys: str) -> list[Column]:
    """Highest measure first, ties by the keys, nulls last."""
    return [F.desc_nulls_last(measure), *[F.asc_nulls_last(k) for k in keys]]


# ---------------------------------------------------------------- sales report


def sales_report_job(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Build the per-country sales report and save it as ``sales_report.parquet``.

    Fails before writing anything if shoppers repeats a customer_id. Returns the
    report read back from the written file, in its sorted order.
    """
    report = S.sales_report(read_table(spark, data_dir, "sale_records"), read_table(spark, data_dir, "shoppers"))
    target = os.path.join(output_dir, SALES_REPORT_FILE)
    write_parquet(report, target, order=report_order("total_revenue", "country"))
    return spark.read.parquet(target)


# ---------------------------------------------------------------- revenue rankings


def revenue_rankings(spark: SparkSession, data_dir: str, top_customers: int = 10) -> DataFrame:
    """Countries and the top customers ranked by positive sale revenue, in one result.

    ``ranking`` is 'country' (every country, customer_id null) or 'customer' (the
    top customers); ``rank`` counts from 1 within each ranking.
    """
    sales = read_table(spark, data_dir, "sale_records")
    shoppers = read_table(spark, data_dir, "shoppers")
    order = [F.desc_nulls_last("total_revenue"), F.asc_nulls_last("customer_id"), F.asc_nulls_last("country")]
    countries = S.revenue_by_country(sales, shoppers).select(
        F.lit(None).cast("long").alias("customer_id"), "country", "total_revenue"
    )
    country_rank = countries.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    customers = S.top_customers_by_revenue(sales, shoppers, top_customers)
    cols = ["ranking", "rank", "customer_id", "country", "total_revenue"]
    return country_rank.withColumn("ranking", F.lit("country")).select(*cols).unionByName(
        customers.withColumn("ranking", F.lit("customer")).select(*cols)
    )


# ---------------------------------------------------------------- sales from CSV files


def folders(data_dir: str = "data", output_dir: str = "output") -> tuple[str, str]:
    """The data and output folders: DATA_DIR and OUTPUT_DIR where set, else the given ones."""
    return os.environ.get("DATA_DIR", data_dir), os.environ.get("OUTPUT_DIR", output_dir)


def sales_etl_from_csv(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Build the sales report and both revenue rankings from ``sales.csv`` and ``customers.csv``.

    Writes ``sales_report``, ``revenue_by_country`` and ``top_customers`` as Parquet, each
    in one sorted file. Fails before writing anything if a customer_id repeats. Returns
    all rows read back, with the name of their output and their position in it.
    """
    sales = read_csv(spark, os.path.join(data_dir, "sales.csv"), RAW_TABLES["sale_records"])
    customers = read_csv(spark, os.path.join(data_dir, "customers.csv"), CUSTOMERS_CSV)
    outputs = {
        "sales_report": S.sales_report(sales, customers),
        "revenue_by_country": S.revenue_by_country(sales, customers),
        "top_customers": S.top_customers_by_revenue(sales, customers).drop("rank"),
    }
    found = []
    for name, rows in outputs.items():
        keys = [c for c in ("customer_id", "country") if c in rows.columns]
        target = os.path.join(output_dir, f"{name}.parquet")
        write_parquet(rows, target, order=report_order("total_revenue", *keys))
        found.append(spark.read.parquet(target).withColumn("output_name", F.lit(name)))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    place = Window.partitionBy("output_name").orderBy(*report_order("total_revenue", "customer_id", "country"))
    return every.withColumn("position", F.row_number().over(place)).select(
        "output_name", "position", "customer_id", "country", "total_revenue", "avg_order_value", "order_count"
    )


# ---------------------------------------------------------------- margin metrics


def margin_metrics_job(
    spark: SparkSession, data_dir: str, report_dir: str | None = None, source: str = "raw"
) -> DataFrame:
    """Compute the two margin reports and save each as one sorted, headed CSV file.

    ``source`` is 'raw' (the shop's Parquet tables: lines are priced and returns
    applied here) or 'curated' (the CSV folders written by ``build_dataset`` or
    ``generate_dataset``, whose lines already carry amounts and returns). Reports
    go to ``spark_city_segment_metrics`` and ``spark_category_country_metrics``
    under ``report_dir`` (the data folder when not given). Both follow from one table
    of sums per city, segment and category, which is persisted for them and
    released afterwards. Returns the city and segment report read back from its CSV.
    """
    report_dir = report_dir or data_dir
    if source == "curated":
        t = {n: read_csv(spark, os.path.join(data_dir, n), CURATED_TABLES[n]) for n in CURATED_TABLES}
        margins, shoppers = M.order_line_margins_from_curated(t["order_lines"], t["orders_header"], t["products"]), t["customers_extended"]
    else:
        margins = M.order_line_margins(
            *(read_table(spark, data_dir, n) for n in ("order_lines", "order_headers", "product_catalog", "line_returns"))
        )
        shoppers = read_table(spark, data_dir, "shoppers")
    totals = M.margin_totals(margins, shoppers).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        city = os.path.join(report_dir, CITY_SEGMENT_DIR)
        category = os.path.join(report_dir, CATEGORY_COUNTRY_DIR)
        write_csv(M.city_segment_metrics(totals), city, order=report_order("total_net_after_returns", "shipping_country", "shipping_city", "segment"))
        write_csv(M.category_country_metrics(totals), category, order=report_order("total_net_after_returns", "shipping_country", "product_category"))
    finally:
        totals.unpersist()
    return read_csv(spark, city, CITY_SEGMENT_SCHEMA)


# ---------------------------------------------------------------- batch entry point


def batch_etl(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Run the sales report, revenue rankings and margin metrics jobs in turn.

    Outputs go under ``output_dir`` (created if missing). Returns one row per
    written report with the number of rows read back from it; the rankings are in
    ``revenue_rankings.parquet``.
    """
    report = sales_report_job(spark, data_dir, output_dir)
    write_parquet(revenue_rankings(spark, data_dir), os.path.join(output_dir, RANKINGS_FILE), order=[F.col("ranking"), F.col("rank")])
    city = margin_metrics_job(spark, data_dir, output_dir)
    category = read_csv(spark, os.path.join(output_dir, CATEGORY_COUNTRY_DIR), CATEGORY_COUNTRY_SCHEMA)
    return _counts(
        [("sales_report", report), ("city_segment_metrics", city), ("category_country_metrics", category)],
        "output_name",
    )


def main(spark: SparkSession | None = None, job: str = "all") -> DataFrame:
    """Command-line entry, with folders from DATA_DIR and OUTPUT_DIR (default ``data`` and ``output``).

    ``job`` is 'all' for the jobs over the Parquet tables, or 'sales-csv' for a folder
    that holds only ``sales.csv`` and ``customers.csv``.
    """
    run = {"all": batch_etl, "sales-csv": sales_etl_from_csv}[job]
    session = spark or SparkSession.builder.appName("shopledger-batch").getOrCreate()
    return run(session, *folders())


# ---------------------------------------------------------------- CSV export


def export_tables_csv(spark: SparkSession, data_dir: str, output_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Write each raw table as its own folder of headed CSV files, in parallel.

    The writes are submitted together from a few threads, so Spark schedules
    their tasks side by side. Returns each table's row count read back with its
    declared schema.
    """
    names = tables or [n for n in RAW_TABLES if n != "revenue_ticks"]

    def one(name: str) -> None:
        write_csv(read_table(spark, data_dir, name), os.path.join(output_dir, name))

    with ThreadPoolExecutor(max_workers=min(4, len(names))) as pool:
        list(pool.map(one, names))
    return _counts(
        [(n, read_csv(spark, os.path.join(output_dir, n), RAW_TABLES[n])) for n in names], "table_name"
    )


# ---------------------------------------------------------------- curated dataset


def curated_lines(lines: DataFrame, products: DataFrame, events: DataFrame) -> DataFrame:
    """Every order line with its product fields, amounts and return columns."""
    return P.price_and_apply_returns(lines, products, events, carry=("sku", "product_name", "category")).select(*CURATED_LINE_COLUMNS)


def _write_dataset(
    spark: SparkSession,
    output_dir: str,
    customers: DataFrame,
    products: DataFrame,
    headers: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Write the five curated tables as folders of gzipped CSV files and return their read-back row counts.

    Lines are written first; returns and header totals are then taken from the
    written lines, so pricing and returns are computed once. The lines are counted
    as they are read back for the totals.
    """
    path = {n: os.path.join(output_dir, n) for n in CURATED_TABLES}
    write_csv(lines, path["order_lines"], compression="gzip")
    written = read_csv(spark, path["order_lines"], CURATED_TABLES["order_lines"])
    write_csv(P.returned_lines(written), path["returns"], compression="gzip")
    counted = Observation()
    write_csv(O.orders_with_totals(headers, written, counted), path["orders_header"], compression="gzip")
    write_csv(customers, path["customers_extended"], compression="gzip")
    write_csv(products, path["products"], compression="gzip")
    stored = {n: read_csv(spark, path[n], CURATED_TABLES[n]) for n in path}
    joined = not (stored["orders_header"].isEmpty() or written.isEmpty())
    return _counts(list(stored.items()), "table_name", {"order_lines": counted.get["lines"]} if joined else None)


def build_dataset(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Turn the raw order tables into the five curated tables and count them back."""
    t = {n: read_table(spark, data_dir, n) for n in RAW_TABLES}
    lines = curated_lines(t["order_lines"], t["product_catalog"], t["line_returns"])
    return _write_dataset(spark, output_dir, t["shoppers"], t["product_catalog"], t["order_headers"], lines)


def generate_dataset(
    spark: SparkSession,
    catalogue: DataFrame,
    output_dir: str,
    n_customers: int = 200,
    n_orders: int = 1000,
    max_lines: int = 5,
    return_rate: float = 0.1,
    seed: int = G.DEFAULT_SEED,
    anchor=G.DEFAULT_ANCHOR,
) -> DataFrame:
    """Generate and write a seeded dataset: customers, products, orders, lines, returns.

    Products are numbered from the catalogue; everything else is drawn. Returns
    the row count read back from each written table.
    """
    customers = G.generate_customers(spark, n_customers, seed)
    products = G.generate_products(catalogue)
    orders = G.generate_orders(customers, n_orders, seed, anchor)
    lines = G.generate_order_lines(orders, products, seed, max_lines)
    returns = G.generate_returns(lines, return_rate, seed)
    with_products = lines.join(
        products.select("product_id", "sku", "product_name", "category"), "product_id", "left"
    ).join(returns, "line_id", "inner")
    curated = with_products.select(*CURATED_LINE_COLUMNS)
    return _write_dataset(spark, output_dir, customers, products, orders, curated)


# ---------------------------------------------------------------- quarantines


def quarantine_return_events(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Split return events into accepted ones and a quarantine of rejected ones.

    One write, partitioned by status, gives ``status=accepted`` and
    ``status=rejected`` folders; the result is both read back.
    """
    classified = Qa.classify_return_events(
        read_table(spark, data_dir, "line_returns"), read_table(spark, data_dir, "order_lines")
    )
    target = os.path.join(output_dir, "return_events")
    classified.write.mode("overwrite").partitionBy("status").parquet(target)
    return spark.read.parquet(target).select("return_id", "line_id", "status", "reason", "date_flag")


def quarantine_order_lines(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the order lines that cannot be priced, with reasons, to a quarantine table."""
    flagged = Qa.invalid_order_lines(
        read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "product_catalog")
    )
    target = os.path.join(output_dir, "quarantined_order_lines")
    flagged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


if __name__ == "__main__":
    main(job=(sys.argv[1:] or ["all"])[0]).show(truncate=False)

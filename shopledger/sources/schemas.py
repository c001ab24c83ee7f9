"""Declared schemas of the shop's raw tables.

Reading with a declared schema avoids an inference pass over the data and pins
the column types that the money arithmetic relies on (decimals stay decimals).
"""

from pyspark.sql import types as T

SHOPPERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("base_price", T.DecimalType(10, 2)),
    ]
)

ORDER_HEADERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("shipping_country", T.StringType()),
        T.StructField("shipping_city", T.StringType()),
        T.StructField("shipping_lat", T.DoubleType()),
        T.StructField("shipping_lon", T.DoubleType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price_factor", T.DecimalType(6, 4)),
        T.StructField("discount_pct", T.DecimalType(5, 4)),
        T.StructField("order_date", T.DateType()),
    ]
)

LINE_RETURNS = T.StructType(
    [
        T.StructField("return_id", T.LongType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("return_quantity", T.IntegerType()),
        T.StructField("return_date", T.DateType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

SALE_RECORDS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("product", T.StringType()),
        T.StructField("order_date", T.DateType()),
    ]
)

REVENUE_TICKS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("country", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# The raw tables, by name, in the order reports list them.
RAW_TABLES = {
    "shoppers": SHOPPERS,
    "product_catalog": PRODUCT_CATALOG,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "line_returns": LINE_RETURNS,
    "sale_records": SALE_RECORDS,
    "revenue_ticks": REVENUE_TICKS,
}

# Later reports for lines already reported as returned; read beside ``line_returns`` where corrections count.
RETURN_CORRECTIONS = LINE_RETURNS

# Each raw table's identifying column (its first column).
KEY_COLUMNS = {name: schema.fields[0].name for name, schema in RAW_TABLES.items()}

# Curated tables written by the dataset jobs (CSV folders, read back strictly).
CURATED_CUSTOMERS = SHOPPERS
CURATED_PRODUCTS = PRODUCT_CATALOG

CURATED_ORDERS_HEADER = T.StructType(
    [f for f in ORDER_HEADERS.fields if f.name != "created_at"]
    + [
        T.StructField("total_gross", T.DecimalType(28, 2)),
        T.StructField("total_discount", T.DecimalType(28, 2)),
        T.StructField("total_net", T.DecimalType(28, 2)),
        T.StructField("line_count", T.LongType()),
    ]
)

CURATED_ORDER_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DecimalType(18, 2)),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount_pct", T.DecimalType(5, 4)),
        T.StructField("gross_amount", T.DecimalType(18, 2)),
        T.StructField("discount_amount", T.DecimalType(18, 2)),
        T.StructField("net_amount", T.DecimalType(18, 2)),
        T.StructField("order_date", T.DateType()),
        T.StructField("is_returned", T.BooleanType()),
        T.StructField("return_quantity", T.IntegerType()),
        T.StructField("refund_amount", T.DecimalType(18, 2)),
        T.StructField("return_date", T.DateType()),
    ]
)

# The five curated tables by folder name.
CURATED_TABLES = {
    "customers_extended": CURATED_CUSTOMERS,
    "products": CURATED_PRODUCTS,
    "orders_header": CURATED_ORDERS_HEADER,
    "order_lines": CURATED_ORDER_LINES,
    "returns": CURATED_ORDER_LINES,
}

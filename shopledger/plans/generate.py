"""Seeded synthetic order data of any size, generated on the executors.

Each table starts from ``spark.range`` or an existing table, and every random draw
is a hash of (seed, draw name, row key) (see ``shopledger.functions.random``), so
the same parameters give the same rows on any cluster and partitioning. Ids are
gap-free from 1; line ids follow (order_id, line_number) order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.money import as_count, money
from shopledger.functions.random import clamp, normal, uniform, uniform_int, weighted_choice
from shopledger.operators.numbering import number_rows
from shopledger.operators.pricing import line_amounts

DEFAULT_SEED = 42
DEFAULT_ANCHOR = dt.date(2024, 12, 31)
ORDER_DAYS = 120

# Segment mix of generated customers: label and probability.
SEGMENTS = [("Silver", 0.6), ("Gold", 0.3), ("Platinum", 0.1)]

# Order status mix of generated orders: label and probability.
STATUSES = [("NEW", 0.1), ("SHIPPED", 0.2), ("DELIVERED", 0.6), ("CANCELLED", 0.1)]

# Made-up given names and family names for generated customers.
GIVEN_NAMES = ["Ada", "Bela", "Cora", "Dario", "Elin", "Femi", "Greta", "Hugo", "Ines", "Jonas", "Kira", "Luca"]
FAMILY_NAMES = ["Arendt", "Bauer", "Costa", "Dahl", "Eriksen", "Fontaine", "Gruber", "Horvat", "Ivanova", "Jansen"]

# Home cities of generated customers: country code, city, latitude, longitude.
CITIES = [
    ("DE", "Leipzig", 51.34, 12.375),
    ("DE", "Bremen", 53.076, 8.808),
    ("FR", "Lille", 50.629, 3.057),
    ("FR", "Nantes", 47.218, -1.554),
    ("IT", "Bologna", 44.494, 11.343),
    ("ES", "Valencia", 39.47, -0.376),
    ("NL", "Utrecht", 52.091, 5.122),
    ("AT", "Graz", 47.071, 15.439),
    ("PL", "Gdansk", 54.352, 18.646),
    ("SE", "Malmo", 55.605, 13.004),
]


def _pick(items: list, u) -> F.Column:
    """Element of a literal list chosen by a uniform ``u`` in (0, 1)."""
    arr = F.array(*[F.lit(x) for x in items])
    return F.element_at(arr, (F.floor(u * F.lit(len(items))) + F.lit(1)).cast("int"))


def generate_customers(spark: SparkSession, n_customers: int = 200, seed: int = DEFAULT_SEED) -> DataFrame:
    """Customers 1..n with names, a home city, a weighted segment and jittered coordinates."""
    ids = spark.range(1, n_customers + 1).withColumnRenamed("id", "customer_id")
    k = F.col("customer_id")
    cities = F.array(
        *[
            F.struct(F.lit(c).alias("country"), F.lit(t).alias("city"), F.lit(la).alias("lat"), F.lit(lo).alias("lon"))
            for c, t, la, lo in CITIES
        ]
    )
    city = F.element_at(cities, (F.floor(uniform(seed, "city", k) * F.lit(len(CITIES))) + F.lit(1)).cast("int"))
    return ids.select(
        "customer_id",
        F.concat_ws(" ", _pick(GIVEN_NAMES, uniform(seed, "given", k)), _pick(FAMILY_NAMES, uniform(seed, "family", k))).alias(
            "name"
        ),
        city["country"].alias("country"),
        city["city"].alias("city"),
        weighted_choice(uniform(seed, "segment", k), SEGMENTS).alias("segment"),
        F.round(city["lat"] + normal(seed, "lat", 0.0, 0.02, k), 6).alias("lat"),
        F.round(city["lon"] + normal(seed, "lon", 0.0, 0.02, k), 6).alias("lon"),
    )


def generate_products(catalogue: DataFrame) -> DataFrame:
    """Distinct catalogue entries numbered 1.. by (sku, product_name, category, base_price), nulls last."""
    entries = catalogue.select("sku", "product_name", "category", "base_price").distinct()
    order = [F.asc_nulls_last(c) for c in ("sku", "product_name", "category", "base_price")]
    return number_rows(entries, order, "product_id").select(
        "product_id", "sku", "product_name", "category", "base_price"
    )


def _indexed(df: DataFrame, key: str, name: str = "_idx") -> DataFrame:
    """Rows numbered 0.. in ``key`` order, for uniform draws by index."""
    return number_rows(df, [key], name).withColumn(name, F.col(name) - F.lit(1))


def generate_orders(
    shoppers: DataFrame,
    n_orders: int = 1000,
    seed: int = DEFAULT_SEED,
    anchor: dt.date = DEFAULT_ANCHOR,
) -> DataFrame:
    """Orders 1..n for customers drawn uniformly from ``shoppers`` over the days before ``anchor``.

    Shipping fields copy the customer's country, city and coordinates as stored.
    """
    spark = shoppers.sparkSession
    people = _indexed(
        shoppers.select(
            "customer_id",
            F.col("country").alias("shipping_country"),
            F.col("city").alias("shipping_city"),
            F.col("lat").alias("shipping_lat"),
            F.col("lon").alias("shipping_lon"),
        ),
        "customer_id",
    )
    n_people = people.count()
    if n_people == 0:
        raise ValueError("cannot draw order customers from an empty customer table")
    k = F.col("order_id")
    orders = spark.range(1, n_orders + 1).withColumnRenamed("id", "order_id").select(
        "order_id",
        uniform_int(seed, "customer", 0, n_people - 1, k).alias("_idx"),
        F.date_sub(F.lit(anchor), uniform_int(seed, "day", 0, ORDER_DAYS - 1, k).cast("int")).alias("order_date"),
        weighted_choice(uniform(seed, "status", k), STATUSES).alias("status"),
        F.lit("EUR").alias("currency"),
    )
    return orders.join(people, "_idx", "inner").select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "currency",
        "shipping_country",
        "shipping_city",
        "shipping_lat",
        "shipping_lon",
    )


def generate_order_lines(
    orders: DataFrame, catalogue: DataFrame, seed: int = DEFAULT_SEED, max_lines: int = 5
) -> DataFrame:
    """1..max_lines priced lines per order with clamped-normal quantity, price factor and discount.

    quantity = whole part of max(N(3, 2), 1); price factor = N(1, 0.2) clamped to
    [0.5, 1.5]; discount = N(0.05, 0.05) clamped to [0, 0.3], both to 4 places.
    Products are drawn uniformly from catalogue rows with a base price.
    """
    if max_lines < 1:
        raise ValueError("max_lines must be at least 1")
    priced_products = catalogue.where(F.col("base_price").isNotNull()).select("product_id", "base_price")
    products = _indexed(priced_products, "product_id", "_pidx")
    n_products = products.count()
    if n_products == 0:
        raise ValueError("the catalogue has no product with a base price")
    o = F.col("order_id")
    lines = orders.select("order_id", "customer_id", "order_date").withColumn(
        "line_number", F.explode(F.sequence(F.lit(1), uniform_int(seed, "lines", 1, max_lines, o).cast("int")))
    )
    key = [o, F.col("line_number")]
    drawn = lines.select(
        "order_id",
        F.col("line_number").cast("int").alias("line_number"),
        "customer_id",
        "order_date",
        uniform_int(seed, "product", 0, n_products - 1, *key).alias("_pidx"),
        F.floor(F.greatest(normal(seed, "quantity", 3.0, 2.0, *key), F.lit(1.0))).cast("int").alias("quantity"),
        F.round(clamp(normal(seed, "factor", 1.0, 0.2, *key), 0.5, 1.5), 4).cast("decimal(6,4)").alias("price_factor"),
        F.round(clamp(normal(seed, "discount", 0.05, 0.05, *key), 0.0, 0.3), 4).cast("decimal(5,4)").alias("discount_pct"),
    )
    with_product = drawn.join(products, "_pidx", "inner")
    amounts = line_amounts(F.col("base_price"), F.col("price_factor"), F.col("quantity"), F.col("discount_pct"))
    priced = with_product.withColumns(amounts)
    numbered = number_rows(priced, ["order_id", "line_number"], "line_id")
    return numbered.select(
        "line_id",
        "order_id",
        "line_number",
        "customer_id",
        "product_id",
        "quantity",
        "discount_pct",
        "unit_price",
        "gross_amount",
        "discount_amount",
        "net_amount",
        "order_date",
    )


def generate_returns(priced_lines: DataFrame, rate: float = 0.1, seed: int = DEFAULT_SEED) -> DataFrame:
    """Mark exactly floor(rate * lines) lines as returned, with units, delay and pro-rata refund.

    A chosen line with quantity >= 1 returns 1..quantity units 1..30 days after
    its order date; every other line gets false, 0, 0.00 and a null date.
    """
    from shopledger.operators.sampling import exact_sample

    chosen = exact_sample(priced_lines.select("line_id"), "line_id", rate, seed).withColumn("_chosen", F.lit(True))
    j = priced_lines.select("line_id", "quantity", "net_amount", "order_date").join(chosen, "line_id", "left")
    k = F.col("line_id")
    q = F.col("quantity")
    hit = F.coalesce(F.col("_chosen").isNotNull() & (q >= 1), F.lit(False))
    rq = uniform_int(seed, "return_units", 1, F.greatest(q, F.lit(1)), k).cast("int")
    delay = uniform_int(seed, "return_delay", 1, 30, k).cast("int")
    refund = money(F.col("net_amount") * as_count(rq) / as_count(q))
    return j.select(
        "line_id",
        hit.alias("is_returned"),
        F.when(hit, rq).otherwise(F.lit(0)).alias("return_quantity"),
        F.when(hit, refund).otherwise(F.lit(0).cast("decimal(18,2)")).alias("refund_amount"),
        F.when(hit, F.date_add("order_date", delay)).alias("return_date"),
    )

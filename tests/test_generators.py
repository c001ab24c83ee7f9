"""Generated data: distributions within tolerance, invariants, and seeded reproducibility."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shopledger.plans import generate as G
from shopledger.plans import jobs as J


@pytest.fixture(scope="module")
def customers(spark):
    return G.generate_customers(spark, 500, seed=11)


@pytest.fixture(scope="module")
def catalogue(spark):
    # A made-up catalogue: 40 products, one without a price.
    rows = [(i, f"SKU-{i:03d}", f"Item {i}", "Cat" + str(i % 4), D(f"{5 + i}.99")) for i in range(1, 41)]
    rows[7] = (8, "SKU-008", "Item 8", "Cat0", None)
    return spark.createDataFrame(
        rows, "product_id long, sku string, product_name string, category string, base_price decimal(10,2)"
    )


@pytest.fixture(scope="module")
def orders(customers):
    return G.generate_orders(customers, 100_000, seed=42).cache()


@pytest.fixture(scope="module")
def lines(orders, catalogue):
    return G.generate_order_lines(orders, catalogue, seed=42).cache()


def test_customers(customers):
    rows = customers.collect()
    assert sorted(r.customer_id for r in rows) == list(range(1, 501))
    assert {r.segment for r in rows} == {"Silver", "Gold", "Platinum"}
    assert all(r.name and " " in r.name for r in rows)


def test_orders_distribution_and_invariants(orders, customers):
    n = orders.count()
    assert n == 100_000
    assert orders.agg(F.min("order_id"), F.max("order_id"), F.countDistinct("order_id")).first() == (1, n, n)
    shares = {r.status: r["count"] / n for r in orders.groupBy("status").count().collect()}
    for status, p in G.STATUSES:
        assert abs(shares[status] - p) <= 0.01
    days = orders.groupBy("order_date").count().collect()
    assert len(days) == 120
    assert min(r.order_date for r in days) == dt.date(2024, 9, 3)
    assert max(r.order_date for r in days) == dt.date(2024, 12, 31)
    assert all(abs(r["count"] / n - 1 / 120) <= 0.003 for r in days)
    home = customers.select(
        "customer_id",
        F.col("country").alias("c"),
        F.col("city").alias("t"),
        F.col("lat").alias("la"),
        F.col("lon").alias("lo"),
    )
    j = orders.join(home, "customer_id", "left")
    mismatched = j.where(
        ~(
            F.col("c").eqNullSafe(F.col("shipping_country"))
            & F.col("t").eqNullSafe(F.col("shipping_city"))
            & F.col("la").eqNullSafe(F.col("shipping_lat"))
            & F.col("lo").eqNullSafe(F.col("shipping_lon"))
        )
    )
    assert mismatched.count() == 0


def test_order_lines_distribution_and_invariants(lines, orders):
    n_orders = orders.count()
    stats = lines.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("line_id").alias("lo"),
        F.max("line_id").alias("hi"),
        F.avg((F.col("quantity") == 1).cast("double")).alias("q1"),
        F.avg((F.col("discount_pct") == 0).cast("double")).alias("d0"),
        F.min("quantity").alias("qmin"),
        F.max("discount_pct").alias("dmax"),
        F.sum((F.col("product_id") == 8).cast("int")).alias("unpriced"),
    ).first()
    assert (stats.lo, stats.hi) == (1, stats.n)
    assert abs(stats.n / n_orders - 3) <= 0.02
    assert abs(stats.q1 - 0.309) <= 0.01
    assert abs(stats.d0 - 0.159) <= 0.01
    assert stats.qmin >= 1 and stats.dmax <= D("0.3")
    assert stats.unpriced == 0
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.max("line_number").alias("m"),
        F.max("line_id").alias("last"),
        F.min("line_id").alias("first"),
    )
    bad = per_order.where((F.col("k") != F.col("m")) | (F.col("last") - F.col("first") + 1 != F.col("k")))
    assert bad.count() == 0 and per_order.agg(F.max("k")).first()[0] <= 5
    shared = lines.join(orders.select("order_id", F.col("customer_id").alias("c"), F.col("order_date").alias("d")), "order_id")
    assert shared.where((F.col("c") != F.col("customer_id")) | (F.col("d") != F.col("order_date"))).count() == 0


def test_same_seed_same_rows_on_any_partitioning(spark, customers, catalogue):
    a = G.generate_orders(customers, 2000, seed=5)
    b = G.generate_orders(customers.repartition(7), 2000, seed=5)
    c = G.generate_orders(customers, 2000, seed=6)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(c).count() > 0
    la = G.generate_order_lines(a, catalogue, seed=5)
    lb = G.generate_order_lines(b.repartition(3), catalogue.repartition(2), seed=5)
    assert la.exceptAll(lb).count() == 0


def test_returns(lines):
    r = G.generate_returns(lines, 0.1, seed=42)
    n = lines.count()
    returned = r.where("is_returned")
    assert returned.count() == math.floor(0.1 * n)
    j = returned.join(lines.select("line_id", "quantity", "net_amount", "order_date"), "line_id")
    stats = j.agg(
        F.avg(F.datediff("return_date", "order_date")).alias("delay"),
        F.sum(((F.col("return_quantity") < 1) | (F.col("return_quantity") > F.col("quantity"))).cast("int")).alias("bad"),
    ).first()
    assert abs(stats.delay - 15.5) <= 0.3 and stats.bad == 0
    sample = j.limit(200).collect()
    for row in sample:
        exact = row.net_amount * row.return_quantity / row.quantity
        assert row.refund_amount == exact.quantize(D("0.01"), rounding="ROUND_HALF_UP")
    others = r.where(~F.col("is_returned")).agg(
        F.sum("return_quantity"), F.sum("refund_amount"), F.count("return_date")
    ).first()
    assert others == (0, D("0.00"), 0)


def test_generated_dataset_counts(spark, catalogue, scratch_dir):
    out = os.path.join(scratch_dir, "gen")
    counts = {r.table_name: r.row_count for r in J.generate_dataset(spark, catalogue, out, 50, 300).collect()}
    assert counts["customers_extended"] == 50
    assert counts["products"] == 40
    assert counts["orders_header"] == 300
    assert 300 <= counts["order_lines"] <= 1500
    assert counts["returns"] == math.floor(0.1 * counts["order_lines"])

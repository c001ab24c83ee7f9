"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shopledger.plans import queries as Q
from shopledger.sources.tables import read_table


def test_distinct_customer_estimates_are_within_bounds(spark, sf001):
    approx = {r.shipping_country: (r.orders, r.approx_customers) for r in Q.approx_distinct_customers_by_country(spark, sf001).collect()}
    exact = {
        r.shipping_country: (r.orders, r.customers)
        for r in read_table(spark, sf001, "order_headers")
        .groupBy("shipping_country")
        .agg(F.count(F.lit(1)).alias("orders"), F.countDistinct("customer_id").alias("customers"))
        .collect()
    }
    assert set(approx) == set(exact)
    for country, (orders, customers) in exact.items():
        got_orders, estimate = approx[country]
        assert got_orders == orders
        assert abs(estimate - customers) <= 0.15 * customers, country

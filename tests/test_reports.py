"""Customer and revenue reports on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from shopledger.operators import reports as R


def test_cohorts_count_active_customers_per_month(spark):
    headers = spark.createDataFrame(
        [
            (1, 1, dt.date(2024, 1, 5)),
            (2, 1, dt.date(2024, 1, 20)),
            (3, 1, dt.date(2024, 3, 1)),
            (4, 2, dt.date(2024, 1, 31)),
            (5, 3, dt.date(2024, 2, 2)),
            (6, None, dt.date(2024, 1, 1)),
        ],
        "order_id long, customer_id long, order_date date",
    )
    got = {(r.cohort_month, r.months_since): (r.cohort_size, r.active_customers) for r in R.customer_cohort_activity(headers).collect()}
    assert got == {
        (dt.date(2024, 1, 1), 0): (2, 2),
        (dt.date(2024, 1, 1), 2): (2, 1),
        (dt.date(2024, 2, 1), 0): (1, 1),
    }


def test_repeat_buyers_per_home_country(spark):
    headers = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 3), (5, None), (6, 9)], "order_id long, customer_id long")
    shoppers = spark.createDataFrame([(1, "DE"), (2, "DE"), (3, None)], "customer_id long, country string")
    got = {r.country: (r.buyers, r.repeat_buyers, r.repeat_rate) for r in R.repeat_purchase_rate_by_country(headers, shoppers).collect()}
    assert got == {"DE": (2, 1, 0.5), None: (1, 0, 0.0)}


def test_category_shares_and_a_zero_total(spark):
    margins = spark.createDataFrame(
        [("DE", "A", D("30.00")), ("DE", "B", D("10.00")), ("DE", None, None), ("FR", "A", D("5.00")), ("FR", "B", D("-5.00"))],
        "shipping_country string, product_category string, revenue_after_returns decimal(19,2)",
    )
    got = {(r.shipping_country, r.product_category): (r.net_after_returns, r.country_total, r.share) for r in R.category_share_by_country(margins).collect()}
    assert got[("DE", "A")] == (D("30.00"), D("40.00"), 0.75)
    assert got[("DE", None)] == (D("0.00"), D("40.00"), 0.0)
    assert got[("FR", "A")][2] is None and got[("FR", "A")][1] == D("0.00")


def test_running_totals_per_country(spark):
    daily = spark.createDataFrame(
        [(dt.date(2024, 1, 2), "DE", D("2.00")), (dt.date(2024, 1, 1), "DE", D("1.00")), (dt.date(2024, 1, 1), None, D("5.00"))],
        "order_date date, shipping_country string, net_after_returns decimal(29,2)",
    )
    got = {(r.shipping_country, r.order_date): r.running_total for r in R.running_daily_revenue_by_country(daily).collect()}
    assert got == {("DE", dt.date(2024, 1, 1)): D("1.00"), ("DE", dt.date(2024, 1, 2)): D("3.00"), (None, dt.date(2024, 1, 1)): D("5.00")}

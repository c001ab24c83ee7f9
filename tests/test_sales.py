"""Sales-feed operators on small hand-built tables, including nulls and orphans."""

from __future__ import annotations

import pytest

from shopledger.operators import sales as S
from shopledger.operators.joins import DuplicateKeyError

SALES = "customer_id long, price double, quantity int"
CUSTOMERS = "customer_id long, country string"


def test_report_orders_countries_by_total_and_averages_per_sale(spark):
    sales = spark.createDataFrame([(11, 2.5, 4), (12, 0.75, 2), (13, 30.0, 3), (12, 8.25, 6), (11, 1.5, 1)], SALES)
    customers = spark.createDataFrame([(11, "PT"), (12, "SE"), (13, "GR"), (14, "IE")], CUSTOMERS)
    rows = [tuple(r) for r in S.sales_report(sales, customers).select("country", "total_revenue", "avg_order_value", "order_count").collect()]
    assert rows == [("GR", 90.0, 90.0, 1), ("SE", 51.0, 25.5, 2), ("PT", 11.5, 5.75, 2)]


def _null_case(spark):
    customers = spark.createDataFrame([(1, "DE"), (2, "AT"), (3, None), (None, "CH")], CUSTOMERS)
    sales = spark.createDataFrame(
        [(1, 10.0, 2), (1, 5.0, -1), (1, None, 1), (2, None, 3), (3, 7.0, 1), (9, 4.0, 1), (None, 6.0, 1)], SALES
    )
    return sales, customers


def test_report_keeps_non_positive_revenue_and_drops_null_country(spark):
    sales, customers = _null_case(spark)
    rows = {r.country: tuple(r)[1:] for r in S.sales_report(sales, customers).collect()}
    # A null customer never matches the null-keyed shopper, so CH has no sales.
    assert rows == {"DE": (15.0, 7.5, 3), "AT": (0.0, None, 1)}


def test_revenue_by_country_keeps_positive_revenue_and_the_null_country(spark):
    sales, customers = _null_case(spark)
    rows = {r.country: r.total_revenue for r in S.revenue_by_country(sales, customers).collect()}
    assert rows == {"DE": 20.0, None: 17.0}


def test_report_rejects_a_repeated_customer_even_if_unused(spark):
    sales, customers = _null_case(spark)
    dup = customers.unionByName(spark.createDataFrame([(7, "FR"), (7, "IT")], CUSTOMERS))
    with pytest.raises(DuplicateKeyError, match="7"):
        S.sales_report(sales, dup).collect()
    # The rankings do not check the key.
    assert {r.country for r in S.revenue_by_country(sales, dup).collect()} == {"DE", None}


def test_top_customers_breaks_ties_by_customer_then_country(spark):
    sales = spark.createDataFrame([(3, 5.0, 1), (2, 5.0, 1), (None, 5.0, 1), (1, 1.0, 1)], SALES)
    customers = spark.createDataFrame([(1, "DE"), (2, "AT"), (3, "AT")], CUSTOMERS)
    rows = S.top_customers_by_revenue(sales, customers, k=3).collect()
    assert [(r.rank, r.customer_id) for r in rows] == [(1, 2), (2, 3), (3, None)]


def test_sales_with_country_keeps_every_sale(spark):
    sales, customers = _null_case(spark)
    extended = sales.withColumns({"order_id": sales.customer_id, "product": sales.customer_id.cast("string")})
    out = S.sales_with_country(extended, customers)
    assert out.count() == sales.count()


def test_monthly_revenue_keeps_negatives_and_a_null_month(spark):
    import datetime as dt

    sales = spark.createDataFrame(
        [
            (1, 10.0, 2, dt.date(2024, 3, 5)),
            (1, 5.0, -1, dt.date(2024, 3, 9)),
            (9, 4.0, 1, dt.date(2024, 4, 1)),
            (1, None, 1, None),
        ],
        "customer_id long, price double, quantity int, order_date date",
    )
    customers = spark.createDataFrame([(1, "DE")], CUSTOMERS)
    got = {(r.month, r.country): (r.revenue, r.sale_count) for r in S.monthly_revenue_by_country(sales, customers).collect()}
    assert got == {
        (dt.date(2024, 3, 1), "DE"): (15.0, 2),
        (dt.date(2024, 4, 1), None): (4.0, 1),
        (None, "DE"): (0.0, 1),
    }

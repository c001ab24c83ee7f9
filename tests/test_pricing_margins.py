"""Line pricing, returns and margins on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shopledger.operators import margins as M
from shopledger.operators import pricing as P
from shopledger.sources.tables import read_table

LINES = (
    "line_id long, order_id long, line_number int, customer_id long, product_id long, quantity int, "
    "price_factor decimal(6,4), discount_pct decimal(5,4), order_date date"
)
PRODUCTS = "product_id long, sku string, product_name string, category string, base_price decimal(10,2)"
EVENTS = "return_id long, line_id long, return_quantity int, return_date date, reported_at timestamp, reason string"
DAY = dt.date(2024, 3, 1)


def _line(line_id, product_id, quantity, factor="1.0000", discount="0.0000", order_id=1, customer_id=1):
    d = None if discount is None else D(discount)
    return (line_id, order_id, 1, customer_id, product_id, quantity, D(factor), d, DAY)


def test_amounts_are_rounded_once_from_exact_values(spark):
    lines = spark.createDataFrame([_line(1, 1, 1, "1.0004", "0.0506")], LINES)
    products = spark.createDataFrame([(1, "S1", "n", "c", D("10.00"))], PRODUCTS)
    r = P.price_lines(lines, products).first()
    assert (r.unit_price, r.gross_amount, r.discount_amount, r.net_amount) == (
        D("10.00"),
        D("10.00"),
        D("0.51"),
        D("9.50"),
    )


def test_unknown_product_and_null_inputs_give_null_amounts(spark):
    lines = spark.createDataFrame([_line(1, 9, 2), _line(2, 1, None), _line(3, 1, 2, discount=None)], LINES)
    products = spark.createDataFrame([(1, "S1", "n", "c", D("3.00"))], PRODUCTS)
    rows = {r.line_id: r for r in P.price_lines(lines, products).collect()}
    assert rows[1].net_amount is None and rows[1].unit_price is None
    assert rows[2].gross_amount is None and rows[2].unit_price == D("3.00")
    assert rows[3].gross_amount == D("6.00") and rows[3].net_amount is None


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENTS)


def test_refund_is_pro_rata_from_the_rounded_net(spark):
    products = spark.createDataFrame([(1, "S1", "n", "c", D("100.00"))], PRODUCTS)
    lines = spark.createDataFrame([_line(i, 1, 3) for i in (1, 2, 3)], LINES)
    priced = P.price_lines(lines, products).withColumn("net_amount", F.lit(D("100.00")).cast("decimal(18,2)"))
    ts = dt.datetime(2024, 3, 5)
    events = _events(spark, [(10 + i, i, i, DAY, ts, None) for i in (1, 2, 3)])
    refunds = {r.line_id: r.refund_amount for r in P.apply_returns(priced, events).collect()}
    assert refunds == {1: D("33.33"), 2: D("66.67"), 3: D("100.00")}


def test_latest_usable_event_wins_and_copies_count_once(spark):
    products = spark.createDataFrame([(1, "S1", "n", "c", D("10.00"))], PRODUCTS)
    lines = spark.createDataFrame([_line(1, 1, 4), _line(2, 1, 0), _line(3, 1, 2)], LINES)
    t1, t2 = dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 9)
    events = _events(
        spark,
        [
            (1, 1, 1, DAY, t1, "x"),
            (2, 1, 2, DAY, t2, "y"),
            (2, 1, 2, DAY, t2, "y"),  # the same event delivered twice
            (3, 1, 9, DAY, dt.datetime(2024, 4, 1), None),  # more units than bought: ignored
            (4, 2, 1, DAY, t1, None),  # line with zero quantity keeps the defaults
            (5, 3, 1, DAY, t2, None),
            (6, 3, 2, DAY, t2, None),  # same time: the larger return_id wins
            (7, 99, 1, DAY, t1, None),  # unknown line
        ],
    )
    out = {r.line_id: r for r in P.apply_returns(P.price_lines(lines, products), events).collect()}
    assert len(out) == 3
    assert (out[1].is_returned, out[1].return_quantity, out[1].refund_amount) == (True, 2, D("20.00"))
    assert (out[2].is_returned, out[2].return_quantity, out[2].refund_amount, out[2].return_date) == (
        False,
        0,
        D("0.00"),
        None,
    )
    assert (out[3].return_quantity, out[3].refund_amount) == (2, D("20.00"))


def test_margin_reports_on_the_star_join(spark):
    shoppers = spark.createDataFrame(
        [(1, "A", "DE", "Bonn", "Gold", 0.0, 0.0)],
        "customer_id long, name string, country string, city string, segment string, lat double, lon double",
    )
    products = spark.createDataFrame([(1, "S1", "n", "Tools", D("100.00"))], PRODUCTS)
    headers = spark.createDataFrame(
        [
            (1, 1, DAY, None, "NEW", "EUR", "DE", "Bonn", None, None),
            (2, 9, DAY, None, "CANCELLED", "EUR", "FR", "Nice", None, None),
        ],
        "order_id long, customer_id long, order_date date, created_at timestamp, status string, currency string, "
        "shipping_country string, shipping_city string, shipping_lat double, shipping_lon double",
    )
    # Factors chosen so the nets are 190, 360, 95 and 80; product 9 of line 3 is unknown.
    lines = spark.createDataFrame(
        [
            _line(1, 1, 2, "0.9500", order_id=1, customer_id=1),
            _line(2, 1, 4, "0.9000", order_id=1, customer_id=1),
            _line(3, 9, 1, order_id=1, customer_id=1),
            _line(4, 1, 1, "0.9500", order_id=2, customer_id=9),
            _line(5, 1, 1, "0.8000", order_id=3, customer_id=1),
        ],
        LINES,
    )
    ts = dt.datetime(2024, 3, 5)
    events = _events(spark, [(1, 2, 1, DAY, ts, None), (2, 4, 1, DAY, ts, None)])
    margins = M.line_margins(lines, headers, shoppers, products, events)
    # The unknown product (line 3) has no price in the catalogue, so its net is null here.
    city = {(r.shipping_country, r.segment): tuple(r)[3:] for r in M.city_segment_metrics(margins).collect()}
    assert city[("DE", "Gold")] == (550.0, 90.0, 460.0, 420.0, 40.0, 3, 1, 0.3333, 0.087)
    assert city[("FR", None)] == (95.0, 95.0, 0.0, 70.0, -70.0, 1, 1, 1.0, None)
    cat = {(r.shipping_country, r.product_category): tuple(r)[2:] for r in M.category_country_metrics(margins).collect()}
    assert cat[("DE", "Tools")] == (460.0, 40.0, 2, 1, 0.5)
    assert cat[("DE", None)] == (None, None, 1, 0, 0.0)
    assert cat[("FR", "Tools")] == (0.0, -70.0, 1, 1, 1.0)


def test_lines_get_their_returns_before_their_names(spark, sf0001):
    lines, products, events = (read_table(spark, sf0001, n) for n in ("order_lines", "product_catalog", "line_returns"))
    carry = ("sku", "product_name")
    found = P.price_and_apply_returns(lines, products, events, carry)
    wanted = P.apply_returns(P.price_lines(lines, products, carry), events)
    assert found.columns == wanted.columns and found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()
    joins = [x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in x]
    assert "product_id" in joins[0] and "line_id" in joins[1]

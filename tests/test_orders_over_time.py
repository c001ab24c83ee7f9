"""Cross-selling, address periods, refund changes and demand forecasts, on small built tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from shopledger.operators.addresses import address_history
from shopledger.operators.baskets import bought_together
from shopledger.operators.forecasts import demand_forecast
from shopledger.operators.refunds import refund_change_by_day
from shopledger.plans import queries as Q
from shopledger.sources.schemas import LINE_RETURNS, ORDER_HEADERS, ORDER_LINES, PRODUCT_CATALOG

DAY = dt.date(2024, 3, 1)
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _lines(spark, rows):
    """Lines from (order, product, quantity) or (order, product, quantity, date)."""
    full = [(i, r[0], 1, None, r[1], r[2], Decimal(1), Decimal(0), r[3] if len(r) > 3 else DAY) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, ORDER_LINES)


def test_bought_together_matches_counting_every_basket(spark):
    # Product 1 is in nearly every order; order 90 repeats a product, order 91 has only unusable lines.
    rows = [(o, p, 1) for o in range(40) for p in {1, 2 + o % 7, 2 + o * o % 11, 2 + o // 9}]
    rows += [(90, 3, 1), (90, 3, 2), (90, 4, 1), (91, 5, 0), (91, 6, None), (92, 77, 1)]
    baskets: dict[int, set[int]] = {}
    for order, product, quantity in rows:
        if quantity and quantity > 0:
            baskets.setdefault(order, set()).add(product)
    single = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(x for b in baskets.values() for x in permutations(b, 2))
    expected = {}
    for product in single:
        companions = sorted((-n, single[c], c) for (p, c), n in pairs.items() if p == product)[:5]
        for rank, (n, _, c) in enumerate(companions, 1):
            expected[product, rank] = (c, -n, -n / single[product], -n * len(baskets) / single[product] / single[c])
    found = {(r[0], r[1]): r[2:] for r in bought_together(_lines(spark, rows)).collect()}
    assert found.keys() == expected.keys()
    for key, value in found.items():
        assert value == pytest.approx(expected[key])


def test_bought_together_without_lines(spark):
    assert bought_together(_lines(spark, [(1, 1, 0)])).count() == 0


def test_address_periods_continue_across_slots(spark):
    # Customer 1 moves within an hour, stays over days, and moves back; customer 2 never moves.
    steps = [(0, "de", "Ulm"), (5, "DE ", "Ulm"), (9, "FR", "Lyon"), (70, "FR", " Lyon"), (3000, "fr", "Lyon"), (3000, "DE", "Ulm"), (9000, "DE", "Ulm")]
    rows = [(i, 1, DAY, T0 + dt.timedelta(minutes=m), None, None, c, t, None, None) for i, (m, c, t) in enumerate(steps)]
    rows += [(100 + i, 2, DAY, T0 + dt.timedelta(hours=i), None, None, "NA", "Oslo", None, None) for i in range(30)]
    rows += [(200, None, DAY, T0, None, None, "NA", "Oslo", None, None), (201, 2, DAY, T0, None, None, None, "Oslo", None, None)]
    found = address_history(spark.createDataFrame(rows, ORDER_HEADERS)).withColumns(
        {c: (F.unix_seconds(c) - int(T0.timestamp())) / 60 for c in ("valid_from", "valid_to")}
    )
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, "DE", "Ulm", 0, 9, 2),
        (1, 2, "FR", "Lyon", 9, 3000, 3),
        (1, 3, "DE", "Ulm", 3000, None, 2),
        (2, 1, "NA", "Oslo", 0, None, 30),
    ]


def test_refund_changes_follow_the_event_reported_last(spark):
    products = spark.createDataFrame([(1, "a", "Lamp", "Home", Decimal("10.00"))], PRODUCT_CATALOG)
    lines = _lines(spark, [(1, 1, 4), (1, 1, 2), (2, 99, 3)])  # the last one has no price

    def event(number, line, units, day, hour=0):
        return (number, line, units, None, T0 + dt.timedelta(days=day, hours=hour), None)

    events = [
        event(1, 0, 1, 0), event(1, 0, 1, 0), event(2, 0, 3, 0, 5),  # one change on the first day: 30.00
        event(3, 0, 1, 4), event(4, 1, 2, 4),  # 30.00 shrinks to 10.00, and 20.00 is new
        event(5, 0, 1, 5), event(6, 1, 9, 6), event(7, 2, 1, 7), event(8, 55, 1, 8),  # nothing changes
    ]
    found = refund_change_by_day(lines, products, spark.createDataFrame(events, LINE_RETURNS)).collect()
    changes = {(r.merge_day - DAY).days: (r.changed_lines, r.refund_change) for r in found}
    assert changes == {0: (1, 30), 4: (2, 0), 5: (0, 0), 6: (0, 0), 7: (0, 0), 8: (0, 0)}


def test_refund_changes_add_up_to_the_refunds(spark, sf001):
    events = Q._return_events(spark, sf001)
    refunds = Q.P.apply_returns(Q._priced(spark, sf001), events).agg(F.sum("refund_amount")).first()[0]
    assert Q.refund_change_by_merge_day(spark, sf001).agg(F.sum("refund_change")).first()[0] == refunds


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01"])
def test_forecast_beats_repeating_the_last_week(spark, sf001, table_set):
    folder = os.path.join(os.path.dirname(sf001), table_set)
    rows = Q.category_demand_forecast(spark, folder).collect()
    lines, products = (Q._t(spark, folder, n) for n in ("order_lines", "product_catalog"))
    last = lines.agg(F.max("order_date")).first()[0]
    sold = {
        (r[0], r[1]): r[2]
        for r in lines.where("quantity > 0").join(products, "product_id", "left").groupBy("category", "order_date").agg(F.sum("quantity")).collect()
    }
    categories = {c for c, _ in sold}
    days = [last + dt.timedelta(days=d) for d in range(-27, 29)]
    assert {(r.category, r.day) for r in rows} == {(c, d) for c in categories for d in days} and len(rows) == len(categories) * 56
    own = naive = 0
    for r in rows:
        assert r.forecast_units >= 0
        assert r.units == (sold.get((r.category, r.day), 0) if r.day <= last else None)
        if r.day <= last:
            week_before = last - dt.timedelta(days=28 + 6 - (r.day - last - dt.timedelta(days=1)).days % 7)
            own += abs(r.forecast_units - r.units)
            naive += abs(sold.get((r.category, week_before), 0) - r.units)
    assert own <= naive


def test_forecast_ignores_later_sales(spark):
    products = spark.createDataFrame([(1, "a", "Lamp", "Home", Decimal(1))], PRODUCT_CATALOG)
    rows = [(d, 1, 3 if d % 7 else 10, DAY + dt.timedelta(days=d)) for d in range(100)]
    changed = [(o, p, q if o < 72 else q * 5 + o, day) for o, p, q, day in rows]
    one, two = (
        {r.day: r.forecast_units for r in demand_forecast(_lines(spark, x), products).where("units is not null").collect()} for x in (rows, changed)
    )
    assert one == two and one[DAY + dt.timedelta(days=77)] == 10 and one[DAY + dt.timedelta(days=78)] == 3


def test_forecast_without_sales(spark):
    products = spark.createDataFrame([], PRODUCT_CATALOG)
    assert demand_forecast(_lines(spark, []), products).count() == 0
    assert demand_forecast(_lines(spark, [(1, 1, 0)]), products).count() == 0

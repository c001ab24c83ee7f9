"""Refunds still to come, against plain recomputation and against repeating recent months."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopledger.operators import pricing as P
from shopledger.operators.reserves import refund_reserve
from shopledger.plans import queries as Q
from shopledger.sources.schemas import LINE_RETURNS, ORDER_LINES, PRODUCT_CATALOG


def _event(number, line, units, month, day=1):
    return (number, line, units, None, dt.datetime(2024, month, day, tzinfo=dt.timezone.utc), None)


def test_forecast_carries_the_refund_share_of_older_sales_to_younger_ones(spark):
    products = spark.createDataFrame([(1, "a", "Lamp", "Home", Decimal("10.00"))], PRODUCT_CATALOG)
    # 100.00 sold in January and in February, 200.00 in April; the last line has no price.
    sold = [(1, 1, 10), (2, 1, 10), (4, 1, 20), (4, 9, 5)]
    lines = [(i, i, 1, None, p, q, Decimal(1), Decimal(0), dt.date(2024, m, 5)) for i, (m, p, q) in enumerate(sold)]
    events = [
        _event(1, 0, 1, 1, 9), _event(2, 0, 3, 2), _event(2, 0, 3, 2), _event(3, 1, 2, 3), _event(4, 0, 99, 3),
        _event(5, 2, 5, 3), _event(6, 2, 4, 5), _event(7, 3, 1, 5), _event(8, 77, 1, 5),
    ]
    lines, events = spark.createDataFrame(lines, ORDER_LINES), spark.createDataFrame(events, LINE_RETURNS)
    found = [tuple(r) for r in refund_reserve(lines, products, events).orderBy("month_end").collect()]
    assert found == [
        (dt.date(2024, 1, 31), 10, 20, 0.0),
        (dt.date(2024, 2, 29), 30, 20, 20.0),  # January brought 20.00 a month later, so February should too
        (dt.date(2024, 3, 31), 50, 0, 0.0),
        (dt.date(2024, 4, 30), 100, -10, 40.0),  # 40.00 on 200.00, a month later
    ]
    assert refund_reserve(lines.limit(0), products, events).collect() == []


def test_reserve_equals_refunds_by_month_and_beats_repeating_recent_ones(spark, sf001):
    events, priced = Q._return_events(spark, sf001), Q._priced(spark, sf001)
    rows = sorted(Q.refund_reserve_by_month(spark, sf001).collect())
    ends = [r.month_end for r in rows]

    def refunds(reported_to, dated_to):
        known = events.where(F.col("reported_at") < F.lit(reported_to + dt.timedelta(days=1)).cast("timestamp"))
        return P.apply_returns(priced, known).where(F.col("order_date") <= F.lit(dated_to)).agg(F.sum("refund_amount")).first()[0] or 0

    for k in (0, 5, 11):
        known, all_of_them = refunds(ends[k], ends[k]), refunds(dt.date(2100, 1, 1), ends[k])
        assert (rows[k].refunds_known, rows[k].refunds_to_come) == (known, all_of_them - known)
    miss = repeated = 0
    for k in range(3, len(rows)):
        came = refunds(ends[k], ends[k - 2]) - refunds(ends[k - 2], ends[k - 2])
        miss += abs(rows[k].forecast_to_come - float(rows[k].refunds_to_come))
        repeated += abs(float(came - rows[k].refunds_to_come))
    assert miss <= repeated


def test_forecast_does_not_look_ahead(spark, sf0001):
    lines, products, events = (Q._t(spark, sf0001, "order_lines"), Q._t(spark, sf0001, "product_catalog"), Q._return_events(spark, sf0001))
    whole = {r.month_end: r for r in refund_reserve(lines, products, events).collect()}
    early = refund_reserve(lines.where("order_date < '2024-07-01'"), products, events.where("reported_at < '2024-07-01'")).collect()
    for row in early:
        assert (row.refunds_known, row.forecast_to_come) == (whole[row.month_end].refunds_known, whole[row.month_end].forecast_to_come)

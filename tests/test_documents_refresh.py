"""Order documents and margin reports that follow the returns, on small built tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal


from shopledger.operators import margins as M
from shopledger.plans import margin_refresh as R
from shopledger.plans.documents import export_order_documents, order_documents
from shopledger.sources.schemas import LINE_RETURNS, ORDER_HEADERS, ORDER_LINES, PRODUCT_CATALOG, SHOPPERS
from shopledger.sources.tables import table_path

DAY = dt.date(2024, 3, 1)
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _event(number, line, units, day):
    return (number, line, units, None, T0 + dt.timedelta(days=day, seconds=number), None)


def _tables(spark):
    """Three orders of two customers; the third has no lines, and product 9 is unknown."""
    orders = [(1, 5, "DE", "Ulm"), (2, 6, "FR", None), (3, None, "DE", "Ulm")]
    lines = [(10, 1, 1, 4), (11, 1, 9, 2), (12, 2, 2, 1), (13, 2, 1, 2), (14, 77, 1, 1)]
    frames = {
        "order_headers": [(o, c, DAY, T0, "NEW", "EUR", country, city, None, None) for o, c, country, city in orders],
        "order_lines": [(i, o, i, None if o == 3 else 4 + o, p, q, Decimal(1), Decimal(0), DAY) for i, o, p, q in lines],
        "shoppers": [(5, ' Zoë "Z"\nO’Hara ', "DE", "Ulm", "Gold", 1.0, 2.0)],
        "product_catalog": [(1, "a", "Lamp, 5″", "Home", Decimal("10.00")), (2, "b", "Cable", None, Decimal("3.33"))],
        "line_returns": [_event(1, 10, 1, 0), _event(1, 10, 1, 0), _event(2, 11, 1, 0)],
    }
    schemas = {"order_headers": ORDER_HEADERS, "order_lines": ORDER_LINES, "shoppers": SHOPPERS, "product_catalog": PRODUCT_CATALOG, "line_returns": LINE_RETURNS}
    return {n: spark.createDataFrame(rows, schemas[n]) for n, rows in frames.items()}


def test_documents_are_one_json_object_per_order(spark, scratch_dir):
    for name, frame in _tables(spark).items():
        frame.write.parquet(table_path(scratch_dir, name))
    out = os.path.join(scratch_dir, "documents")
    rows = {r.order_id: r for r in export_order_documents(spark, scratch_dir, out).collect()}
    assert rows[1].customer_name == ' Zoë "Z"\nO’Hara ' and rows[2].customer_name is None
    assert [tuple(x) for x in rows[1].lines] == [
        (10, 10, 1, "Lamp, 5″", 4, Decimal("40.00"), Decimal("10.00")),
        (11, 11, 9, None, 2, None, None),
    ]
    assert [r.net_after_returns for _, r in sorted(rows.items())] == [Decimal("30.00"), Decimal("23.33"), Decimal("0.00")]
    assert rows[3].lines == []
    written = [json.loads(x) for f in os.listdir(out) if f.endswith(".json") for x in open(os.path.join(out, f), encoding="utf-8")]
    assert len(written) == 3 and all(list(x) == list(rows[1].asDict()) for x in written)


def test_margin_reports_equal_a_full_recomputation_after_every_day(spark, scratch_dir):
    tables = _tables(spark)
    # Line 10 is corrected twice, the second time back; line 11 has no price; two changes of day 4 cancel out.
    events = [_event(1, 10, 2, 0), _event(1, 10, 2, 0), _event(2, 11, 1, 0), _event(3, 10, 3, 2), _event(4, 12, 1, 2), _event(5, 13, 1, 3),
              _event(6, 13, 2, 4), _event(7, 10, 2, 4), _event(8, 99, 1, 5), _event(9, 10, 2, 6)]

    def expected(upto):
        seen = spark.createDataFrame([e for e in events if e[4] < T0 + dt.timedelta(days=upto + 1)], LINE_RETURNS)
        lines = M.order_line_margins(tables["order_lines"], tables["order_headers"], tables["product_catalog"], seen)
        totals = M.margin_totals(lines, tables["shoppers"])
        return M.city_segment_metrics(totals).collect(), M.category_country_metrics(totals).collect()

    def stored():
        return R.city_segment_report(spark, scratch_dir).collect(), R.category_country_report(spark, scratch_dir).collect()

    all_events = spark.createDataFrame(events, LINE_RETURNS)
    for day in (0, 2, 3):
        R.refresh_margin_reports(tables, all_events, scratch_dir, max_days=1)
        assert stored() == expected(day)
    R.refresh_margin_reports(tables, all_events, scratch_dir)
    assert stored() == expected(6)
    changed = R.changed_rows(spark, scratch_dir).collect()
    R.refresh_margin_reports(tables, all_events, scratch_dir)
    assert stored() == expected(6) and sorted(map(str, changed)) == sorted(map(str, R.changed_rows(spark, scratch_dir).collect()))
    assert {((r.merge_day - DAY).days, r.shipping_country, r.product_category) for r in changed} == {
        (0, "DE", "Home"), (0, "DE", None), (2, "DE", "Home"), (2, "FR", None), (3, "FR", "Home"), (4, "DE", "Home"), (4, "FR", "Home"),
    }
    lines = {(r.shipping_country, r.product_category): r.line_count for r in expected(6)[1]}
    assert all(r.line_count == lines[r.shipping_country, r.product_category] for r in changed)


def test_only_lines_of_other_customers_are_summed_per_customer(spark, scratch_dir, monkeypatch):
    tables = _tables(spark)
    # Customer 5 is stored twice and 8 is unknown; order 4 is stored twice; 15 to 19 are lines of the buyer, of others and of nobody.
    shoppers = [(5, "Gold"), (5, "Silver"), (6, "Gold"), (7, None)]
    orders = [(1, 5), (2, 6), (3, None), (4, 6), (4, 6), (5, 7), (6, 8)]
    lines = [(10, 1, 5), (11, 1, 6), (12, 2, 6), (13, 2, 6), (14, 2, 5), (15, 2, None), (16, 3, None), (17, 3, 6), (18, 4, 6), (19, 4, 7), (20, 5, 7), (21, 6, 8), (22, 9, 6)]
    tables["shoppers"] = spark.createDataFrame([(c, None, None, None, s, None, None) for c, s in shoppers], SHOPPERS)
    tables["order_headers"] = spark.createDataFrame([(o, c, DAY, T0, None, None, "DE", None, None, None) for o, c in orders], ORDER_HEADERS)
    tables["order_lines"] = spark.createDataFrame([(i, o, 1, c, i % 3, 1, Decimal(1), Decimal(0), DAY) for i, o, c in lines], ORDER_LINES)
    plain = M.order_line_margins(*(tables[n] for n in ("order_lines", "order_headers", "product_catalog", "line_returns")))
    wanted = M.city_segment_metrics(M.margin_totals(plain, tables["shoppers"])).collect()
    headers = M.with_buyer(tables["order_headers"], tables["shoppers"])
    margins = M.order_line_margins(tables["order_lines"], headers, tables["product_catalog"], tables["line_returns"])
    assert M.city_segment_metrics(M.margin_totals(margins, tables["shoppers"])).collect() == wanted

    summed = []
    find = M.with_segment
    monkeypatch.setattr(M, "with_segment", lambda totals, customers: summed.append(totals) or find(totals, customers))
    R.refresh_margin_reports(tables, tables["line_returns"].where("false"), scratch_dir)
    left = summed[0].where("customer_id IS NOT NULL").groupBy("customer_id").sum("line_count")
    assert {tuple(r) for r in left.collect()} == {(5, 2), (6, 2), (7, 2), (8, 1)}


def test_lines_do_not_travel_to_the_customers(spark):
    t = _tables(spark)
    documents = order_documents(*(t[n] for n in ("order_headers", "order_lines", "shoppers", "product_catalog", "line_returns")))
    joins = [x for x in documents._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in x]
    assert "order_id" in joins[0] and "customer_id" not in joins[0]

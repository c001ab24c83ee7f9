"""Data-quality operators on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from shopledger.operators import quality as Qa


def test_country_codes_are_flagged_and_cleaned(spark):
    shoppers = spark.createDataFrame(
        [(1, "NA"), (2, " de "), (3, "DE\n"), (4, None), (5, "de"), (6, "DEU"), (7, "NA")], "customer_id long, country string"
    )
    headers = spark.createDataFrame([(1, "FR ")], "order_id long, shipping_country string")
    rows = {(r.source, r.value): (r.row_count, r.clean, r.cleaned) for r in Qa.country_code_profile(shoppers, headers).collect()}
    assert rows[("shoppers.country", "NA")] == (2, True, "NA")
    assert rows[("shoppers.country", " de ")] == (1, False, "DE")
    assert rows[("shoppers.country", "DE\n")] == (1, False, "DE")
    assert rows[("shoppers.country", None)] == (1, None, None)
    assert rows[("shoppers.country", "DEU")] == (1, False, "DEU")
    assert rows[("order_headers.shipping_country", "FR ")] == (1, False, "FR")


def test_invalid_lines_list_reasons_in_order(spark):
    lines = spark.createDataFrame(
        [(1, 1, 1, None, None), (2, 1, 9, 0, D("0.1")), (3, 1, 2, 3, D("0.1")), (4, 1, 1, 2, D("0.1"))],
        "line_id long, order_id long, product_id long, quantity int, discount_pct decimal(5,4)",
    )
    products = spark.createDataFrame([(1, D("2.00")), (2, None)], "product_id long, base_price decimal(10,2)")
    got = {r.line_id: r.reasons for r in Qa.invalid_order_lines(lines, products).collect()}
    assert got == {
        1: ["null_quantity", "null_discount"],
        2: ["non_positive_quantity", "unknown_product"],
        3: ["null_base_price"],
    }


def test_return_events_are_classified_once_per_event(spark):
    day = dt.date(2024, 5, 1)
    lines = spark.createDataFrame(
        [(1, 3, day), (2, 0, day), (3, None, day)], "line_id long, quantity int, order_date date"
    )
    events = spark.createDataFrame(
        [
            (1, 1, 2, dt.date(2024, 5, 3)),
            (1, 1, 2, dt.date(2024, 5, 3)),
            (2, 1, 4, None),
            (3, 2, 1, dt.date(2024, 4, 1)),
            (4, 3, 1, day),
            (5, 9, 1, day),
            (6, 1, None, day),
        ],
        "return_id long, line_id long, return_quantity int, return_date date",
    )
    got = {r.return_id: (r.status, r.reason, r.date_flag) for r in Qa.classify_return_events(events, lines).collect()}
    assert got == {
        1: ("accepted", None, None),
        2: ("rejected", "bad_quantity", "missing"),
        3: ("rejected", "bad_quantity", "before_order"),
        4: ("rejected", "bad_quantity", None),
        5: ("rejected", "unknown_line", None),
        6: ("rejected", "bad_quantity", None),
    }


def test_key_profile_counts_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "d")], "k long, v string")
    r = Qa.key_profile("t", df, "k").first()
    assert (r.row_count, r.distinct_keys, r.null_keys, r.repeated_keys, r.exact_repeats) == (6, 2, 2, 1, 2)


def test_keys_are_profiled_without_shuffling_whole_rows(spark):
    rows = [(1, "a", None), (1, None, "a"), (1, "a", None), (2, "b", "b"), (None, "c", "c"), (None, "c", "c"), (None, None, "c")]
    table = spark.createDataFrame(rows, "k long, x string, y string")
    found = Qa.key_profile("t", table, "k")
    assert tuple(found.first()) == ("t", "k", 7, 2, 3, 1, 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan

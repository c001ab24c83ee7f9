"""Day-by-day merging of return events: resume after a stop, idempotent re-runs, same final table."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from shopledger.operators.pricing import apply_returns, price_lines
from shopledger.plans import merging

LINES = (
    "line_id long, order_id long, line_number int, customer_id long, product_id long, quantity int, "
    "price_factor decimal(6,4), discount_pct decimal(5,4), order_date date"
)
EVENTS = "return_id long, line_id long, return_quantity int, return_date date, reported_at timestamp, reason string"


def _inputs(spark):
    day = dt.date(2024, 6, 1)
    lines = spark.createDataFrame(
        [(i, i, 1, 1, 1, q, D("1.0000"), D("0.1000"), day) for i, q in [(1, 3), (2, 1), (3, 0), (4, 5), (5, None)]],
        LINES,
    )
    products = spark.createDataFrame(
        [(1, "S", "n", "c", D("9.99"))], "product_id long, sku string, product_name string, category string, base_price decimal(10,2)"
    )
    t = dt.datetime(2024, 6, 2, 23, 59)
    events = spark.createDataFrame(
        [
            (1, 1, 1, day, t, None),
            (2, 1, 3, day, t + dt.timedelta(days=30), None),  # reported weeks later, wins
            (3, 2, 1, day, t + dt.timedelta(minutes=2), None),
            (3, 2, 1, day, t + dt.timedelta(minutes=2), None),
            (4, 3, 1, day, t, None),  # unusable: zero quantity
            (5, 4, 9, day, t + dt.timedelta(days=1), None),  # unusable: too many units
            (6, 77, 1, day, t, None),  # unknown line
            (7, 4, 2, day, t + dt.timedelta(days=2), None),
        ],
        EVENTS,
    )
    return lines, products, events


def test_stop_resume_and_rerun_give_the_full_result(spark, scratch_dir):
    lines, products, events = _inputs(spark)
    want = sorted(
        tuple(r)
        for r in apply_returns(price_lines(lines, products), events).select(*merging.TABLE_COLUMNS).collect()
    )
    table = os.path.join(scratch_dir, "lines")
    first = merging.merge_return_events(spark, lines, products, events, table, max_days=2)
    assert len(merging.merged_days(spark, table)) == 2
    assert sorted(tuple(r) for r in first.collect()) != want
    final = merging.merge_return_events(spark, lines, products, events, table)
    assert sorted(tuple(r) for r in final.collect()) == want
    done = sorted(merging.merged_days(spark, table))
    merging.merge_days(spark, events, table, done[:1])
    assert sorted(tuple(r) for r in merging.current_table(spark, table).collect()) == want


def test_an_event_reported_later_on_the_newest_day_is_merged(spark, scratch_dir):
    lines, products, events = _inputs(spark)
    table = os.path.join(scratch_dir, "lines")
    newest = events.agg({"reported_at": "max"}).first()[0]
    merging.merge_return_events(spark, lines, products, events, table)
    more = events.unionByName(spark.createDataFrame([(8, 4, 5, newest.date(), newest + dt.timedelta(seconds=9), None)], EVENTS))
    got = merging.merge_return_events(spark, lines, products, more, table)
    want = apply_returns(price_lines(lines, products), more).select(*merging.TABLE_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_a_day_with_very_many_events_is_written_by_several_tasks(spark, scratch_dir):
    _, products, events = _inputs(spark)
    n = 60_000
    lines = spark.range(n).selectExpr(
        "id as line_id", "id as order_id", "1 as line_number", "1L as customer_id", "1L as product_id", "2 as quantity",
        "cast(1 as decimal(6,4)) as price_factor", "cast(0 as decimal(5,4)) as discount_pct", "date'2024-06-01' as order_date",
    )
    busy = spark.range(n).selectExpr(
        "id + 100 as return_id", "id as line_id", "1 as return_quantity", "date'2024-06-01' as return_date",
        "timestamp'2024-06-05 12:00:00' as reported_at", "cast(null as string) as reason",
    )
    table = os.path.join(scratch_dir, "lines")
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.files.maxPartitionBytes": "128k", "spark.sql.files.openCostInBytes": "1k"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        got = merging.merge_return_events(spark, lines, products, events.limit(1).unionByName(busy), table)
        assert got.where("is_returned").count() == n
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    files = {d: sum(f.endswith(".parquet") for f in os.listdir(os.path.join(table, "deltas", d))) for d in os.listdir(os.path.join(table, "deltas")) if d.startswith("day=")}
    assert len(files) == 2 and min(files.values()) == 1 and max(files.values()) > 1


def test_a_storage_error_is_not_taken_for_a_missing_table(spark, scratch_dir):
    broken = os.path.join(scratch_dir, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as f:
        f.write("deliberately not a Parquet file, made up for this test")
    with pytest.raises(Exception, match="(?i)parquet"):
        merging._exists(spark, broken)
    assert not merging._exists(spark, os.path.join(scratch_dir, "absent"))

"""Erasing customers from the curated dataset, on small built tables."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import Observation

from shopledger.plans import erasure
from shopledger.plans.jobs import build_dataset
from shopledger.sources.files import read_csv, write_csv, write_parquet
from shopledger.sources.schemas import CURATED_TABLES


def _content(spark, folder):
    return {n: sorted(map(str, read_csv(spark, os.path.join(folder, n), s).collect())) for n, s in CURATED_TABLES.items()}


def _small(spark, sf0001, scratch_dir):
    folder = os.path.join(scratch_dir, "curated")
    build_dataset(spark, sf0001, folder).collect()
    lines = read_csv(spark, os.path.join(folder, "order_lines"), CURATED_TABLES["order_lines"])
    asked = lines.where("is_returned AND customer_id IS NOT NULL").select("customer_id").distinct().orderBy("customer_id").limit(3)
    rows = [r[0] for r in asked.collect()]
    return folder, rows, spark.createDataFrame([(x,) for x in [*rows, rows[0], -5, None]], "customer_id long")


def test_customers_are_gone_and_everything_else_stays(spark, sf0001, scratch_dir):
    folder, asked, requests = _small(spark, sf0001, scratch_dir)
    before = {n: read_csv(spark, os.path.join(folder, n), s).collect() for n, s in CURATED_TABLES.items()}
    report = {r.table_name: r for r in erasure.forget_customers(spark, folder, requests).collect()}
    after = {n: read_csv(spark, os.path.join(folder, n), s).collect() for n, s in CURATED_TABLES.items()}
    for name, rows in before.items():
        personal = erasure.PERSONAL.get(name, ())
        hit = [r for r in rows if name in erasure.PERSONAL and r.customer_id in asked]
        wanted = [r for r in rows if r not in hit] if personal is None else [
            tuple(None if r in hit and c in personal else r[c] for c in r.asDict()) for r in rows
        ]
        assert sorted(map(str, map(tuple, after[name]))) == sorted(map(str, map(tuple, wanted))), name
        if name in report:
            left = {r.customer_id for r in after[name]} - {None}
            assert tuple(report[name])[1:] == (len(wanted), len(hit), len(left)) and hit and not left.intersection(asked), name
    again = erasure.forget_customers(spark, folder, requests).collect()
    assert {r.table_name: (r.row_count, r.erased_rows) for r in again} == {n: (r.row_count, 0) for n, r in report.items()}
    assert not glob.glob(os.path.join(folder, erasure.COPIES, "*"))


@pytest.mark.parametrize("stop", (1, 2, 4, 7))
def test_a_stopped_run_can_be_run_again(spark, sf0001, scratch_dir, monkeypatch, stop):
    folder, _, requests = _small(spark, sf0001, scratch_dir)
    writes = 0

    def failing(table, path, *more):
        nonlocal writes
        writes += 1
        if writes == stop:
            # What a lost process leaves behind: the old files are gone, the new ones not finished.
            write_csv(table.limit(1), path, *more)
            os.remove(os.path.join(path, "_SUCCESS"))
            raise RuntimeError("stopped")
        write_csv(table, path, *more)

    monkeypatch.setattr(erasure, "write_csv", failing)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.forget_customers(spark, folder, requests)
    monkeypatch.undo()
    erasure.forget_customers(spark, folder, requests)
    stopped = _content(spark, folder)
    whole = os.path.join(scratch_dir, "whole")
    build_dataset(spark, sf0001, whole).collect()
    erasure.forget_customers(spark, whole, requests)
    assert stopped == _content(spark, whole)


def test_customers_are_sent_to_the_tables_and_the_list_is_removed(spark, sf0001, scratch_dir, monkeypatch):
    folder, asked, requests = _small(spark, sf0001, scratch_dir)
    plans, lists = [], []

    def seen(table, path, *more):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        write_csv(table, path, *more)

    monkeypatch.setattr(erasure, "write_csv", seen)
    monkeypatch.setattr(erasure, "write_parquet", lambda table, path: lists.append(path) or write_parquet(table, path))
    erasure.forget_customers(spark, folder, requests)
    assert plans and not any("SortMergeJoin" in x for x in plans)
    assert len(lists) == 1 and not os.path.exists(lists[0].removeprefix("file:"))
    written = glob.glob(os.path.join(folder, "*", "part-*"))
    assert written and all(x.endswith(".csv.gz") for x in written)


@pytest.mark.parametrize("personal, wanted", ((None, [(2, "b"), (None, "c")]), (("name",), [(1, None), (1, None), (2, "b"), (None, "c")])))
def test_erased_rows_are_counted_while_the_table_is_written(spark, scratch_dir, personal, wanted):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "customer_id long, name string")
    requests = spark.createDataFrame([(1,), (1,), (7,), (None,)], "customer_id long")
    erased = Observation()
    write_parquet(erasure.without_customers(table, requests, personal, erased), scratch_dir)
    assert erased.get == {"rows": 2}
    assert sorted(map(str, map(tuple, spark.read.parquet(scratch_dir).collect()))) == sorted(map(str, wanted))


def test_no_scan_only_counts_the_erased_rows(spark, sf0001, scratch_dir, monkeypatch):
    folder, _, requests = _small(spark, sf0001, scratch_dir)
    monkeypatch.setattr(type(requests), "count", lambda table: pytest.fail("counted in a scan of its own"))
    assert all(r.erased_rows for r in erasure.forget_customers(spark, folder, requests).collect())


def test_copies_are_put_back_as_text_and_keep_every_value(spark, scratch_dir, monkeypatch):
    schema = CURATED_TABLES["customers_extended"]
    # Names made up for the test: quotes, commas, line breaks, spaces, an empty text and none.
    names = ['a "b", c', " x\r\ny\n", "", None, "NA", "\\", "007"]
    rows = [(i, n, n, None, n, 1e-7 * i, None) for i, n in enumerate(names, 1)]
    for name, types in CURATED_TABLES.items():
        write_csv(spark.createDataFrame(rows if types is schema else [], types), os.path.join(scratch_dir, name), *erasure.ZIPPED)
    written = []
    monkeypatch.setattr(erasure, "write_csv", lambda table, *more: written.append(set(dict(table.dtypes).values())) or write_csv(table, *more))
    erasure.forget_customers(spark, scratch_dir, spark.createDataFrame([(7,)], "customer_id long"))
    assert written[1:] == [{"string"}]
    assert sorted(map(tuple, read_csv(spark, os.path.join(scratch_dir, "customers_extended"), schema).collect())) == rows[:-1]

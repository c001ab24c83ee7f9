"""Batch jobs end to end: curated tables feed the margin job like the raw tables do."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shopledger.operators.joins import DuplicateKeyError
from shopledger.plans import jobs as J
from shopledger.sources.files import write_csv
from shopledger.sources.schemas import CURATED_TABLES, RAW_TABLES
from tests.conftest import assert_same_rows


def test_margin_reports_from_curated_csv_equal_those_from_raw_tables(spark, sf0001, scratch_dir):
    curated = os.path.join(scratch_dir, "curated")
    counts = {r.table_name: r.row_count for r in J.build_dataset(spark, sf0001, curated).collect()}
    assert counts["order_lines"] == spark.read.parquet(os.path.join(sf0001, "order_lines.parquet")).count()
    from_raw = J.margin_metrics_job(spark, sf0001, os.path.join(scratch_dir, "raw_reports"))
    from_curated = J.margin_metrics_job(spark, curated, os.path.join(scratch_dir, "curated_reports"), source="curated")
    assert_same_rows(from_curated.collect(), from_raw.collect(), rel=0, abs_tol=0)


@pytest.mark.parametrize("headers, lines", ((2, 4), (0, 4), (2, 0), (0, 0)))
def test_dataset_counts_every_stored_line_without_reading_it_again(spark, scratch_dir, headers, lines):
    def frame(schema, *starts):
        return spark.createDataFrame([(*x, *[None] * (len(schema) - len(x))) for x in starts], schema)

    # Two lines of the first order, one without an order and one of an order that has no header.
    orders = frame(RAW_TABLES["order_headers"], (1,), (2,)).where(f"order_id <= {headers}")
    stored = frame(CURATED_TABLES["order_lines"], (1, 1), (2, 1), (3, None), (4, 9)).where(f"line_id <= {lines}")
    others = [frame(RAW_TABLES[n], (1,)) for n in ("shoppers", "product_catalog")]
    counts = J._write_dataset(spark, scratch_dir, *others, orders, stored)
    assert {tuple(r) for r in counts.collect()} == {
        ("customers_extended", 1), ("products", 1), ("orders_header", headers), ("order_lines", lines), ("returns", 0),
    }
    assert any("/order_lines/" in f for f in counts.inputFiles()) == (not (headers and lines))


def test_generated_dataset_feeds_the_margin_job(spark, sf0001, scratch_dir):
    catalogue = spark.read.parquet(os.path.join(sf0001, "product_catalog.parquet"))
    out = os.path.join(scratch_dir, "generated")
    counts = {r.table_name: r.row_count for r in J.generate_dataset(spark, catalogue, out, 40, 200).collect()}
    report = J.margin_metrics_job(spark, out, os.path.join(scratch_dir, "reports"), source="curated")
    assert sum(r.line_count for r in report.collect()) == counts["order_lines"]


def test_sales_report_job_writes_the_sorted_report(spark, sf0001, scratch_dir):
    rows = J.sales_report_job(spark, sf0001, scratch_dir).collect()
    totals = [r.total_revenue for r in rows]
    assert totals == sorted(totals, reverse=True) and len(rows) > 0
    assert os.path.isdir(os.path.join(scratch_dir, "sales_report.parquet"))


def test_batch_entry_point_uses_the_folder_settings(spark, sf0001, scratch_dir, monkeypatch):
    out = os.path.join(scratch_dir, "out")
    monkeypatch.setenv("DATA_DIR", sf0001)
    monkeypatch.setenv("OUTPUT_DIR", out)
    counts = {r.output_name: r.row_count for r in J.main(spark).collect()}
    assert set(counts) == {"sales_report", "city_segment_metrics", "category_country_metrics"}
    assert all(v > 0 for v in counts.values())
    assert os.path.isdir(os.path.join(out, "sales_report.parquet"))
    assert os.path.isdir(os.path.join(out, J.CITY_SEGMENT_DIR))
    rankings = spark.read.parquet(os.path.join(out, J.RANKINGS_FILE)).collect()
    assert {r.ranking for r in rankings} == {"country", "customer"}
    assert [r["rank"] for r in rankings if r.ranking == "customer"] == list(range(1, 11))


def _sales_files(spark, folder, customers):
    day = dt.date(2024, 5, 6)
    sales = [(1, 7, 10.0, 3, "lamp, \"red\"", day), (2, 8, 4.0, 2, "NA", day), (3, 9, 5.0, -1, None, None), (4, 7, 1.0, 1, "pen", day)]
    write_csv(spark.createDataFrame(sales, RAW_TABLES["sale_records"]), os.path.join(folder, "sales.csv"))
    write_csv(spark.createDataFrame(customers, J.CUSTOMERS_CSV), os.path.join(folder, "customers.csv"))


def test_sales_job_on_csv_files(spark, scratch_dir, monkeypatch):
    _sales_files(spark, scratch_dir, [(7, "Ada", "NA", None), (8, "Bo", " se", "Gold"), (9, "Cy", "NA", "Gold")])
    monkeypatch.setenv("DATA_DIR", scratch_dir)
    monkeypatch.setenv("OUTPUT_DIR", os.path.join(scratch_dir, "out"))
    rows = {(r.output_name, r.position): (r.customer_id, r.country, r.total_revenue, r.order_count) for r in J.main(spark, "sales-csv").collect()}
    assert rows == {
        ("sales_report", 1): (None, "NA", 26.0, 3),
        ("sales_report", 2): (None, " se", 8.0, 1),
        ("revenue_by_country", 1): (None, "NA", 31.0, None),
        ("revenue_by_country", 2): (None, " se", 8.0, None),
        ("top_customers", 1): (7, "NA", 31.0, None),
        ("top_customers", 2): (8, " se", 8.0, None),
    }


def test_sales_job_writes_nothing_if_a_customer_repeats(spark, scratch_dir):
    _sales_files(spark, scratch_dir, [(7, "Ada", "NA", None), (7, "Ada", "NA", None)])
    with pytest.raises(DuplicateKeyError):
        J.sales_etl_from_csv(spark, scratch_dir, os.path.join(scratch_dir, "out"))
    assert not os.path.exists(os.path.join(scratch_dir, "out"))


def test_csv_export_reads_back_every_table_unchanged(spark, scratch_dir):
    from shopledger.sources.files import read_csv
    from shopledger.sources.schemas import RAW_TABLES
    from shopledger.sources.tables import read_table
    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    out = os.path.join(scratch_dir, "export")
    counts = {r.table_name: r.row_count for r in J.export_tables_csv(spark, odd, out).collect()}
    for name, n in counts.items():
        source = read_table(spark, odd, name)
        back = read_csv(spark, os.path.join(out, name), RAW_TABLES[name])
        assert n == source.count()
        assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0, name

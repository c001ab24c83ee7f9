"""The named queries: each reads the raw tables from a folder and returns a DataFrame.

Every function takes ``(spark, folder)``, where ``folder`` holds one Parquet
dataset per raw table (``shoppers.parquet``, ``order_lines.parquet`` ...), and
works over the whole tables. Reports return a lazy plan. Jobs, streams and the
return merge write their output under a fresh folder in the session's shared
checkpoint folder when called and return what they wrote, read back; numbering,
sampling and exact percentiles materialise one intermediate result when called.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import margins as M
from shopledger.operators import numbering as N
from shopledger.operators import pricing as P
from shopledger.operators import quality as Qa
from shopledger.operators import reports as R
from shopledger.operators import sales as S
from shopledger.operators import sampling as Sm
from shopledger.operators.addresses import address_history
from shopledger.operators.baskets import bought_together
from shopledger.operators.forecasts import demand_forecast
from shopledger.operators.hubs import delivery_hubs
from shopledger.operators.ranking import top_k
from shopledger.operators.refunds import refund_change_by_day
from shopledger.operators.reserves import refund_reserve
from shopledger.plans import generate as G
from shopledger.plans import jobs as J
from shopledger.plans import margin_refresh, merging
from shopledger.plans.documents import export_order_documents
from shopledger.sources.files import read_csv, read_csv_inferred, write_csv
from shopledger.sources.schemas import KEY_COLUMNS, RAW_TABLES
from shopledger.sources.tables import read_table
from shopledger.sources.workspace import materialise, run_folder
from shopledger.streaming.jobs import (
    latest_window_totals,
    run_replay,
    start_closed_window_totals,
    start_ingest,
    start_window_totals,
)
from shopledger.streaming.store import TotalsStore
from shopledger.streaming.windows import late_rows, total_corrections, window_sums


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ---------------------------------------------------------------- sales feed


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per shopper country: total, mean and count of sale revenue (validated join)."""
    return S.sales_report(_t(spark, folder, "sale_records"), _t(spark, folder, "shoppers"))


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Positive sale revenue per shopper country, the null country included."""
    return S.revenue_by_country(_t(spark, folder, "sale_records"), _t(spark, folder, "shoppers"))


def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Positive sale revenue per customer and country."""
    return S.revenue_by_customer(_t(spark, folder, "sale_records"), _t(spark, folder, "shoppers"))


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest positive sale revenue."""
    return S.top_customers_by_revenue(_t(spark, folder, "sale_records"), _t(spark, folder, "shoppers"))


def sales_with_country(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its shopper's country and its revenue."""
    return S.sales_with_country(_t(spark, folder, "sale_records"), _t(spark, folder, "shoppers"))


def validated_customer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Sales left-joined to shoppers after a uniqueness check of customer_id."""
    return S.validated_customer_join(_t(spark, folder, "sale_records"), _t(spark, folder, "shoppers"))


def positive_revenue_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose revenue is positive, with their revenue."""
    return S.positive_revenue(_t(spark, folder, "sale_records")).select(*S.SALE_COLUMNS, "revenue")


def monthly_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Sale revenue and count per order month and shopper country."""
    return S.monthly_revenue_by_country(_t(spark, folder, "sale_records"), _t(spark, folder, "shoppers"))


def distinct_sale_records(spark: SparkSession, folder: str) -> DataFrame:
    """The sales feed without repeated rows."""
    return _t(spark, folder, "sale_records").distinct()


# ---------------------------------------------------------------- lines and orders


def _priced(spark: SparkSession, folder: str, carry: tuple[str, ...] = ()) -> DataFrame:
    return P.price_lines(_t(spark, folder, "order_lines"), _t(spark, folder, "product_catalog"), carry=carry)


def _with_returns(spark: SparkSession, folder: str, carry: tuple[str, ...] = ()) -> DataFrame:
    return P.apply_returns(_priced(spark, folder, carry), _t(spark, folder, "line_returns"))


def _with_returns_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """As ``_with_returns``, for reports that join or group the lines by order next."""
    return P.apply_returns_by_order(
        _priced(spark, folder), _t(spark, folder, "line_returns"), _t(spark, folder, "order_lines")
    )


def line_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Unit price, gross, discount and net amount of every order line."""
    return _priced(spark, folder).select(
        "line_id", "order_id", "product_id", "quantity", *P.PRICE_COLUMNS
    )


def apply_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with its return flag, units, refund and return date."""
    return _with_returns(spark, folder).select(
        "line_id", "order_id", "quantity", "net_amount", *P.RETURN_COLUMNS
    )


def returned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The order lines marked as returned."""
    return P.returned_lines(apply_returns(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The five products most often bought in the same order as each product."""
    return bought_together(_t(spark, folder, "order_lines"))


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's successive shipping addresses with the period of each."""
    return address_history(_t(spark, folder, "order_headers"))


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units per category and day: the last four weeks and the next, each with its forecast."""
    return demand_forecast(_t(spark, folder, "order_lines"), _t(spark, folder, "product_catalog"))


def _return_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return reports and their later corrections."""
    return _t(spark, folder, "line_returns").unionByName(_t(spark, folder, "return_corrections"))


def refund_change_by_merge_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of reports: the lines whose refund changed and the change in all."""
    return refund_change_by_day(_t(spark, folder, "order_lines"), _t(spark, folder, "product_catalog"), _return_events(spark, folder))


def delivery_hub_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten warehouse sites close to the shop's orders, with the orders each would serve."""
    return delivery_hubs(_t(spark, folder, "order_headers"))


def refund_reserve_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month end: refunds known, refunds that came later and their forecast."""
    return refund_reserve(_t(spark, folder, "order_lines"), _t(spark, folder, "product_catalog"), _return_events(spark, folder))


# ---------------------------------------------------------------- margins


def line_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Per-line revenue after returns, estimated cost and margin."""
    return M.line_margins(
        _t(spark, folder, "order_lines"),
        _t(spark, folder, "order_headers"),
        _t(spark, folder, "shoppers"),
        _t(spark, folder, "product_catalog"),
        _t(spark, folder, "line_returns"),
    )


def _order_line_margins(spark: SparkSession, folder: str) -> DataFrame:
    return M.order_line_margins(
        *(_t(spark, folder, n) for n in ("order_lines", "order_headers", "product_catalog", "line_returns"))
    )


def city_segment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Margin and return metrics per shipping country, city and segment."""
    per_customer = M.summed(_order_line_margins(spark, folder), "customer_id", "shipping_country", "shipping_city")
    return M.city_segment_metrics(M.with_segment(per_customer, _t(spark, folder, "shoppers")))


def category_country_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded margin and return metrics per shipping country and category."""
    return M.category_country_metrics(_order_line_margins(spark, folder))


def top_city_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 city and segment groups with the highest revenue after returns."""
    ranked = top_k(
        city_segment_metrics(spark, folder),
        20,
        [
            F.desc_nulls_last("total_net_after_returns"),
            F.asc_nulls_last("shipping_country"),
            F.asc_nulls_last("shipping_city"),
            F.asc_nulls_last("segment"),
        ],
    )
    return ranked.select(
        "rank",
        "shipping_country",
        "shipping_city",
        "segment",
        "total_net_after_returns",
        "total_margin_estimate",
        "line_count",
        "return_rate_lines",
        "margin_pct_estimate",
    )


def top_category_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 country and category pairs with the highest revenue after returns."""
    ranked = top_k(
        category_country_metrics(spark, folder),
        20,
        [
            F.desc_nulls_last("total_net_after_returns"),
            F.asc_nulls_last("shipping_country"),
            F.asc_nulls_last("product_category"),
        ],
    )
    return ranked.select(
        "rank",
        "shipping_country",
        "product_category",
        "total_net_after_returns",
        "total_margin_estimate",
        "line_count",
        "returned_line_count",
        "return_rate_lines",
    )


# ---------------------------------------------------------------- reports


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ordering customer: orders, lines, net revenue, refunds, first and last dates."""
    return R.customer_order_summary(
        _t(spark, folder, "order_headers"), _with_returns_by_order(spark, folder), _t(spark, folder, "shoppers")
    )


def basket_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders have each number of lines."""
    return R.basket_size_histogram(_t(spark, folder, "order_headers"), _t(spark, folder, "order_lines"))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Five best products by net revenue after returns within each category."""
    return R.top_products_per_category(_with_returns(spark, folder), _t(spark, folder, "product_catalog"))


def top_customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Three best customers by net revenue after returns in each home country."""
    return R.top_customers_per_country(
        _t(spark, folder, "order_headers"), _with_returns_by_order(spark, folder), _t(spark, folder, "shoppers")
    )


def category_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of revenue after returns within its shipping country."""
    return R.category_share_by_country(_order_line_margins(spark, folder))


def daily_net_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue, refunds, orders and lines per order date and shipping country."""
    return R.daily_net_revenue_by_country(_t(spark, folder, "order_headers"), _with_returns_by_order(spark, folder))


def running_daily_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue after returns per country with its running total."""
    return R.running_daily_revenue_by_country(daily_net_revenue_by_country(spark, folder))


def repeat_purchase_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Share of ordering customers with two or more orders, per home country."""
    return R.repeat_purchase_rate_by_country(_t(spark, folder, "order_headers"), _t(spark, folder, "shoppers"))


def customer_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers per month by first-order month cohort."""
    return R.customer_cohort_activity(_t(spark, folder, "order_headers"))


def approx_distinct_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and an estimate of distinct customers per shipping country."""
    return R.approx_distinct_customers_by_country(_t(spark, folder, "order_headers"))


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Units, net revenue and refunds per order month and product category."""
    return R.monthly_category_revenue(_with_returns(spark, folder, carry=("category",)))


def return_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, returns, units, refunds and return rate per product."""
    return R.return_rate_by_product(_with_returns(spark, folder), _t(spark, folder, "product_catalog"))


def refunds_by_return_month(spark: SparkSession, folder: str) -> DataFrame:
    """Returned lines, units and refunds per return month."""
    return R.refunds_by_return_month(P.returned_lines(_with_returns(spark, folder)))


def return_delay_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Returned lines per number of days between order and return."""
    return R.return_delay_distribution(P.returned_lines(_with_returns(spark, folder)))


def return_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return events, usable events and units per normalised return reason."""
    return R.return_reason_summary(_t(spark, folder, "line_returns"), _t(spark, folder, "order_lines"))


def ticks_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue events per arrival date and lateness band, with the band's share."""
    return R.ticks_lateness_profile(_t(spark, folder, "revenue_ticks"))


def customer_value_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Ordering customers in ten equal-count groups by net revenue after returns."""
    return R.customer_value_deciles(_t(spark, folder, "order_headers"), _with_returns_by_order(spark, folder))


def refund_lag_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Return events per normalised reason and days from return to report."""
    return R.refund_lag_by_reason(_t(spark, folder, "line_returns"))


def late_return_reports_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return events reported more than a week after their return date, per report day."""
    return R.late_return_reports_by_day(_t(spark, folder, "line_returns"), _t(spark, folder, "order_lines"))


# ---------------------------------------------------------------- data quality


def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: _t(spark, folder, name) for name in RAW_TABLES}


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each raw table."""
    return Qa.table_row_counts(_raw(spark, folder))


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of rows whose references point nowhere."""
    return Qa.referential_integrity_report(
        *(
            _t(spark, folder, n)
            for n in (
                "shoppers",
                "product_catalog",
                "order_headers",
                "order_lines",
                "line_returns",
                "sale_records",
            )
        )
    )


def key_uniqueness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct, null and repeated identifying keys of each raw table."""
    return Qa.key_uniqueness_report(_raw(spark, folder), KEY_COLUMNS)


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every column of every raw table."""
    return Qa.column_null_profile(_raw(spark, folder))


def country_code_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw country values of shoppers and orders, flagged and cleaned."""
    return Qa.country_code_profile(_t(spark, folder, "shoppers"), _t(spark, folder, "order_headers"))


def distinct_return_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per return event (redelivered copies collapse)."""
    return _t(spark, folder, "line_returns").distinct()


# ---------------------------------------------------------------- numbering and sampling


def line_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free line numbers within each order and one global gap-free sequence."""
    lines = _t(spark, folder, "order_lines").select("line_id", "order_id", F.col("line_number").alias("_stored"))
    within = N.renumber_within(lines, "order_id", ["_stored", "line_id"], "line_number")
    return N.number_rows(within, ["order_id", "line_number"], "seq_id").select(
        "line_id", "order_id", "line_number", "seq_id"
    )


def exact_sample_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded sample of exactly a tenth of the order lines."""
    lines = _t(spark, folder, "order_lines").select("line_id", "order_id", "product_id")
    return Sm.exact_sample(lines, "line_id", 0.1, seed=42)


# ---------------------------------------------------------------- jobs with output


def _out(spark: SparkSession, purpose: str) -> str:
    return run_folder(spark, purpose)


def job_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales report saved as Parquet and read back."""
    return J.sales_report_job(spark, folder, _out(spark, "sales-report"))


def job_revenue_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Country ranking and top-ten customer ranking by positive sale revenue."""
    return J.revenue_rankings(spark, folder)


def job_margin_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Margin reports written as single CSV files; the city report read back."""
    return J.margin_metrics_job(spark, folder, _out(spark, "margin-metrics"))


def job_batch_etl(spark: SparkSession, folder: str) -> DataFrame:
    """The three batch jobs in turn; rows read back per output."""
    return J.batch_etl(spark, *J.folders(folder, _out(spark, "batch-etl")))


def export_tables_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The order tables exported as headed CSV folders; counts read back."""
    return J.export_tables_csv(spark, folder, _out(spark, "csv-export"))


def job_build_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The five curated tables written from the raw tables; counts read back."""
    return J.build_dataset(spark, folder, _out(spark, "curated"))


def job_generate_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded synthetic dataset over the product catalogue; counts read back."""
    return J.generate_dataset(spark, _t(spark, folder, "product_catalog"), _out(spark, "generated"))


def quarantine_return_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return events split into accepted and rejected (with reasons), as written."""
    return J.quarantine_return_events(spark, folder, _out(spark, "return-events"))


def invalid_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that cannot be priced, with reasons, as written to quarantine."""
    return J.quarantine_order_lines(spark, folder, _out(spark, "line-quarantine"))


def merge_return_events(spark: SparkSession, folder: str) -> DataFrame:
    """The curated line table after merging every day of return events in order."""
    return merging.merge_return_events(
        spark,
        _t(spark, folder, "order_lines"),
        _t(spark, folder, "product_catalog"),
        _t(spark, folder, "line_returns"),
        _out(spark, "merged-lines"),
    )


def job_refresh_margin_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Both margin reports brought up to date with every day of return events; the rows each day changed."""
    tables = {n: _t(spark, folder, n) for n in ("order_lines", "order_headers", "shoppers", "product_catalog")}
    reports = _out(spark, "margin-reports")
    margin_refresh.refresh_margin_reports(tables, _return_events(spark, folder), reports)
    return margin_refresh.changed_rows(spark, reports)


def job_export_order_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every order as one JSON document with its customer's name and priced lines, read back."""
    return export_order_documents(spark, folder, _out(spark, "order-documents"))


def sale_records_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The sales feed written as headed CSV and read back with its declared schema."""
    target = os.path.join(_out(spark, "sales-csv"), "sale_records")
    write_csv(_t(spark, folder, "sale_records"), target)
    return read_csv(spark, target, RAW_TABLES["sale_records"])


def sale_records_inferred_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The sales feed written as headed CSV and read back with inferred types."""
    target = os.path.join(_out(spark, "sales-csv-inferred"), "sale_records")
    write_csv(_t(spark, folder, "sale_records"), target)
    return read_csv_inferred(spark, target, known=RAW_TABLES["sale_records"])


# ---------------------------------------------------------------- generators


def generate_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product catalogue as a dimension numbered from 1."""
    return G.generate_products(_t(spark, folder, "product_catalog"))


def generate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """1000 seeded order headers for customers drawn from shoppers."""
    return G.generate_orders(_t(spark, folder, "shoppers"))


def generate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded priced lines for every order header."""
    return G.generate_order_lines(_t(spark, folder, "order_headers"), _t(spark, folder, "product_catalog"))


def generate_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly a tenth of the priced order lines marked as returned."""
    return G.generate_returns(_priced(spark, folder))


# ---------------------------------------------------------------- revenue events


def stream_window_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute revenue sums and counts per country over every event (batch)."""
    return window_sums(_t(spark, folder, "revenue_ticks"), with_count=True)


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The events a watermarked stream drops as more than an hour late."""
    return late_rows(_t(spark, folder, "revenue_ticks"))


def _state_partitions(spark: SparkSession) -> int:
    """One state partition per four cores: every micro-batch commits each of them, however few its rows."""
    return max(1, spark.sparkContext.defaultParallelism // 4)


def job_stream_totals(spark: SparkSession, folder: str, stop_after: int | None = None) -> DataFrame:
    """Streamed watermarked five-minute sums per country; the durable latest values."""
    work = _out(spark, "stream-totals")
    out = os.path.join(work, "totals")
    ticks = _t(spark, folder, "revenue_ticks")
    ran = run_replay(
        spark,
        ticks,
        work,
        lambda src: start_window_totals(
            spark, src, out, os.path.join(work, "checkpoint"), state_partitions=_state_partitions(spark)
        ),
        stop_after=stop_after,
    )
    return latest_window_totals(spark, out) if ran else window_sums(ticks)


def _replayed_store(spark: SparkSession, folder: str, after_slot=None) -> TotalsStore | None:
    """The store of the live totals after a replay of all events; none without events."""
    work = _out(spark, "stream-store")
    store = TotalsStore(spark, os.path.join(work, "totals"))
    ran = run_replay(
        spark,
        _t(spark, folder, "revenue_ticks"),
        work,
        lambda src: start_window_totals(spark, src, store, os.path.join(work, "checkpoint"), state_partitions=_state_partitions(spark)),
        after_slot=after_slot and (lambda slots: after_slot(store, slots)),
    )
    return store if ran else None


def job_compact_stream_totals(spark: SparkSession, folder: str) -> DataFrame:
    """As job_stream_totals, with the stored updates replaced by a snapshot every 48 hours and at the end."""
    store = _replayed_store(spark, folder, lambda store, slots: store.compact() if slots % 48 == 0 else None)
    if store is None:
        return window_sums(_t(spark, folder, "revenue_ticks"))
    store.compact()
    store.remove_replaced()
    return store.latest()


def job_correct_stream_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose live total was wrong through late or repeated events; the stored totals are replaced."""
    ticks = _t(spark, folder, "revenue_ticks")
    store = _replayed_store(spark, folder)
    if store is None:
        return total_corrections(ticks, window_sums(ticks))
    changes = materialise(total_corrections(ticks, store.latest()))
    store.correct(changes)
    return changes


def job_stream_totals_restart(spark: SparkSession, folder: str) -> DataFrame:
    """As job_stream_totals, stopped after 48 hourly batches and resumed from the checkpoint."""
    return job_stream_totals(spark, folder, stop_after=48)


def stream_totals_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed window sums counting each event_id once, with event counts."""
    work = _out(spark, "stream-dedup")
    out = os.path.join(work, "totals")
    ticks = _t(spark, folder, "revenue_ticks")
    ran = run_replay(
        spark,
        ticks,
        work,
        lambda src: start_window_totals(
            spark,
            src,
            out,
            os.path.join(work, "checkpoint"),
            dedupe=True,
            with_count=True,
            state_partitions=_state_partitions(spark),
        ),
    )
    return latest_window_totals(spark, out) if ran else window_sums(ticks, with_count=True)


def stream_closed_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Window sums appended once each, when the watermark closes their window."""
    work = _out(spark, "stream-closed")
    out = os.path.join(work, "closed")
    ticks = _t(spark, folder, "revenue_ticks")
    ran = run_replay(
        spark,
        ticks,
        work,
        lambda src: start_closed_window_totals(
            spark, src, out, os.path.join(work, "checkpoint"), state_partitions=_state_partitions(spark)
        ),
    )
    return spark.read.parquet(out).select("window_start", "window_end", "country", "value_sum") if ran else window_sums(ticks)


def stream_ingest_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue events appended to a table by a stream that is stopped and restarted midway."""
    work = _out(spark, "stream-ingest")
    out = os.path.join(work, "events")
    ticks = _t(spark, folder, "revenue_ticks")
    ran = run_replay(
        spark,
        ticks,
        work,
        lambda src: start_ingest(spark, src, out, os.path.join(work, "checkpoint")),
        stop_after=48,
    )
    return spark.read.schema(RAW_TABLES["revenue_ticks"]).parquet(out) if ran else ticks

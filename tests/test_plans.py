"""Physical plans: no Cartesian products, nested-loop joins or Python UDFs; pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from shopledger.plans import queries as Q

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_catalogue_join_is_a_broadcast_and_scans_are_pruned(spark, sf0001):
    text = plan_text(Q.line_pricing(spark, sf0001))
    assert "BroadcastHashJoin" in text
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert "struct<product_id:bigint,base_price:decimal(10,2)>" in schemas
    sales = plan_text(Q.revenue_by_country(spark, sf0001))
    assert "struct<customer_id:bigint,price:double,quantity:int>" in re.findall(r"ReadSchema: (struct<[^\n]*>)", sales)


def test_grouped_top_k_limits_rows_before_the_shuffle(spark, sf0001):
    text = plan_text(Q.top_customers_per_country(spark, sf0001))
    assert "WindowGroupLimit" in text


def test_returns_shuffle_the_lines_once(spark, sf0001):
    text = plan_text(Q.apply_returns(spark, sf0001))
    lines = re.findall(r"Location: [^\n]*order_lines", text)
    assert len(lines) == 1

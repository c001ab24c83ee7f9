"""The catalogue join gives the same rows whether or not Spark broadcasts the catalogue."""

from __future__ import annotations

from shopledger.plans import queries as Q
from tests.conftest import assert_same_rows
from tests.test_plans import plan_text


def test_catalogue_join_needs_no_broadcast(spark, sf0001):
    want = Q.line_pricing(spark, sf0001).collect()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = Q.line_pricing(spark, sf0001)
        assert "BroadcastHashJoin" not in plan_text(shuffled)
        assert_same_rows(shuffled.collect(), want)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

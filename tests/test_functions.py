"""Column helpers: seeded draws, clamping, decimal literals, money rounding, the work folder."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from shopledger.functions import month_start, utc_day_number
from shopledger.functions.money import literal_decimal, money, ratio
from shopledger.functions.random import clamp, normal, uniform, uniform_int, weighted_choice
from shopledger.sources.workspace import materialise, run_folder, shared_root


def test_uniform_draws_are_seeded_and_spread(spark):
    df = spark.range(0, 50_000)
    a = df.select(uniform(7, "x", "id").alias("u"))
    stats = a.agg(F.min("u"), F.max("u"), F.avg("u"), F.stddev("u")).first()
    assert 0 < stats[0] and stats[1] < 1
    assert abs(stats[2] - 0.5) < 0.01 and abs(stats[3] - (1 / 12) ** 0.5) < 0.01
    again = spark.range(0, 50_000, numPartitions=13).select(uniform(7, "x", "id").alias("u"))
    assert a.exceptAll(again).count() == 0
    other_tag = df.select(uniform(7, "y", "id").alias("u"))
    assert a.exceptAll(other_tag).count() > 49_000


def test_uniform_int_covers_the_range_evenly(spark):
    counts = {
        r.v: r["count"]
        for r in spark.range(0, 60_000).select(uniform_int(3, "d", 1, 6, "id").alias("v")).groupBy("v").count().collect()
    }
    assert set(counts) == {1, 2, 3, 4, 5, 6}
    assert all(abs(c / 60_000 - 1 / 6) < 0.01 for c in counts.values())


def test_normal_has_the_requested_moments(spark):
    r = spark.range(0, 100_000).select(normal(1, "n", 3.0, 2.0, "id").alias("z")).agg(F.avg("z"), F.stddev("z")).first()
    assert abs(r[0] - 3.0) < 0.03 and abs(r[1] - 2.0) < 0.03


def test_clamp_keeps_nulls(spark):
    rows = spark.createDataFrame([(None,), (-1.0,), (0.5,), (9.0,)], "x double").select(clamp(F.col("x"), 0.0, 1.0).alias("c"))
    assert [r.c for r in rows.collect()] == [None, 0.0, 0.5, 1.0]


def test_weighted_choice_follows_the_weights(spark):
    df = spark.range(0, 100_000).select(weighted_choice(uniform(5, "w", "id"), [("a", 0.6), ("b", 0.3), ("c", 0.1)]).alias("k"))
    shares = {r.k: r["count"] / 100_000 for r in df.groupBy("k").count().collect()}
    assert abs(shares["a"] - 0.6) < 0.01 and abs(shares["b"] - 0.3) < 0.01 and abs(shares["c"] - 0.1) < 0.01


def test_decimal_literal_keeps_decimal_arithmetic(spark):
    df = spark.createDataFrame([(D("10.00"), 3)], "p decimal(10,2), q int")
    out = df.select((F.col("p") * F.col("q").cast("decimal(10,0)") * literal_decimal("0.7")).alias("c"))
    assert str(out.schema["c"].dataType) == "DecimalType(24,3)"
    assert out.first().c == D("21.000")


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(D("2.675"),), (D("-2.675"),), (D("0.125"),)], "x decimal(10,3)")
    assert [r.m for r in df.select(money(F.col("x")).alias("m")).collect()] == [D("2.68"), D("-2.68"), D("0.13")]


def test_ratio_is_null_for_a_zero_divisor(spark):
    df = spark.createDataFrame([(1, 0), (1, 4), (None, 2)], "a int, b int")
    assert [r.r for r in df.select(ratio(F.col("a"), F.col("b")).alias("r")).collect()] == [None, 0.25, None]


def test_dates(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.date(2024, 2, 29), dt.datetime(1970, 1, 2, 23, 59))], "d date, t timestamp")
    r = df.select(month_start("d").alias("m"), utc_day_number("t").alias("n")).first()
    assert r.m == dt.date(2024, 2, 1) and r.n == 1


def test_work_folder_and_materialise(spark):
    root = shared_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root.rstrip("/"))
    df = spark.range(0, 1000).withColumn("x", F.col("id") * 2)
    kept = materialise(df)
    assert kept.count() == 1000 and kept.agg(F.sum("x")).first()[0] == 999_000

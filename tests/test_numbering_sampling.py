"""Gap-free numbering and exact sampling agree with brute force and ignore partitioning."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopledger.operators.numbering import number_rows
from shopledger.operators.sampling import exact_sample


def _table(spark, n=5000, parts=7):
    # Skewed: a third of the rows share group 0.
    return spark.range(0, n, numPartitions=parts).select(
        F.col("id").alias("key"), F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 17).alias("grp")
    )


def test_number_rows_matches_row_number(spark):
    df = _table(spark)
    got = {r.key: r.seq_id for r in number_rows(df, ["grp", "key"], partitions=5).collect()}
    w = Window.orderBy("grp", "key")
    want = {r.key: r.n for r in df.select("key", F.row_number().over(w).alias("n")).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 5001))


def test_exact_sample_has_exact_size_and_is_the_k_smallest_hashes(spark):
    df = _table(spark)
    sample = {r.key for r in exact_sample(df, "key", 0.1, seed=7).collect()}
    assert len(sample) == 500
    h = df.select("key", F.xxhash64(F.lit(7), F.lit("sample"), F.col("key")).alias("h"))
    brute = {r.key for r in h.orderBy("h", "key").limit(500).collect()}
    assert sample == brute


def test_exact_sample_ignores_partitioning_and_seed_changes_it(spark):
    a = {r.key for r in exact_sample(_table(spark, parts=3), "key", 0.1, seed=7).collect()}
    b = {r.key for r in exact_sample(_table(spark, parts=11).repartition(5), "key", 0.1, seed=7).collect()}
    c = {r.key for r in exact_sample(_table(spark), "key", 0.1, seed=8).collect()}
    assert a == b and a != c


def test_exact_sample_of_an_empty_share(spark):
    assert exact_sample(_table(spark, n=9), "key", 0.1, seed=1).count() == 0


def test_sample_of_order_lines_keeps_the_hot_product_share(spark, sf001):
    from shopledger.plans import queries as Q
    from shopledger.sources.tables import read_table

    lines = read_table(spark, sf001, "order_lines")
    n = lines.count()
    sample = Q.exact_sample_lines(spark, sf001)
    assert sample.count() == n // 10
    assert sample.select("line_id").distinct().count() == n // 10
    top = lines.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").first()
    share_all = top["count"] / n
    share_sample = sample.where(F.col("product_id") == top.product_id).count() / (n // 10)
    assert abs(share_sample - share_all) <= 0.01


def test_random_tables_number_and_sample_exactly(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.integers(0, 300), st.integers(1, 9), st.integers(1, 6), st.floats(0.0, 1.0))
    def check(n, parts, ranges, fraction):
        df = spark.range(0, n, numPartitions=parts).select(
            F.col("id").alias("key"), (F.col("id") * 7 % 5).alias("grp")
        )
        numbered = number_rows(df, ["grp", "key"], partitions=ranges).collect()
        ordered = sorted((r.grp, r.key) for r in numbered)
        by_key = {r.key: r.seq_id for r in numbered}
        assert [by_key[k] for _, k in ordered] == list(range(1, n + 1))
        sample = exact_sample(df, "key", fraction, seed=3).collect()
        assert len(sample) == int(fraction * n) and len({r.key for r in sample}) == len(sample)

    check()

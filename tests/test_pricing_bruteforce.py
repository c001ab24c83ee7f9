"""Line amounts and refunds agree with Python's Decimal on random rows, odd values included."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

from pyspark.sql import functions as F

from shopledger.functions.money import as_count, money
from shopledger.operators.pricing import line_amounts

CENT = D("0.01")


def _round(x: D) -> D:
    return x.quantize(CENT, rounding=ROUND_HALF_UP)


def _rows(n=3000, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        b = None if i % 97 == 0 else D(rng.randint(0, 10_000_000)) / 100
        f = D(rng.randint(0, 99_999)) / 10_000
        q = None if i % 89 == 0 else rng.choice([rng.randint(-5, 5), rng.randint(0, 100_000)])
        p = None if i % 83 == 0 else D(rng.randint(0, 9_999)) / 10_000
        rows.append((i, b, f, q, p))
    return rows


def test_line_amounts_match_decimal(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "i long, b decimal(10,2), f decimal(6,4), q int, p decimal(5,4)")
    amounts = line_amounts(F.col("b"), F.col("f"), F.col("q"), F.col("p"))
    got = {r.i: r for r in df.select("i", *[c.alias(n) for n, c in amounts.items()]).collect()}
    for i, b, f, q, p in rows:
        r = got[i]
        want_unit = None if b is None else _round(b * f)
        want_gross = None if b is None or q is None else _round(b * f * q)
        want_disc = None if b is None or q is None or p is None else _round(b * f * q * p)
        want_net = None if b is None or q is None or p is None else _round(b * f * q * (1 - p))
        assert (r.unit_price, r.gross_amount, r.discount_amount, r.net_amount) == (
            want_unit,
            want_gross,
            want_disc,
            want_net,
        ), (i, b, f, q, p)


def test_refunds_match_decimal(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        q = rng.randint(1, 50)
        rows.append((i, D(rng.randint(-1_000_000, 1_000_000)) / 100, q, rng.randint(1, q)))
    df = spark.createDataFrame(rows, "i long, net decimal(18,2), q int, rq int")
    out = df.select("i", money(F.col("net") * as_count(F.col("rq")) / as_count(F.col("q"))).alias("refund"))
    got = {r.i: r.refund for r in out.collect()}
    for i, net, q, rq in rows:
        assert got[i] == _round(net * rq / q), (i, net, q, rq)

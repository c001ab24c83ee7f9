"""CSV round trips keep text, nulls and types; strict reads fail on bad input."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from shopledger.sources.files import read_csv, read_csv_inferred, write_csv
from shopledger.sources.schemas import SALE_RECORDS

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("flag", T.BooleanType()),
        T.StructField("day", T.DateType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("x", T.DoubleType()),
    ]
)

# Made-up rows that exercise quoting, padding, non-ASCII text, NA and empty strings.
ROWS = [
    (1, 'Pipe 3"', True, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5, 678901), D("1.50"), 0.1),
    (2, 'x "y", z', False, None, None, None, None),
    (3, "Søren", None, dt.date(2024, 2, 29), None, D("-2.00"), 1e-300),
    (4, "NA", None, None, None, None, None),
    (5, "", None, None, None, None, None),
    (6, None, None, None, None, None, None),
    (7, "  padded  ", None, None, None, None, None),
    (8, "two\nlines", None, None, None, None, None),
]


def test_round_trip_keeps_every_value(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(scratch_dir, "t")
    write_csv(df, path)
    back = sorted(read_csv(spark, path, SCHEMA).collect(), key=lambda r: r.id)
    assert back == sorted(df.collect(), key=lambda r: r.id)


def test_header_in_another_order_fails(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(scratch_dir, "t")
    write_csv(df.select("text", "id", "flag", "day", "at", "amount", "x"), path)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, path, SCHEMA).collect()


def test_malformed_row_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad")
    os.makedirs(path)
    # A made-up file whose second row has text where a number belongs.
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write("id,text,flag,day,at,amount,x\n1,a,true,2024-01-01,,1.00,0.5\nnot-a-number,b,,,,,\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, path, SCHEMA).collect()


def test_inferred_read_gives_the_sales_types(spark, sf0001, scratch_dir):
    sales = spark.read.schema(SALE_RECORDS).parquet(os.path.join(sf0001, "sale_records.parquet"))
    path = os.path.join(scratch_dir, "sales")
    write_csv(sales, path)
    back = read_csv_inferred(spark, path)
    assert [(f.name, f.dataType) for f in back.schema.fields] == [(f.name, f.dataType) for f in SALE_RECORDS.fields]
    assert back.exceptAll(sales).count() == 0 and sales.exceptAll(back).count() == 0


def test_inferred_types_yield_to_known_ones(spark, scratch_dir):
    rows = [(1, None, None, None, "007", None), (2, None, None, None, " 12", None), (3, None, None, None, None, None)]
    target = os.path.join(scratch_dir, "sales")
    write_csv(spark.createDataFrame(rows, SALE_RECORDS), target)
    back = read_csv_inferred(spark, target, known=SALE_RECORDS)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in SALE_RECORDS]
    assert sorted(map(tuple, back.collect())) == rows
    assert dict(read_csv_inferred(spark, target).dtypes)["order_id"] == "bigint"

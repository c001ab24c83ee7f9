"""Erase customers from the curated order dataset, in every file that is stored.

Each table is first written without the customers to a copy beside it, then replaced from
that copy. If a run stops, one of the two is whole: the next run takes up a copy whose
table was being replaced and goes on. A table that holds none of the customers is left as it is.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.sources.files import read_csv, write_csv, write_parquet
from shopledger.sources.schemas import CURATED_TABLES
from shopledger.sources.workspace import run_folder

#: Columns that tell who ordered; they become null. A customer's own row is deleted.
PERSONAL = {
    "customers_extended": None,
    "orders_header": ("customer_id", "shipping_city", "shipping_lat", "shipping_lon"),
    "order_lines": ("customer_id",),
    "returns": ("customer_id",),
}
#: Folder for the copies; its name keeps it out of reads of the whole dataset.
COPIES = "_erasure"
#: The tables are rewritten as gzipped files, as they were: no order, replacing earlier content.
ZIPPED = (None, "overwrite", "gzip")


def without_customers(table: DataFrame, requests: DataFrame, personal: tuple[str, ...] | None, erased: Observation | None = None) -> DataFrame:
    """``table`` without the customers in ``requests``: their rows, or only the ``personal`` columns of these.

    Writing the result counts in ``erased``, as ``rows``, how many rows that deletes or changes.
    """
    asked = requests.select(F.col("customer_id").alias("_asked")).distinct()
    kept = F.col("_asked").isNull()
    joined = table.join(asked, F.col("customer_id") == F.col("_asked"), "left")
    if erased is not None:
        joined = joined.observe(erased, F.count("_asked").alias("rows"))
    if personal is None:
        return joined.where(kept).select(table.columns)
    return joined.select(*[F.when(kept, F.col(c)).alias(c) if c in personal else c for c in table.columns])


def _stored(spark: SparkSession, path: str):
    """``path`` and the file system that holds it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def _finished(spark: SparkSession, path: str) -> bool:
    """Whether Spark has marked the write of ``path`` as finished."""
    mark, system = _stored(spark, f"{path}/_SUCCESS")
    return system.exists(mark)


def _erase(spark: SparkSession, dataset: str, name: str, requests: DataFrame) -> int:
    """Erase the customers from one table and return how many rows that changed or deleted."""
    path, copy = os.path.join(dataset, name), os.path.join(dataset, COPIES, name)
    schema = CURATED_TABLES[name]
    # A copy is put back as it is written, without parsing its numbers and dates.
    text = T.StructType([T.StructField(c, T.StringType()) for c in schema.names])
    if not _finished(spark, path) and _finished(spark, copy):
        write_csv(read_csv(spark, copy, text), path, *ZIPPED)
    table = read_csv(spark, path, schema)
    # Ends at the first row found; all of them are counted while the copy is written.
    if table.join(requests, "customer_id", "left_semi").isEmpty():
        return 0
    erased = Observation()
    write_csv(without_customers(table, requests, PERSONAL[name], erased), copy, *ZIPPED)
    write_csv(read_csv(spark, copy, text), path, *ZIPPED)
    written, system = _stored(spark, copy)
    system.delete(written, True)
    return erased.get["rows"]


def forget_customers(spark: SparkSession, dataset: str, requests: DataFrame) -> DataFrame:
    """Erase every ``customer_id`` in ``requests`` from the curated tables under ``dataset``.

    Orders, amounts and shipping countries stay, so revenue by country and category does
    too. Returns, per table, its rows as read back, the rows that this run deleted or
    changed, and the customers left. Running it again changes nothing.
    """
    # A stored list has a known size, so Spark sends it to the tables while it is small, instead of shuffling these.
    listed = run_folder(spark, "erasure-requests")
    write_parquet(requests.select("customer_id").distinct(), listed)
    try:
        asked = spark.read.parquet(listed)
        erased = {name: _erase(spark, dataset, name, asked) for name in PERSONAL}
    finally:
        written, system = _stored(spark, listed)
        system.delete(written, True)
    report = [
        read_csv(spark, os.path.join(dataset, name), CURATED_TABLES[name])
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("customer_id").alias("customers_left"))
        .select(F.lit(name).alias("table_name"), "row_count", F.lit(rows).cast("long").alias("erased_rows"), "customers_left")
        for name, rows in erased.items()
    ]
    return reduce(DataFrame.unionByName, report)

"""Import CSV deliveries of the sales feed, some of whose rows may be broken.

Each delivery is a folder of headed CSV files with a name, which becomes a partition of
three tables under the output folder:

* ``sales``       its whole rows, once per ``order_id``;
* ``quarantine``  its broken rows as delivered, with the reason;
* ``imports``     how many rows came and how many were broken.

A delivery replaces its own partitions, so it can be imported again at any time, say after
a stop or with mended files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.operators.sales import with_revenue
from shopledger.sources.files import read_csv_with_broken_rows
from shopledger.sources.schemas import SALE_RECORDS
from shopledger.sources.workspace import materialise

RAW = "_delivered"


def import_delivery(spark: SparkSession, name: str, source_dir: str, output_dir: str) -> None:
    """Read one delivery and put its rows into the sales table or the quarantine."""
    rows = materialise(read_csv_with_broken_rows(spark, source_dir, SALE_RECORDS, RAW))
    broken = rows.where(F.col(RAW).isNotNull())
    # Read as text alone, a row is only broken if it has too few or too many fields.
    as_text = ", ".join(f"{name} string" for name in [*SALE_RECORDS.names, RAW])
    parsed = F.from_csv(F.col(RAW), as_text, {"columnNameOfCorruptRecord": RAW, "escape": '"'})
    reason = F.when(parsed[RAW].isNotNull(), "wrong number of fields").otherwise("value does not fit its column")
    tables = {
        "sales": rows.where(F.col(RAW).isNull()).drop(RAW).dropDuplicates(["order_id"]),
        "quarantine": broken.select(F.col(RAW).alias("delivered_row"), reason.alias("reason")),
        "imports": rows.agg(F.count(F.lit(1)).alias("delivered_rows"), F.count(RAW).alias("broken_rows")),
    }
    for table, content in tables.items():
        content.write.mode("overwrite").parquet(os.path.join(output_dir, table, f"delivery={name}"))


def delivery_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per imported delivery: rows delivered, broken and loaded, and the loaded sales' revenue."""
    imports, sales = (spark.read.option("basePath", p).schema(s).parquet(p) for p, s in (
        (os.path.join(output_dir, "imports"), "delivered_rows long, broken_rows long, delivery string"),
        (os.path.join(output_dir, "sales"), T.StructType([*SALE_RECORDS.fields, T.StructField("delivery", T.StringType())])),
    ))
    loaded = with_revenue(sales).groupBy("delivery").agg(F.count(F.lit(1)).alias("loaded_rows"), F.sum("revenue").alias("total_revenue"))
    return imports.join(loaded, "delivery", "left").select(
        "delivery",
        "delivered_rows",
        "broken_rows",
        F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
    )

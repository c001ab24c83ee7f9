"""Load the shop's raw tables from a folder holding one Parquet dataset per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopledger.sources.schemas import RAW_TABLES, RETURN_CORRECTIONS

SCHEMAS = RAW_TABLES | {"return_corrections": RETURN_CORRECTIONS}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` under ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    The declared schema skips inference and keeps money columns decimal; Parquet
    column pruning and filter pushdown still apply to everything built on top.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))

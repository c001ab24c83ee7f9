"""Table access and intermediate tables for the corpus operations."""

from __future__ import annotations

import os
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shopledger.sources.workspace import run_folder

#: Spark's setting to delete a query's shuffle files when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Where ``stored`` has written the frames that are still in use.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return a frame that reads it.

    Cuts the lineage, so a lost executor costs no recomputation, and tells the
    planner the table's true size. The shuffle files behind it are freed at once.
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    frame = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[frame] = path
    return frame


def free(*frames: DataFrame) -> None:
    """Delete the tables of frames that ``stored`` returned, once nothing reads them any more."""
    for frame in frames:
        spark = frame.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(frame))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

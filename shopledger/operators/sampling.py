"""Exact-size seeded sampling without replacement.

``DataFrame.sample`` returns roughly, not exactly, the requested fraction, and
``orderBy(hash).limit(k)`` would send the whole sample through one task. Here every
row gets a seeded 64-bit hash of its key; the sample is the ``k`` rows with the
smallest (hash, key). Rows are counted per hash bucket (the top bits of the
hash), whole buckets below the cut are taken, and only the one bucket that
straddles the cut is ranked. Every subset of size ``k`` is equally likely under a
random hash, and the result does not depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _bucket_bits(rows: int, target_per_bucket: int = 20_000) -> int:
    return int(min(22, max(8, math.ceil(math.log2(max(rows, 1) / target_per_bucket + 1)))))


def exact_sample(df: DataFrame, key: str, fraction: float, seed: int, bucket_bits: int | None = None) -> DataFrame:
    """Exactly ``floor(fraction * rows)`` distinct rows of ``df``, chosen by a seeded hash of ``key``.

    ``key`` must be unique. The row count is taken once (a single number reaches
    the driver); the bucket table has at most 2**22 rows.
    """
    total = df.count()
    k = int(math.floor(fraction * total))
    bits = bucket_bits or _bucket_bits(total)
    hashed = df.withColumns(
        {
            "_h": F.xxhash64(F.lit(int(seed)), F.lit("sample"), F.col(key)),
        }
    ).withColumn("_b", F.shiftright(F.col("_h"), 64 - bits))
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_upto", F.sum("_c").over(w)).withColumn("_before", F.col("_upto") - F.col("_c"))
    if k == 0:
        return df.limit(0)
    # The bucket holding the k-th row: rows before it < k <= rows up to it. It is
    # one row of the small bucket table, read as two numbers.
    cut = (
        cum.where((F.col("_before") < F.lit(k)) & (F.col("_upto") >= F.lit(k)))
        .select("_b", (F.lit(k) - F.col("_before")).alias("_need"))
        .first()
    )
    cut_bucket, need = int(cut["_b"]), int(cut["_need"])
    whole = hashed.where(F.col("_b") < F.lit(cut_bucket))
    edge = hashed.where(F.col("_b") == F.lit(cut_bucket))
    r = F.row_number().over(Window.partitionBy("_b").orderBy("_h", key))
    edge = edge.withColumn("_r", r).where(F.col("_r") <= F.lit(need)).drop("_r")
    return whole.unionByName(edge).drop("_h", "_b")

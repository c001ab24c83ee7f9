"""The many-to-one validated left join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """The right side of a many-to-one join repeats a key."""


def assert_unique_key(dim: DataFrame, key: str, sample: int = 5) -> None:
    """Fail with ``DuplicateKeyError`` naming a few keys that ``dim`` holds twice.

    One aggregate over the dimension; only up to ``sample`` offending keys reach
    the driver. Keys no fact row uses count too, and a repeated null key counts.
    """
    dups = (
        dim.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(key)
        .limit(sample)
        .collect()
    )
    if dups:
        shown = ", ".join(repr(r[0]) for r in dups)
        raise DuplicateKeyError(f"{key} is not unique on the right side of a many-to-one join: {shown}")


def validated_left_join(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left join ``fact`` to ``dim`` on ``key`` after checking the key is unique in ``dim``.

    Every fact row is kept exactly once; facts without a match get nulls. Null
    keys never match (a null customer is an unknown customer).
    """
    assert_unique_key(dim, key)
    return fact.join(dim, key, "left")

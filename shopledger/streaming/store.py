"""The stored totals of a stream that keeps updating them, compacted while it goes on.

Layout of the folder:

* ``batch=N``          the totals that micro-batch ``N`` changed;
* ``snapshot=K-upto=N``  one row per window and country that replaces all batches up to ``N``
  and all earlier snapshots.

A folder counts once Spark has marked its write as finished. Whoever reads takes the
newest finished snapshot and the batches after it, so a snapshot takes effect in one
step, and one that stopped halfway is passed over. Replaced folders stay until
``remove_replaced``, which is to be called when nobody reads an older state any more.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["window_start", "window_end", "country"]
VALUES = ["value_sum", "event_count"]


def same_key(left: DataFrame, right: DataFrame) -> Column:
    """Equal window and country; null is a country like any other."""
    return (left["window_start"] == right["window_start"]) & left["country"].eqNullSafe(right["country"])


class TotalsStore:
    """Totals per window and country under ``folder``, which may be shared by several sessions."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.made: set[str] = set()  # folders written through this object, the only ones it removes

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, name))

    def _found(self, pattern: str) -> list:
        system = self._path("x").getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [f.getPath() for f in system.globStatus(self._path(pattern)) or []]

    def _names(self, pattern: str) -> list[str]:
        return [path.getName() for path in self._found(pattern)]

    def contents(self) -> tuple[str | None, int, list[int]]:
        """The newest finished snapshot, the last batch it covers, and the finished batches after it."""
        finished = [path.getParent().getName() for path in self._found("*=*/_SUCCESS")]
        snapshots = [(*map(int, re.findall(r"\d+", x)), x) for x in finished if x.startswith("snapshot=")]
        _, upto, newest = max(snapshots, default=(0, -1, None))
        return newest, upto, sorted(b for x in finished if x.startswith("batch=") and (b := int(x[6:])) > upto)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the totals that a micro-batch changed; a batch that runs again replaces itself."""
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(os.path.join(self.folder, f"batch={batch_id}"))
        self.made.add(f"batch={batch_id}")

    def _newest(self) -> tuple[DataFrame, int]:
        """The latest total per window and country with its ``batch_id``, and the last batch that is in it."""
        snapshot, upto, batches = self.contents()
        names = [*([snapshot] if snapshot else []), *(f"batch={b}" for b in batches)]
        stored = self.spark.read.parquet(*(os.path.join(self.folder, x) for x in names))
        values = [c for c in VALUES if c in stored.columns]
        latest = stored.groupBy(*KEYS).agg(F.max("batch_id").alias("batch_id"), F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return latest.select(*KEYS, *(F.col(f"_v.{c}").alias(c) for c in values), "batch_id"), max([upto, *batches])

    def latest(self) -> DataFrame:
        """The newest total of every window and country."""
        return self._newest()[0].drop("batch_id")

    def _snapshot(self, totals: DataFrame, upto: int) -> None:
        number = 1 + max((int(x.split("=")[1].split("-")[0]) for x in self._names("snapshot=*")), default=0)
        name = f"snapshot={number}-upto={upto}"
        self.made.add(name)
        totals.write.parquet(os.path.join(self.folder, name))

    def compact(self) -> None:
        """Replace everything stored so far by one snapshot; without new batches there is nothing to do."""
        snapshot, _, batches = self.contents()
        if batches:
            self._snapshot(*self._newest())

    def correct(self, true_totals: DataFrame) -> None:
        """Put ``true_totals`` (window, country, ``true_sum``) in the place of the stored sums.

        Other windows keep theirs. Sums that agree but for rounding are left alone, so
        correcting again changes nothing and writes nothing. A later batch of the stream
        replaces a corrected total again, so correct windows that are closed.
        """
        live, upto = self._newest()
        true = true_totals.select(*KEYS, "true_sum")
        both = live.join(true, same_key(live, true), "full")
        equal = live["value_sum"].eqNullSafe(true["true_sum"]) | (F.abs(live["value_sum"] - true["true_sum"]) <= 1e-9 * (1 + F.abs(true["true_sum"])))
        wrong = true["window_start"].isNotNull() & ~F.coalesce(equal & live["window_start"].isNotNull(), F.lit(False))
        if both.where(wrong).isEmpty():
            return
        kept = [F.coalesce(live[c], true[c]).alias(c) for c in KEYS]
        total = F.when(wrong, true["true_sum"]).otherwise(live["value_sum"]).alias("value_sum")
        self._snapshot(both.select(*kept, total, F.coalesce("batch_id", F.lit(upto)).alias("batch_id")), upto)

    def remove_replaced(self) -> list[str]:
        """Delete the folders that the newest snapshot replaces, as far as this object wrote them.

        Returns the names of replaced or unfinished ones that others wrote and that stay.
        """
        snapshot, upto, _ = self.contents()
        old = [x for x in self._names("batch=*") if int(x[6:]) <= upto] + [x for x in self._names("snapshot=*") if snapshot and x != snapshot]
        for name in self.made.intersection(old):
            path = self._path(name)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        left = sorted(set(old) - self.made)
        self.made.difference_update(old)
        return left

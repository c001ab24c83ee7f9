"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id, remainder: int = 0):
    """Whether a document is kept from training: CRC-32 of its id as text, modulo 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == remainder, F.lit(False))


#: Longest text, in characters, that a classifier learns from.
LONGEST = 10_000


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, longest: int = LONGEST) -> pd.DataFrame:
    """At most ``per_label`` documents of each label, as columns ``text`` and ``label``.

    Chosen documents of over ``longest`` characters are left out, so that the sample's size
    is bounded whatever the texts are like.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label``. The
    choice is a hash of the id, so it is the same on every run. Only the chosen ids are
    sent to the documents, whose texts never go through a shuffle.
    """
    known = labels.where("doc_id is not null and label is not null").select("doc_id", "label", F.xxhash64("doc_id").alias("place"))
    # Hashes fill the range of a long evenly, so the lowest ones are found without ranking all rows of a label.
    sizes = known.groupBy("label").agg(F.count("doc_id").alias("n"))
    low = (F.col("place").cast("double") / 2.0**64 + 0.5) * F.col("n") <= 2 * per_label + 50
    order = Window.partitionBy("label").orderBy("place", "doc_id")
    chosen = (
        known.join(F.broadcast(sizes), "label").where(low)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= per_label)
        .select("doc_id", "label")
    )
    found = docs.select("doc_id", "text").where(F.length("text") <= longest).join(F.broadcast(chosen), "doc_id").toPandas()
    return found.sort_values(["doc_id", "text"], ignore_index=True)[["text", "label"]]

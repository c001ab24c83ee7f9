"""From raw documents to training tokens in five stages.

Each stage takes the documents that the one before kept: toxic ones go, then those in
no recognisable language, then near-duplicates; the rest is mixed by source and encoded.
``run`` writes every stage's result to the shared folder and reads it back, so a stage
can be inspected, and a lost executor costs only the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import languages, mixing, pieces, simhash, toxicity
from shopledger.llm.queries import fit_languages, fit_toxicity
from shopledger.llm.storage import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not held to be toxic, judged by the labelled ones among them."""
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language, which replaces what ``lang`` said before."""
    found = docs.withColumn("lang", languages.identify(F.col("text"), fit_languages(docs))["lang"])
    return found.where(F.col("lang") != languages.UNKNOWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group whose fingerprints differ in at most three bits."""
    return simhash.deduplicate(docs, words=3, distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target proportions; a document may come twice."""
    return mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, packed as little-endian 32-bit integers, and their number."""
    vocabulary = pieces.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = docs.select("doc_id", "source", "lang", pieces.encode(F.col("text"), vocabulary).alias("ids"))
    return encoded.withColumn("n_tokens", pieces.count(F.col("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

"""The corpus operations applied to a folder of tables, with production settings.

Each function takes ``(spark, folder)`` and returns one row per document, page or
result of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import alignment, extraction, imatch, katz, languages, mixing, negatives, pieces, quality, simhash, topk, toxicity, warc
from shopledger.llm.sampling import held_out, labelled_sample
from shopledger.llm.storage import stored, table
from shopledger.sources.workspace import run_folder

#: Documents per label that the classifiers learn from.
TOXICITY_SAMPLE, LANGUAGE_SAMPLE = 1500, 300


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn toxicity from the labelled documents that are not held out."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit(labelled_sample(docs, known, TOXICITY_SAMPLE))


def fit_languages(docs: DataFrame) -> languages.LanguageModel:
    """Learn the languages of the documents that are not held out."""
    known = docs.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("lang").alias("label"))
    return languages.fit(labelled_sample(docs, known, LANGUAGE_SAMPLE))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, from 0 to 1."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document and the share of its letters in that language."""
    docs = table(spark, folder, "documents")
    found = languages.identify(F.col("text"), fit_languages(docs)).alias("found")
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), topk.integer_vector(F.col("embedding")).alias("v"))
    found = topk.top_k(vectors, vectors.where("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read back what each record says of its payload."""
    target = run_folder(spark, "warc-archives")
    target = target if "://" in target else f"file://{os.path.abspath(target.removeprefix('file:'))}"
    records = warc.read_archives(warc.write_archives(table(spark, folder, "pages"), target), target)
    return records.select(
        "page_id",
        F.coalesce(F.octet_length("payload"), "full_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "full_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with the vocabulary in ``TOKENIZER_DIR`` and decode it again; digests of both."""
    vocabulary = pieces.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = table(spark, folder, "documents").select("doc_id", pieces.encode(F.col("text"), vocabulary).alias("ids"))
    return encoded.select(
        "doc_id",
        pieces.count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(pieces.decode(F.col("ids"), vocabulary).cast("binary"), 256).alias("decoded_sha256"),
    )


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a language model of four fifths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    trained = katz.fit(docs.where(~held_out(F.col("doc_id"), 1)).select("text"))
    return katz.score(docs, trained).select(
        "doc_id",
        held_out(F.col("doc_id"), 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(trained.model.total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources in the proportions 5 : 2 : 1 takes."""
    docs = table(spark, folder, "documents")
    keyed = docs.select("doc_id", mixing.document_key("doc_id", "source", "text").alias("key"))
    taken = (F.col("size") * F.size("places")).cast("long").alias("taken")
    return keyed.join(mixing.plan(docs), "key").select("doc_id", "size", "source_size", "target", taken)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """I-Match fingerprints of each document and of a half-replaced version, and how alike they are."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    both = imatch.edited(docs).select(
        "doc_id",
        "next_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "text",
        "edited",
    )
    prints = stored(imatch.fingerprints(both, imatch.lexicon(docs), "text", "edited"), "imatch-fingerprints")
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("text").alias("next"))
    return prints.join(following, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        imatch.as_text(F.col("text")).alias("fingerprint"),
        imatch.as_text(F.col("edited")).alias("edited_fingerprint"),
        imatch.likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        imatch.likeness(F.col("text"), F.col("next")).alias("near_next"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length."""
    found = extraction.main_text(table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols and repetitions in each document, and whether it is worth keeping."""
    docs = table(spark, folder, "documents")
    judged = quality.judge(docs, (F.col("n_words") >= 50) & (100 * F.col("n_repeat_words") <= 50 * F.col("n_words")))
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(*names, (~F.col("passed")).alias("base_failed"), "kept")


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Near misses of another label for every fiftieth embedding and each of its five positives.

    Every seventh row carries the next label, as if it had been labelled wrongly.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("long").alias("label")
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), label, topk.integer_vector(F.col("embedding"), 256).alias("v"))
    return negatives.hard_negatives(vectors, vectors.where("id % 50 = 0"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the byte-level and the SentencePiece vocabulary in ``TOKENIZER_DIR`` match in each document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = alignment.align(table(spark, folder, "documents"), alignment.Tokenizers.from_files(*files))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

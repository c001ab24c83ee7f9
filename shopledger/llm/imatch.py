"""I-Match fingerprints with randomised lexicons.

I-Match keeps the terms of a document whose inverse document frequency lies in a band:
common words say nothing, and the rarest are typing errors, names and numbers. The
sorted distinct terms left over are hashed. One changed term changes that hash, so the
fingerprint holds several, each over another random subset of the lexicon, and the
share of equal hashes says how alike two documents are.

The subsets come in families of nested ones, each half as large as the one before. A
document uses the smallest subset of a family that still holds any of its terms, so
that texts of ten words and of ten thousand are told apart equally well.

Terms in the band occur in a fixed share of all documents, so their number is bounded
by the terms of an average document over that share, not by the corpus. They are kept as
a bitmap of hashed terms, which a scalar subquery hands to every task; a term outside
the band passes if it falls on a set bit, in every document alike. Everything here is
a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.storage import stored
from shopledger.operators.numbering import number_rows

#: Share of the documents that a term of the lexicon occurs in.
RAREST, COMMONEST = 0.001, 0.05
#: Bits of the bitmap; it is an array of 64-bit words.
SLOTS = 1 << 19
FAMILIES = 16


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text; empty for a text without words."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"))
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def lexicon(docs: DataFrame, text: str = "text", rarest: float = RAREST, commonest: float = COMMONEST) -> DataFrame:
    """The terms in the frequency band as a one-row table with the bitmap ``bits``."""
    read = docs.select(terms(F.col(text)).alias("terms"))
    total = docs.count()
    band = (
        read.select(F.explode("terms").alias("term"))
        .groupBy("term").count()
        .where((F.col("count") >= max(2, rarest * total)) & (F.col("count") <= max(2, commonest * total)))
    )
    slot = F.pmod("term", F.lit(SLOTS))
    words = band.select(F.shiftright(slot, 6).alias("word"), slot.alias("slot")).groupBy("word").agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")
    )
    every = docs.sparkSession.range(SLOTS // 64).withColumnRenamed("id", "word").join(words, "word", "left")
    pairs = F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return stored(every.agg(pairs.alias("p")).select(F.transform("p", lambda x: x["bits"]).alias("bits")), "imatch-lexicon")


def known(terms: Column, bits: Column) -> Column:
    """The terms that the lexicon's ``bits`` hold; all of them if it holds none."""
    kept = F.filter(terms, lambda t: F.getbit(F.get(bits, F.shiftright(F.pmod(t, F.lit(SLOTS)), 6).cast("int")), F.pmod(t, F.lit(64)).cast("int")) == 1)
    return F.when(F.size(kept) > 0, kept).otherwise(terms)


def family_hash(terms: Column, family: int) -> Column:
    """Hash of the sorted terms in the smallest lexicon of a family that holds any of ``terms``."""

    def place(t: Column) -> Column:
        return F.xxhash64(t, F.lit(family))

    # Places fill the range of a long; the n-th lexicon of a family holds its lowest 2 ** -n part.
    first = F.array_min(F.transform(terms, place)).cast("double") + F.lit(2.0**63)
    edge = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(first, F.lit(1.0)))) + 1) - F.lit(2.0**63)
    edge = F.least(edge, F.lit(2.0**63 - 1024)).cast("long")
    # The outer function binds the edge to a variable, so that it is computed once and not per term.
    found = F.transform(F.array(edge), lambda e: F.xxhash64(F.array_sort(F.filter(terms, lambda t: place(t) < e))))
    return F.when(F.size(terms) > 0, found[0]).otherwise(F.lit(0).cast("long"))


def fingerprints(docs: DataFrame, lexicon: DataFrame, *texts: str) -> DataFrame:
    """Replace each text column by its fingerprint, an array of ``FAMILIES`` hashes."""
    rest = [c for c in docs.columns if c not in texts]
    found = docs.select(*rest, *[terms(F.col(t)).alias(t) for t in texts], lexicon.scalar().alias("_bits"))
    found = found.select(*rest, *[known(F.col(t), F.col("_bits")).alias(t) for t in texts])
    return found.select(*rest, *[F.array(*[family_hash(F.col(t), k) for k in range(FAMILIES)]).alias(t) for t in texts])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes of two fingerprints, from 0 to 1."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x) / F.lit(float(FAMILIES))


def as_text(prints: Column) -> Column:
    """A fingerprint as one string of hexadecimal digits, eight per hash."""
    return F.array_join(F.transform(prints, lambda x: F.lower(F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")


def edited(docs: DataFrame) -> DataFrame:
    """Every text and a version whose last half comes from the start of the next document.

    ``docs`` has a unique ``doc_id`` and ``text`` (null counts as empty); after the last
    document comes the first. Returns ``doc_id``, ``next_id``, ``text`` and ``edited``.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    lengths = docs.select("doc_id", F.floor(F.length(text) / 2).alias("half"))
    order = stored(number_rows(lengths, ["doc_id"], name="place"), "imatch-order")
    total = order.count()
    # For each document, the one before it and how much of its start that one takes.
    before = order.select(F.col("doc_id").alias("before_id"), "half", (F.pmod("place", F.lit(max(1, total))) + 1).alias("place"))
    before = stored(order.select("doc_id", "place").join(before, "place").select("doc_id", "before_id", "half"), "imatch-before")
    texts = docs.select("doc_id", text)
    heads = texts.join(before, "doc_id").select(
        F.col("before_id").alias("doc_id"), F.col("doc_id").alias("next_id"), F.substring("text", F.lit(1), F.col("half").cast("int")).alias("head")
    )
    length = F.length("text")
    own = F.substring("text", F.lit(1), (length - F.floor(length / 2)).cast("int"))
    return texts.join(heads, "doc_id").select("doc_id", "next_id", "text", F.concat(own, F.col("head")).alias("edited"))

"""Log-probability of texts under a Katz backoff model of word pairs.

A pair of words seen in training has its count discounted by Good-Turing; what the
discounts leave over goes to the words not seen after the first word, in proportion
to their own probability. A backoff weight per first word makes the probabilities
after it add up to exactly one. Words are discounted in the same way, and what that
leaves over is the probability of an unknown word.

All counts come from Spark aggregations over every training document. The numbers of
the most common words and pairs travel to the tasks, and each document is first scored
as if no other pair and no other word had been seen. Corrections for rarer words and
pairs come from partitioned tables. Every pair counts, however rare it is. Pairs move
between tasks as arrays, one for each part of the pairs, not as rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.storage import free, stored
from shopledger.llm.workers import kept, send_package

#: Frequent words are at most this many of the most common; bits of their numbers.
MOST_WORDS = 1 << 18
BITS = 20
#: Pairs with at least this share of the training tokens are few by that very definition.
SHARE = 0.5**20
#: Training tokens for each part of the pairs.
PART_TOKENS = 500_000
#: Counts above this are trusted as they are.
TRUSTED = 5
#: Texts that a task describes at once.
SLICE = 1024
#: Stands for the end of a text; no word is empty.
END = b""
#: Pairs of one part; ``first`` holds the keys of pairs of frequent words, whose ``second`` is null.
TOTALS = pa.schema([
    ("part", pa.int32()), ("rarer", pa.bool_()), ("first", pa.binary()), ("second", pa.binary()), ("n", pa.binary()), ("seen", pa.list_(pa.int64())),
])
#: What texts ask of the pairs, or, without ``key``, their own first sums.
ASKED = ["part", "row", "key", "n", "score", "base", "known"]
SPENT = "first long, chance double, own double"
TOTALS_TYPE = "part int, rarer boolean, first binary, second binary, n binary, seen array<long>"


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A negative 64-bit number for each word."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(7)), np.uint64, len(words))
    return (hashes >> np.uint64(1) | np.uint64(1 << 63)).view(np.int64)


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, then the end mark."""
    return [*(text or b"").lower().split(), END]


def all_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``tokens`` of binary texts one after another, as places in the hashes of the distinct ones; sizes of the texts."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null(b"").view(pa.string())))
    coded = words.flatten().dictionary_encode()
    # White space at either end of a text leaves an empty word there.
    distinct = [*coded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist(), END]
    at = coded.indices.to_numpy()
    real = at != distinct.index(END)
    sizes = np.bincount(np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())[real], minlength=len(texts))
    return np.insert(at[real], np.cumsum(sizes), len(distinct) - 1), word_hashes(distinct), sizes + 1


def discounts(seen: dict[int, int]) -> np.ndarray:
    """Factor for each count from 0 to ``TRUSTED`` + 1, from how many types have each count.

    Where a small corpus gives no sensible Good-Turing value, a count loses one half.
    """
    factors = np.ones(TRUSTED + 2)
    last = (TRUSTED + 1) * seen.get(TRUSTED + 1, 0) / max(1, seen.get(1, 0))
    for r in range(1, TRUSTED + 1):
        star = (r + 1) * seen.get(r + 1, 0) / max(1, seen.get(r, 0)) / r
        factor = (star - last) / (1 - last) if last < 1 else 0.0
        factors[r] = factor if 0.1 < factor < 1 else (r - 0.5) / r
    return factors


@dataclass
class KatzModel:
    """What tasks need besides the partitioned tables; the size of all arrays is bounded."""

    hashes: np.ndarray  # frequent words, sorted
    counts: np.ndarray
    total: int
    types: int
    word_factors: np.ndarray
    unknown: float  # probability of an unknown word
    pair_factors: np.ndarray
    scale: np.ndarray  # factor for the pairs seen after each frequent word
    backoff: np.ndarray  # log10 of the weight of each frequent word
    common: np.ndarray  # keys of the most common pairs, sorted, and what each adds to a score
    gains: np.ndarray
    key: int

    def word_probability(self, count: np.ndarray) -> np.ndarray:
        kept_share = self.word_factors[np.minimum(count, TRUSTED + 1)]
        return np.where(count > 0, kept_share * count / max(1, self.total), self.unknown)

    def base(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + 0.5) / (self.total + 0.5 * (self.types + 1)))

    def gain(self, key: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What pairs of frequent words, seen ``n`` times, add to a score that takes them as not seen."""
        first, second = key >> BITS, key & ((1 << BITS) - 1)
        chance = self.pair_factors[np.minimum(n, TRUSTED + 1)] * n / self.counts[first] * self.scale[first]
        return np.log10(chance) - np.log10(self.word_probability(self.counts[second])) - self.backoff[first]

    def common_gain(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are those of the most common pairs, and what these add."""
        at = np.searchsorted(self.common, key)
        at[at == len(self.common)] = 0
        found = self.common[at] == key if len(self.common) else np.zeros(len(key), bool)
        return found, self.gains[at[found]]

    def part(self, key: np.ndarray) -> np.ndarray:
        """The part that each key belongs to: pairs with the same first word meet, unless it is very common."""
        parts = 1 + self.total // PART_TOKENS
        by = key.copy()
        frequent = np.flatnonzero((key >= 0) & (key < 1 << 2 * BITS))
        first = key[frequent] >> BITS
        alone = self.counts[first] < self.total / 2048
        by[frequent[alone]] = first[alone]
        mixed = by.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        return (mixed % np.uint64(parts)).astype(np.min_scalar_type(parts))


class _Numbers:
    """Numbers of the frequent words, and what these add to a score; the last value stands for all other words."""

    def __init__(self, model: KatzModel):
        self.model = model
        self.word = np.log10(model.word_probability(np.append(model.counts, 0)))
        self.base = model.base(np.append(model.counts, 0))
        self.backoff = np.append(model.backoff, 0.0)

    def __getitem__(self, word: bytes) -> int:
        """The number of a frequent word, -1 for others."""
        return max(-1, int(self._codes(word_hashes([word]))[0]))

    def _codes(self, hashes: np.ndarray) -> np.ndarray:
        known = np.append(self.model.hashes, 0)
        at = np.searchsorted(known[:-1], hashes)
        return np.where(known[at] == hashes, at, hashes)

    def codes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of all tokens and of the token before each, and how many tokens each text has.

        A code is the number of a frequent word or the negative hash of another one.
        The end mark, with which every text closes, also stands before the next one.
        """
        at, hashes, sizes = all_tokens(texts)
        now = self._codes(hashes)[at]
        return now, np.roll(now, 1), sizes


def _keys(now: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One number for each pair of codes: both numbers of frequent words, or else a hash from 2 ** 62 on."""
    mixed = (before.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + now.astype(np.uint64)) & np.uint64((1 << 62) - 1)
    return np.where((now >= 0) & (before >= 0), (before << BITS) | now, mixed.astype(np.int64) | (1 << 62))


def _packed(values: np.ndarray) -> bytes:
    """64-bit values without the high bytes that all lack, after the number of bytes left.

    Bytes of equal weight stand next to each other, which compresses well.
    """
    width = max(1, (int(values.view(np.uint64).max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(column: pa.Array | pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    """All values of a column of ``_packed`` ones; nulls have none."""
    found = [np.zeros((0, 8), np.uint8)]
    for packed in column:
        if packed.is_valid:
            data = np.frombuffer(packed.as_buffer(), np.uint8)
            planes = data[1:].reshape(data[0], -1)
            found.append(np.zeros((planes.shape[1], 8), np.uint8))
            found[-1][:, : data[0]] = planes.T
    return np.concatenate(found).view(kind).ravel()


def _one_part_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, those with packed columns one at a time, to bound what a task holds."""
    for batch in batches:
        yield from (batch.slice(at, 1) for at in range(len(batch))) if "key" in batch.schema.names else [batch]


def _dealt(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with its values of every column packed."""
    order = np.argsort(part, kind="stable")
    some, at = np.unique(part[order], return_index=True)
    packed = [pa.array([_packed(x) for x in np.split(v[order], at[1:])][: len(some)], pa.binary()) for v in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *packed], ["part", *columns])


def _asked(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Rows with all columns of ``ASKED``, null where they are missing."""
    names = rows.schema.names
    return pa.RecordBatch.from_arrays([rows.column(c) if c in names else pa.nulls(len(rows), pa.binary()) for c in ASKED], ASKED)


def _summed(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, where each one comes first, and the sums of its values."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    return key[start], order[start], *(np.add.reduceat(v[order], start) if len(key) else v for v in values)


def _total_pairs(counted: pa.Table) -> pa.Table:
    """Add up the counts of one part: a row for the pairs of frequent words and one for all others."""
    first, second, n = (_unpacked(counted.column(c)) for c in ("first", "second", "n"))
    rarer = (first < 0) | (second < 0)
    rows = []
    for pick in (~rarer, rarer):
        a, b, count = first[pick], second[pick], n[pick]
        _, at, count = _summed(_keys(b, a) if pick is rarer else a, count)
        seen = [int((count == r).sum()) for r in range(TRUSTED + 2)]
        rows.append({"rarer": pick is rarer, "first": _packed(a[at]), "second": _packed(b[at]) if pick is rarer else None, "n": _packed(count), "seen": seen})
    return pa.Table.from_pylist([{"part": counted.column("part")[0].as_py()} | r for r in rows], TOTALS)


def _with(pairs: DataFrame, word: str, table: DataFrame) -> DataFrame:
    """Join what ``table`` says of rarer words; frequent ones, which the model describes, get zeros."""
    zeros = {f.name: F.lit(0).cast(f.dataType) for f in table.schema if f.name != word}
    return pairs.where(F.col(word) >= 0).withColumns(zeros).unionByName(pairs.where(F.col(word) < 0).join(table, word))


def _weights(chance: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factor for the pairs seen after a word and log10 of its backoff weight.

    ``chance`` adds up the probabilities of these pairs, ``own`` those of their second words.
    """
    # After a word that is only ever followed by trusted pairs, a last trace is left for the rest.
    scale = np.where(chance > 1 - 1e-6, (1 - 1e-6) / np.maximum(chance, 1e-9), 1.0)
    return scale, np.log10((1 - chance * scale) / np.maximum(1 - own, 1e-12))


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in columns.items()})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = [_batch(word=[], n=[])]
        for start in range(0, len(batch), SLICE):
            at, hashes, _ = all_tokens(batch.column(0).slice(start, SLICE))
            seen.append(_batch(word=hashes, n=np.bincount(at, minlength=len(hashes))))
        word, n = (np.concatenate([x.column(c).to_numpy() for x in seen]) for c in ("word", "n"))
        word, _, n = _summed(word, n)
        yield _batch(word=word[n > 0], n=n[n > 0])


def _of_counts(table: DataFrame) -> dict[int, int]:
    """How many rows have each small count."""
    return {r["n"]: r["count"] for r in table.where(F.col("n") <= TRUSTED + 1).groupBy("n").count().collect()}


def _least(words: DataFrame) -> int:
    """The smallest power of two that at most ``MOST_WORDS`` words reach with their counts."""
    of_length = {r["bits"]: r["count"] for r in words.groupBy(F.length(F.bin("n")).alias("bits")).count().collect()}
    left = MOST_WORDS
    for bits in sorted(of_length, reverse=True):
        left -= of_length[bits]
        if left < 0:
            return 1 << bits
    return 1


@dataclass
class Trained:
    """A fitted model: what tasks carry, and the partitioned tables for the rest."""

    model: KatzModel
    sent: Broadcast
    pairs: DataFrame  # pairs of frequent words: part, key and n, both packed
    rarer: DataFrame  # rarer words and their pairs: key, score, base

    @property
    def corrections(self) -> DataFrame:
        """What every seen pair and every rarer word adds to a score, as rows: ``key``, ``score``, ``base``."""
        sent = self.sent

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _one_part_each(batches):
                key = _unpacked(batch.column("key"))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(sent.value.gain(key, _unpacked(batch.column("n"))))], ["key", "score"])

        return self.rarer.unionByName(self.pairs.mapInArrow(rows, "key long, score double").withColumn("base", F.lit(0.0)))


def fit(texts: DataFrame) -> Trained:
    """Count words and pairs in the only column of ``texts``; nulls are empty texts.

    Without any row, every word is unknown and has probability one.
    """
    send_package(texts.sparkSession)
    send = texts.sparkSession.sparkContext.broadcast
    texts = texts.select(F.col(texts.columns[0]).cast("binary").alias("text"))
    words = stored(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "katz-words")
    total, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    seen = _of_counts(words)
    factors = discounts(seen)
    left = sum((1 - factors[r]) * r * seen.get(r, 0) for r in range(1, TRUSTED + 1)) / max(1, total)
    unknown = left if total and left > 0 else 1 / (total + 1)
    if total and not left:
        factors = factors * (1 - unknown)
    least = _least(words)
    frequent = words.where(F.col("n") >= least).toPandas().sort_values("word")
    none = np.zeros(0, np.int64)
    model = KatzModel(
        frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64), total, types, factors, unknown,
        np.ones(TRUSTED + 2), np.ones(len(frequent)), np.zeros(len(frequent)), none, np.zeros(0), hash((total, types, unknown)),
    )
    counting = send(model)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = kept(_Numbers, counting.value)
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                now, before, _ = numbers.codes(batch.column(0).slice(at, SLICE))
                key, at, n = _summed(_keys(now, before), np.ones(len(now), np.int64))
                rarer = key >= 1 << 62
                yield _dealt(numbers.model.part(key), first=np.where(rarer, before[at], key), second=np.where(rarer, now[at], 0), n=n)

    counted = texts.mapInArrow(count_pairs, "part int, first binary, second binary, n binary")
    packed = stored(counted.groupBy("part").applyInArrow(_total_pairs, TOTALS_TYPE), "katz-pairs")
    of_counts = packed.select(F.posexplode("seen").alias("r", "types")).groupBy("r").agg(F.sum("types").alias("types")).collect()
    model.pair_factors = pair_factors = discounts({r["r"]: r["types"] for r in of_counts})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch(**{c: _unpacked(batch.column(c)) for c in ("first", "second", "n")})

    rarer_words = words.where(F.col("n") < least)
    others = packed.where("rarer").select("first", "second", "n").mapInArrow(rows, "first long, second long, n long")
    for word in ("second", "first"):
        others = _with(others, word, rarer_words.select(F.col("word").alias(word), F.col("n").alias(f"{word}_n")))
    others = stored(others, "katz-rarer-pairs")
    pairs = packed.where("not rarer").select("part", F.col("first").alias("key"), "n")

    def of_word(number: np.ndarray, frequent: np.ndarray, rarer: pa.Array) -> np.ndarray:
        return np.where(number >= 0, np.append(frequent, 0)[np.maximum(number, -1)], rarer.to_numpy())

    def pair_probability(batch: pa.RecordBatch, model: KatzModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        if "key" in batch.schema.names:
            key, n = _unpacked(batch.column("key")), _unpacked(batch.column("n"))
            first, second = key >> BITS, key & ((1 << BITS) - 1)
            first_n, second_n = model.counts[first], model.counts[second]
        else:
            first, second, n = (batch.column(c).to_numpy() for c in ("first", "second", "n"))
            first_n, second_n = of_word(first, model.counts, batch.column("first_n")), of_word(second, model.counts, batch.column("second_n"))
        return first, second, pair_factors[np.minimum(n, TRUSTED + 1)] * n / first_n, model.word_probability(second_n)

    def spent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _one_part_each(batches):
            first, _, chance, own = pair_probability(batch, counting.value)
            first, _, chance, own = _summed(first, chance, own)
            yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(chance), pa.array(own)], ["first", "chance", "own"])

    used = pairs.mapInArrow(spent, SPENT).unionByName(others.mapInArrow(spent, SPENT))
    used = stored(used.groupBy("first").agg(F.sum("chance").alias("chance"), F.sum("own").alias("own")), "katz-seen-after")
    after_frequent = used.where(F.col("first") >= 0).toPandas()
    chance, own = np.zeros(len(frequent)), np.zeros(len(frequent))
    chance[after_frequent["first"]], own[after_frequent["first"]] = after_frequent["chance"], after_frequent["own"]
    model.scale, model.backoff = _weights(chance, own)

    def most_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _one_part_each(batches):
            key, n = _unpacked(batch.column("key")), _unpacked(batch.column("n"))
            yield _batch(key=key[n >= total * SHARE], n=n[n >= total * SHARE])

    common = pairs.mapInArrow(most_common, "key long, n long").toPandas().sort_values("key")
    model.common = common["key"].to_numpy(np.int64)
    model.gains = model.gain(model.common, common["n"].to_numpy(np.int64))
    model.key = hash((model.key, model.backoff.tobytes()))
    sent = send(model)

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second, pair_chance, word_chance = pair_probability(batch, sent.value)
            scale, backoff = _weights(batch.column("chance").to_numpy(), batch.column("own").to_numpy())
            scale, backoff = (np.where(first >= 0, np.append(x, 0)[np.maximum(first, -1)], y) for x, y in ((sent.value.scale, scale), (sent.value.backoff, backoff)))
            gain = np.log10(pair_chance * scale) - np.log10(word_chance) - backoff
            yield pa.RecordBatch.from_arrays([pa.array(_keys(second, first)), pa.array(gain)], ["key", "score"])

    def backoffs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = _weights(batch.column("chance").to_numpy(), batch.column("own").to_numpy())[1]
            yield pa.RecordBatch.from_arrays([batch.column("first"), pa.array(weight)], ["key", "score"])

    share = F.element_at(F.array(*[F.lit(float(x)) for x in factors[1:]]), F.least("n", F.lit(TRUSTED + 1)).cast("int"))
    rare = rarer_words.select(
        F.col("word").alias("key"),
        (F.log10(share * F.col("n") / F.lit(float(max(1, total)))) - float(np.log10(unknown))).alias("score"),
        F.log10((F.col("n") + 0.5) / 0.5).alias("base"),
    )
    after_rarer = used.where(F.col("first") < 0)
    seen_pairs = _with(others, "first", after_rarer).mapInArrow(gains, "key long, score double")
    # Each token also stands before another one, so a rarer word's backoff weight is a second row under its key.
    weights = seen_pairs.unionByName(after_rarer.mapInArrow(backoffs, "key long, score double"))
    tables = stored(weights.withColumn("base", F.lit(0.0)).unionByName(rare), "katz-tables")
    free(words, others, used)
    counting.destroy()
    return Trained(model, sent, pairs, tables)


def score(docs: DataFrame, trained: Trained, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text: ``doc_id``, ``n_tokens``, ``n_known``, ``base``, ``score``.

    ``n_known`` counts tokens seen in training, ``base`` is the score by add-one-half
    word frequencies. A null text is empty and has one token, its end. Rows with the
    same id and text get the same scores.
    """
    sent = trained.sent

    def lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = kept(_Numbers, sent.value)
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                row = part.column("row").to_numpy()
                now, before, sizes = numbers.codes(part.column("text"))
                # First take rarer words and all but the most common pairs as not seen.
                number, number_before, pair = np.maximum(now, -1), np.maximum(before, -1), _keys(now, before)
                common, gains = numbers.model.common_gain(pair)
                more = numbers.word[number] + numbers.backoff[number_before]
                more[common] += gains
                starts = np.cumsum(sizes) - sizes
                sums = {"score": more, "base": numbers.base[number], "known": (number >= 0).astype(np.int64)}
                here = np.repeat(numbers.model.part(row[:1]), len(row))
                yield _asked(_dealt(here, row=row, n=sizes, **{k: np.add.reduceat(v, starts) for k, v in sums.items()}))
                # Then ask for the rest.
                text, rare = np.repeat(np.arange(len(row), dtype=np.uint16), sizes), now < 0
                text, key = np.concatenate((text[~common], text[rare])), np.concatenate((pair[~common], now[rare]))
                order = np.argsort(key)
                order = order[np.argsort(text[order], kind="stable")]
                text, key = text[order], key[order]
                start = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1]))[: len(key)])
                n = np.diff(np.append(start, len(key)))
                yield _asked(_dealt(numbers.model.part(key[start]), row=row[text[start]], key=key[start], n=n))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, more, base = (batch.column(c).to_numpy() for c in ("key", "score", "base"))
            yield _dealt(sent.value.part(key), key=key, score=more, base=base)

    def look_up(asked: pa.Table, known: pa.Table) -> pa.Table:
        counted = known.filter(known.column("n").is_valid())
        others = known.filter(known.column("n").is_null())
        key = _unpacked(counted.column("key"))
        more = np.concatenate((sent.value.gain(key, _unpacked(counted.column("n"))), _unpacked(others.column("score"), np.float64)))
        base = np.concatenate((np.zeros(len(key)), _unpacked(others.column("base"), np.float64)))
        key, _, more, base = _summed(np.concatenate((key, _unpacked(others.column("key")))), more, base)
        own = asked.filter(asked.column("key").is_null())
        asked = asked.filter(asked.column("key").is_valid())
        row, wanted, n = (_unpacked(asked.column(c)) for c in ("row", "key", "n"))
        at = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
        found = np.flatnonzero(key[at] == wanted) if len(key) else at[:0]
        at, n = at[found], n[found]
        # Only words seen in training have a base.
        row, _, *sums = _summed(row[found], more[at] * n, base[at] * n, (base[at] > 0) * n)
        sums = [np.zeros(len(row), np.int64), *sums]
        firsts = [_unpacked(own.column(c), kind) for c, kind in (("n", np.int64), ("score", np.float64), ("base", np.float64), ("known", np.int64))]
        columns = [np.concatenate(x) for x in zip((_unpacked(own.column("row")), *firsts), (row, *sums))]
        return pa.table(columns, ["row", "n_tokens", "score", "base", "n_known"])

    row = F.xxhash64(doc_id, text)
    texts = docs.select(row.alias("row"), F.col(text).cast("binary").alias("text"))
    asked = texts.mapInArrow(lookups, "part int, " + ", ".join(f"{c} binary" for c in ASKED[1:]))
    known = trained.pairs.unionByName(trained.rarer.mapInArrow(deal, "part int, key binary, score binary, base binary"), allowMissingColumns=True)
    sums = asked.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(look_up, "row long, n_tokens long, score double, base double, n_known long")
    found = sums.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")])
    each = docs.select(F.col(doc_id).alias("doc_id"), row.alias("row")).groupBy("row", "doc_id").agg(F.count(F.lit(1)).alias("copies"))
    return (
        each.join(found, "row")
        .select(
            "doc_id",
            *[(F.col(c) / F.col("copies")).cast("long").alias(c) for c in ("n_tokens", "n_known")],
            *[(F.col(c) / F.col("copies")).alias(c) for c in ("base", "score")],
            F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
        )
        .drop("copy")
    )

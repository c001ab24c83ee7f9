"""How the tokens of two tokenizers correspond, over a whole corpus.

Both cut the same bytes, so wherever a token of each ends at the same offset, the text up
to there is covered by whole tokens on both sides. These offsets cut a text into groups of
tokens that say the same, and link the two tokens that end there. How often a pair of ids
is linked in the corpus tells which tokens correspond, say for moving embeddings from one
vocabulary to the other.

Tasks handle texts as Arrow columns. Lists of ids are flattened with the number of their
text beside each; sums of token lengths that start anew in each text give the end offsets;
a hash join on text and end finds the links, and grouping counts the pairs before Spark
adds up the counts of all tasks. Pairs with a fixed share of all links are few by that very
definition, so their counts travel to the tasks; those of rarer pairs come by a join.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.storage import stored
from shopledger.llm.workers import kept, send_package

#: How byte-level vocabularies of this kind cut a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs with at least this share of all links travel to the tasks.
SHARE = 2.0**-18
#: Characters that are aligned at once (a longer text is aligned alone).
CHUNK = 1 << 20
#: A pair of ids as one number: the first id times this, plus the second.
BASE = 1 << 20
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
_ALIGNED = pa.schema([
    ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
    ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
])


@dataclass(frozen=True)
class Tokenizers:
    """The contents of a byte-level BPE vocabulary (``tokenizers`` JSON) and of a SentencePiece model."""

    byte_level: bytes
    pieces: bytes

    @classmethod
    def from_files(cls, byte_level: str, pieces: str) -> Tokenizers:
        with open(byte_level, "rb") as one, open(pieces, "rb") as two:
            return cls(one.read(), two.read())

    @property
    def key(self) -> int:
        return hash((self.byte_level, self.pieces))


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all other bytes for the characters from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Side:
    """One tokenizer's ids for a batch of texts, as Arrow columns."""

    def __init__(self, ids: list, tokens: pa.Array, sizes: pa.Array):
        lists = pa.array(ids, pa.large_list(pa.int64()))
        self.counts = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.text, self.ids = pc.list_parent_indices(lists), pc.list_flatten(lists)
        ends = pc.cumulative_sum(sizes.take(self.ids))
        last = np.append(0, ends.to_numpy())[np.cumsum(self.counts)]
        self.starts = np.append(0, last[:-1]) if len(last) else last
        self.stops = last
        self.ends = pc.subtract(ends, pa.array(self.starts).take(self.text))
        self.bytes = tokens.take(self.ids)

    def covers(self, texts: list[bytes]) -> np.ndarray:
        """Which texts the tokens' bytes spell out exactly."""
        data = memoryview(self.bytes.buffers()[2] or b"").cast("B")
        return np.array([data[a:b] == t for a, b, t in zip(self.starts.tolist(), self.stops.tolist(), texts, strict=True)], bool)

    def table(self, name: str, good: pa.Array) -> pa.Table:
        return pa.table({"text": self.text, "end": self.ends, name: self.ids}).filter(good.take(self.text))


class Aligner:
    """Aligns batches of texts in a task."""

    def __init__(self, files: Tokenizers):
        import sentencepiece
        import tiktoken

        characters = byte_characters()
        document = json.loads(files.byte_level)
        special = {t["content"] for t in document.get("added_tokens", []) if t.get("special")}
        vocabulary = {bytes(characters[c] for c in t): i for t, i in document["model"]["vocab"].items() if t not in special}
        self.first = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        one = [b""] * (1 + max(vocabulary.values()))
        for token, i in vocabulary.items():
            one[i] = token
        two = [self._piece(i) for i in range(self.second.vocab_size())]
        self.tokens = [pa.array(x, pa.large_binary()) for x in (one, two)]
        self.sizes = [pc.binary_length(x) for x in self.tokens]
        self.most = max(len(one), len(two))
        self.names = pa.array([f"{i}{end}" for end in ",|;" for i in range(self.most)], pa.large_string())

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str]) -> pa.RecordBatch:
        """One row as in ``ALIGNED`` per text."""
        spelled = [f" {t}".encode() if t else b"" for t in texts]
        a = Side([self.first.encode_ordinary(f" {t}") if t else [] for t in texts], self.tokens[0], self.sizes[0])
        b = Side(self.second.encode(texts, num_threads=1), self.tokens[1], self.sizes[1])
        good = a.covers(spelled) & b.covers(spelled) & np.array([bool(t) for t in texts], bool)
        left, right = (side.table(name, pa.array(good)) for side, name in ((a, "a"), (b, "b")))
        links = left.join(right, ["text", "end"], join_type="inner", use_threads=False)
        groups = links.group_by(["text", "end"], use_threads=False).aggregate([])
        pair = pc.add(pc.multiply(links["a"], BASE), links["b"])
        counted = pa.table({"text": links["text"], "pair": pair}).group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")])
        counted = counted.sort_by([("text", "ascending"), ("pair", "ascending")])
        n = len(texts)
        offsets = np.append(0, np.cumsum(_per_text(counted["text"], n))).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.where(good, a.counts, 0)),
                pa.array(np.where(good, b.counts, 0)),
                pa.array(_per_text(groups["text"], n)),
                pa.array(_per_text(links["text"], n)),
                pa.array(self._digests(left, right, groups, n), pa.string()),
                pa.ListArray.from_arrays(offsets, counted["pair"].combine_chunks()),
                pa.ListArray.from_arrays(offsets, counted["count_all"].combine_chunks()),
            ],
            schema=_ALIGNED,
        )

    def _digests(self, left: pa.Table, right: pa.Table, groups: pa.Table, n: int) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens.

        Every id is looked up as text with the mark that follows it; the column of these
        is the written form itself, one text after the other.
        """
        def place(table: pa.Table) -> np.ndarray:
            return table["text"].to_numpy().astype(np.int64) << 40 | table["end"].to_numpy().astype(np.int64)

        borders = np.sort(place(groups))
        sides = []
        for table, name, mark in ((left, "a", 1), (right, "b", 2)):
            group = np.searchsorted(borders, place(table))
            last = np.diff(group, append=-1) != 0
            sides.append((group * 2 + mark - 1, table[name].to_numpy() + self.most * np.where(last, mark, 0)))
        order = np.argsort(np.concatenate([g for g, _ in sides]), kind="stable")
        written = self.names.take(pa.array(np.concatenate([x for _, x in sides])[order]))
        ends = np.frombuffer(written.buffers()[1], np.int64)[: len(written) + 1] if len(written) else np.zeros(1, np.int64)
        tokens = _per_text(left["text"], n) + _per_text(right["text"], n)
        cuts = ends[np.append(0, np.cumsum(tokens))].tolist()
        data = memoryview(written.buffers()[2] or b"")
        return [hashlib.sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(cuts, cuts[1:], strict=False)]


def _per_text(numbers: pa.ChunkedArray, n: int) -> np.ndarray:
    return np.bincount(numbers.to_numpy().astype(np.int64), minlength=n)


def _flat(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Pairs, how often each is linked, and the position of its text, over a batch of rows."""
    pairs, times = batch.column("pairs"), batch.column("times")
    return pc.list_flatten(pairs), pc.list_flatten(times), pc.list_parent_indices(pairs)


def align(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Align the tokens of every text in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups and of links,
    ``groups_sha256``, and how common the text's links are in the corpus: ``count_sum``
    adds up the counts of their pairs, ``n_best`` counts links whose pair is the most
    frequent one of its second id. A text that is null or empty, or whose tokens do not
    spell it out after a space, has no tokens. Rows with the same id are separate texts.
    """
    send_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept(Aligner, tokenizers)
        for batch in batches:
            start, texts, size = 0, [], 0
            for at, text in enumerate(batch.column("text"), 1):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= CHUNK or at == len(batch):
                    found = aligner.align(texts)
                    names = batch.slice(start, len(texts)).select(["row", "doc_id"])
                    yield pa.RecordBatch.from_arrays([*names.columns, *found.columns], [*names.schema.names, *found.schema.names])
                    start, texts, size = at, [], 0

    # A row's number is written beside its result, so it stays the same from here on.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    aligned = stored(numbered.mapInArrow(run, f"row long, doc_id {kind}, {ALIGNED}"), "alignment-links")
    counts = pair_counts(aligned)
    frequent = counts.where(F.col("n") >= F.lit(SHARE) * counts.agg(F.sum("n")).first()[0]).orderBy("pair").toArrow()
    known, common, best = (frequent.column(c).combine_chunks() for c in ("pair", "n", "best"))

    def frequent_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times, text = _flat(batch)
            at = pc.index_in(pairs, value_set=known)
            sums = [np.zeros(len(batch), np.int64) for _ in range(2)]
            there = pc.is_valid(at).to_numpy(zero_copy_only=False)
            for total, value in zip(sums, (common, best.cast(pa.int64())), strict=True):
                worth = pc.multiply(value.take(at.filter(pa.array(there))), times.filter(pa.array(there)))
                np.add.at(total, text.to_numpy()[there], worth.to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums)], ["row", "count_sum", "n_best"])

    def rarer_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times, text = _flat(batch)
            rare = pc.invert(pc.is_in(pairs, value_set=known))
            yield pa.RecordBatch.from_arrays([batch.column("row").take(text.filter(rare)), pairs.filter(rare), times.filter(rare)], ["row", "pair", "times"])

    lists = aligned.select("row", "pairs", "times")
    rarer = lists.mapInArrow(rarer_links, "row long, pair long, times long").join(counts, "pair")
    worth = (F.col("times") * F.col("n")).alias("count_sum"), (F.col("times") * F.col("best").cast("long")).alias("n_best")
    sums = lists.mapInArrow(frequent_links, "row long, count_sum long, n_best long").unionByName(rarer.select("row", *worth))
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row").drop("row")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the corpus: ``pair``, ``n``, and whether it is the ``best`` of its second id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times, _ = _flat(batch)
            found = pa.table({"pair": pairs, "n": times}).group_by("pair", use_threads=False).aggregate([("n", "sum")])
            yield from found.rename_columns({"n_sum": "n"}).select(["pair", "n"]).combine_chunks().to_batches()

    counts = aligned.select("pairs", "times").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("second", F.col("pair") % BASE), "alignment-counts")
    most = counts.groupBy("second").agg(F.max("n").alias("most"))
    return stored(counts.join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "alignment-pairs")

"""Near-duplicate documents by SimHash fingerprints and generalised pigeonhole search.

A document's fingerprint has one bit per position of a 64-bit hash: 1 if more than
half of its word shingles hash to a 1 there. Documents whose fingerprints differ in
few bits are linked, and linked documents form groups.

Finding the links without comparing all pairs rests on a counting argument. Cut the
64 bits into parts and give part ``i`` a threshold ``t_i`` (-1: not searched). If the
numbers ``t_i + 1`` add up to ``distance + 1``, two fingerprints within the distance
differ in at most ``t_i`` bits of some part ``i``. So only fingerprints that agree
that well in a part are compared. Bits that go together are put in the same part, as
otherwise whole parts agree by habit, and the thresholds are the ones with the least
expected work, found by dynamic programming over candidate counts that are estimated
from a sample. The sample only steers the work: any choice finds every link.

Copies share a fingerprint and are compared once. A key that very many fingerprints
share is cut into blocks, and every pair of blocks is a task of its own; a task
reports a spanning forest of its links, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.graph import connected
from shopledger.llm.storage import stored
from shopledger.llm.workers import per_value, send_package

BITS = 64
#: Fingerprints of the sample that estimates candidate counts.
SAMPLE = 2048
#: Fingerprints of one key that a single task compares; more are cut into blocks.
BLOCK = 2048
#: Cost of moving one search key, in comparisons of two fingerprints.
KEY_COST = 500.0


def fingerprint(text: Column, words: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case;
    shingles of ``words`` words count as often as they occur. A text with fewer words
    is one shingle; a text without words, or null, has fingerprint 0.
    """

    return per_value(lambda: partial(_simhash, words=words), pa.int64(), "long")(text.cast("binary"))


def _simhash(text: bytes | None, words: int) -> int:
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    take = min(words, len(tokens)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(tokens) - take].tolist(), ends[take:].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


@dataclass(frozen=True)
class Part:
    """Bit positions searched together, and how many of them may differ."""

    bits: tuple[int, ...]
    threshold: int

    def masks(self) -> list[int]:
        """One mask per choice of ignored bits, as signed 64-bit integers."""
        out = []
        for ignored in combinations(self.bits, self.threshold):
            mask = sum(1 << b for b in self.bits if b not in ignored)
            out.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
        return out


def plan_parts(sample: np.ndarray, total: int, distance: int) -> list[Part]:
    """Parts and thresholds with the least expected work for ``total`` fingerprints.

    ``sample`` holds fingerprints as unsigned integers; it may be empty.
    """
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    spread = bits - bits.mean(axis=0) if len(sample) else np.zeros((0, BITS))
    sd = np.sqrt((spread**2).sum(axis=0)) + 1e-9
    related = np.abs(spread.T @ spread) / np.outer(sd, sd)
    best, best_cost = [], np.inf
    for count in range(1, distance + 3):
        groups = _related_groups(related, count)
        costs = [_costs(sample, group, total, distance) for group in groups]
        # least[s]: cheapest thresholds so far whose t + 1 add up to s
        least: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for cost in costs:
            step: dict[int, tuple[float, tuple[int, ...]]] = {}
            for used, (spent, chosen) in least.items():
                for t in range(-1, distance - used + 1):
                    new = (spent + cost[t + 1], (*chosen, t))
                    step[used + t + 1] = min(step.get(used + t + 1, (np.inf, ())), new)
            least = step
        spent, chosen = least[distance + 1]
        if spent < best_cost:
            best_cost = spent
            best = [Part(tuple(g), t) for g, t in zip(groups, chosen, strict=True) if t >= 0]
    return best


def _related_groups(related: np.ndarray, count: int) -> list[list[int]]:
    """Cut the bits into ``count`` groups of about equal size, related bits together."""
    free, groups = list(range(BITS)), []
    for k in range(count):
        group = [free.pop(0)]
        while len(group) < (BITS * (k + 1)) // count - (BITS * k) // count:
            group.append(free.pop(int(np.argmax(related[np.ix_(free, group)].sum(axis=1)))))
        groups.append(sorted(group))
    return groups


def _costs(sample: np.ndarray, group: list[int], total: int, distance: int) -> list[float]:
    """Expected work for thresholds -1, 0, ..., ``distance`` in one part."""
    mask = np.uint64(sum(1 << b for b in group))
    near = np.zeros(BITS + 1)
    for at in range(len(sample)):
        near += np.bincount(np.bitwise_count((sample[at] ^ sample[at + 1 :]) & mask), minlength=BITS + 1)
    pairs = max(1.0, len(sample) * (len(sample) - 1) / 2)
    chance = np.cumsum(near) / pairs + 0.5 ** len(group)
    keys, out = 1.0, [0.0]
    for t in range(distance + 1):
        out.append(total * keys * KEY_COST + total * total / 2 * min(1.0, chance[t]) * keys)
        keys *= (len(group) - t) / (t + 1)
    return out


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``distance`` bits.

    ``prints`` has one column ``fp`` without repeats. The result, columns ``a`` and
    ``b``, connects exactly the fingerprints that chains of links connect, with far
    fewer rows than there are linked pairs.
    """
    send_package(prints.sparkSession)
    total = max(1, prints.count())  # so that search keys always cost something
    sample = prints.orderBy(F.xxhash64("fp"), "fp").limit(SAMPLE).toPandas()["fp"].to_numpy(np.int64)
    parts = plan_parts(sample.astype(np.uint64), total, distance)
    masks = [m for part in parts for m in part.masks()]
    keys = prints.select(
        "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "value")
    ).select("fp", F.xxhash64("mask", "value").alias("key"))
    large = stored(
        keys.groupBy("key").count().where(F.col("count") > BLOCK).select("key", F.ceil(F.col("count") / (BLOCK // 2)).alias("blocks")),
        "simhash-large-keys",
    )
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fp", F.lit(1)), blocks)
    tasks = (
        keys.join(large, "key", "left")
        .select("fp", "key", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
        .select("fp", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
    )
    dealt = tasks.repartition("task").sortWithinPartitions("task")
    return dealt.mapInArrow(_solver(distance), "a long, b long").distinct()


def _solver(distance: int):
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, fp = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            # The last task of a batch may go on in the next one.
            task = np.concatenate((task, batch.column("task").to_numpy()))
            fp = np.concatenate((fp, batch.column("fp").to_numpy()))
            whole = int(np.searchsorted(task, task[-1])) if len(task) else 0
            yield _forest(task[:whole], fp[:whole], distance)
            task, fp = task[whole:], fp[whole:]
        yield _forest(task, fp, distance)

    return solve


def _forest(task: np.ndarray, fp: np.ndarray, distance: int) -> pa.RecordBatch:
    """A spanning forest of the links within each task; the rows are sorted by task."""
    root, bits = np.arange(len(fp)), fp.view(np.uint64)
    at, step = root[:-1], 1
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(at):
        at = at[at + step < len(fp)]
        at = at[task[at] == task[at + step]]
        near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= distance]
        root = _join(root, near, near + step, found)
        step += 1
    left = np.concatenate([x for x, _ in found]) if found else root[:0]
    right = np.concatenate([y for _, y in found]) if found else root[:0]
    return pa.RecordBatch.from_arrays([pa.array(fp[left]), pa.array(fp[right])], ["a", "b"])


def _join(root: np.ndarray, left: np.ndarray, right: np.ndarray, found: list) -> np.ndarray:
    """Merge the trees that the links left-right connect; note one link for each merge."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        left, right = left[apart], right[apart]
        low, high = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        tops, first = np.unique(high, return_index=True)  # each tree joins one lower tree at a time
        found.append((left[first], right[first]))
        root = root.copy()
        root[tops] = low[first]
        while (root != root[root]).any():
            root = root[root]


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``fingerprint`` (signed 64-bit integer) and ``component_id``,
    the smallest id that chains of links reach. One row per input row; rows with a
    null id get a group but never name one unless all ids in it are null. An empty
    table gives an empty result.
    """
    marked = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), words).alias("fp")), "simhash-fingerprints")
    prints = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    groups = connected(links(prints.select("fp"), distance))
    placed = prints.join(groups, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    names = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(placed.join(names, "root").select("fp", "component_id"), "simhash-groups")
    return marked.join(named, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def deduplicate(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Keep one document of every near-duplicate group, the one with the smallest ``doc_id``.

    All columns are kept. Of rows that repeat an id one stays; rows without an id all stay.
    """
    groups = near_duplicates(docs, words=words, distance=distance)
    named = groups.where("doc_id = component_id").select("doc_id").distinct()
    order = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    first = docs.join(named, "doc_id", "left_semi").select(F.struct(*docs.columns).alias("row"), F.row_number().over(order).alias("n"))
    return first.where("n = 1").select("row.*").unionByName(docs.where("doc_id is null"))

"""Hard negatives for contrastive training: near misses of another class, per anchor and positive.

An anchor's positives are the rows of its own label that score highest against it. Its
hard negatives are rows of other labels that come close to a positive, but not so close
that they may be unlabelled positives: their score lies in a window below the positive's.

Scores are inner products. The anchors of a block are joined in a minimum spanning tree,
so each lies near its parent. A candidate's score against a child differs from that
against the parent by at most the length of the edge times the candidate's length. The
root is scored against all candidates; along each edge these bounds are carried on, and a
score is computed only where the bounds reach into the anchor's window. That saves work
and changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.storage import stored
from shopledger.llm.topk import _matrix
from shopledger.llm.workers import send_package
from shopledger.operators.ranking import top_k_per_group

#: Anchors in one tree, and candidates that one task scores against it at a time.
ANCHORS, CANDIDATES = 2048, 4096


def spanning_tree(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimum spanning tree over points: order of visits from the root (row 0), parents and edge lengths."""
    n = len(rows)
    parent, distance = np.zeros(n, np.int64), np.full(n, np.inf)
    order, open_ = np.zeros(n, np.int64), np.ones(n, bool)
    at = 0
    for step in range(n):
        order[step], open_[at] = at, False
        new = np.sqrt(((rows - rows[at]) ** 2).sum(axis=1))
        nearer = open_ & (new < distance)
        distance[nearer], parent[nearer] = new[nearer], at
        if step + 1 < n:
            at = int(np.where(open_, distance, np.inf).argmin())
    distance[0] = 0.0
    return order, parent, distance


def bounded_scores(
    anchors: np.ndarray, tree: tuple[np.ndarray, np.ndarray, np.ndarray], rows: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every anchor, the candidates that ``wanted`` names from their score bounds, with exact scores.

    ``wanted(anchor, low, high)`` returns a mask. An anchor's bounds are dropped once its
    last child has used them.
    """
    order, parent, edge = tree
    length = np.sqrt((rows**2).sum(axis=1))
    children = np.bincount(parent[order[1:]], minlength=len(order))
    kept: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for at in order.tolist():
        if at == order[0]:
            low = high = rows @ anchors[at]
        else:
            low, high = kept[parent[at]]
            # A trace more than the bound, for rounding.
            reach = edge[at] * length * (1 + 1e-9) + 1e-6
            low, high = low - reach, high + reach
            children[parent[at]] -= 1
            if not children[parent[at]]:
                del kept[parent[at]]
        found = np.flatnonzero(wanted(at, low, high))
        exact = (rows if len(found) * 2 > len(rows) else rows[found]) @ anchors[at]
        exact = exact[found] if len(exact) > len(found) else exact
        if children[at]:
            low, high = low.copy(), high.copy()
            low[found] = high[found] = exact
            kept[at] = low, high
        yield at, found, exact


def _columns(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return table.column("id").to_numpy(), table.column("label").to_numpy(), _matrix(table.column("v"), width)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by smaller id; equal rows count once."""
    order = np.lexsort((ids, -scores))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(ids[order]) != 0) | (np.diff(scores[order]) != 0)
    return order[fresh][:k]


def _in_blocks(vectors: DataFrame, anchors: DataFrame, solve: Callable, result: str) -> DataFrame:
    """Run ``solve`` on every pair of a block of candidates and a block of anchors.

    Blocks are dealt by hashes, so they are of like size whatever the labels are.
    """
    parts = max(1, -(-anchors.select("id").count() // ANCHORS))
    blocks = max(1, -(-vectors.select("id").count() // CANDIDATES))
    each = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    left = vectors.select("*", F.pmod(F.xxhash64("id", "v", "label"), F.lit(blocks)).cast("int").alias("block"), each)
    right = anchors.select("*", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), every)
    keys = ["part", "block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(solve, result)


def positives(vectors: DataFrame, anchors: DataFrame, k: int, width: int) -> DataFrame:
    """Each anchor's ``k`` highest scoring other rows of its label: ``anchor_id``, ``id``, ``score``, ``rank``."""

    def solve(rows: pa.Table, asked: pa.Table) -> pa.Table:
        ids, labels, data = _columns(rows, width)
        names, classes, points = _columns(asked, width)
        out = []
        if len(ids) and len(names):

            def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                mine = (labels == classes[at]) & (ids != names[at])
                if mine.sum() <= k:
                    return mine
                return mine & (high >= np.partition(low[mine], -k)[-k])

            for at, found, scores in bounded_scores(points, spanning_tree(points), data, wanted):
                best = _best(ids[found], scores, k)
                out.append((np.full(len(best), names[at]), ids[found][best], scores[best].astype(np.int64)))
        return _table(out, ["anchor_id", "id", "score"])

    found = _in_blocks(vectors, anchors, solve, "anchor_id long, id long, score long").distinct()
    return top_k_per_group(found, k, ["anchor_id"], [F.desc("score"), F.asc("id")])


def _table(columns: list[tuple], names: list[str]) -> pa.Table:
    joined = [np.concatenate(x) for x in zip(*columns, strict=True)] if columns else [np.zeros(0, np.int64)] * len(names)
    return pa.table([pa.array(x, pa.int64()) for x in joined], names)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positive_count: int = 5, negative_count: int = 3, window: tuple[int, int] = (50, 95)
) -> DataFrame:
    """Hard negatives of every anchor and positive.

    Both frames have ``id`` (long), ``label`` (long) and ``v`` (array of long; shorter ones
    count as filled up with zeros). Rows with a null take no part. An anchor id given
    twice counts once, and equal rows are one candidate. A negative has another label than
    the anchor, and its score lies between the two percentages of the positive's score in
    ``window``, both included; the highest come first, ties by smaller id. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``; a positive without such rows has none.
    """
    send_package(vectors.sparkSession)
    usable = "id is not null and label is not null and v is not null"
    vectors = stored(vectors.where(usable).select("id", "label", "v"), "negatives-vectors")
    first = F.min(F.struct("label", "v")).alias("x")
    anchors = stored(anchors.where(usable).groupBy("id").agg(first).select("id", "x.label", "x.v"), "negatives-anchors")
    width = vectors.unionByName(anchors).agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0]
    known = stored(positives(vectors, anchors, positive_count, width), "negatives-positives")
    asked = known.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", F.col("id").alias("positive"), "score"))).alias("p"))
    asked = anchors.join(asked, anchors["id"] == asked["anchor_id"]).select("id", "label", "v", "p.positive", "p.score")
    least, most = window

    def solve(rows: pa.Table, asked: pa.Table) -> pa.Table:
        ids, labels, data = _columns(rows, width)
        names, classes, points = _columns(asked, width)
        pairs = list(zip(asked.column("positive").to_pylist(), asked.column("score").to_pylist(), strict=True))
        out = []
        if len(ids) and len(names):

            def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                scores = [s for s in pairs[at][1] if s >= 0]  # below zero, the window is empty
                if not scores:
                    return np.zeros(len(ids), bool)
                return (labels != classes[at]) & (100 * high >= least * min(scores)) & (100 * low <= most * max(scores))

            for at, found, scores in bounded_scores(points, spanning_tree(points), data, wanted):
                scores = scores.astype(np.int64)
                for positive, score in zip(*pairs[at], strict=True):
                    inside = np.flatnonzero((least * score <= 100 * scores) & (100 * scores <= most * score))
                    best = inside[_best(ids[found][inside], scores[inside], negative_count)]
                    n = len(best)
                    out.append((np.full(n, names[at]), np.full(n, positive), np.full(n, score), ids[found][best], scores[best]))
        return _table(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = _in_blocks(vectors, asked, solve, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long").distinct()
    ranked = top_k_per_group(found, negative_count, ["anchor_id", "positive_id", "positive_score"], [F.desc("negative_score"), F.asc("negative_id")])
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

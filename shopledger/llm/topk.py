"""Exact top-k search by inner product as a Voronoi join.

Queries and data are grouped around pivots: every vector belongs to its nearest one.
From a short summary of the groups (how many vectors, how far from the pivot, how
long) follow bounds on the score between any query of one group and any vector of
another. Groups whose lower bounds alone yield enough results set a threshold, and
only data groups whose upper bound reaches it are sent to a query group. Each task
then solves one block of queries against one block of vectors with a matrix product,
and the best of the tasks' answers are the result. The bounds only save work; the
result is that of comparing every query with every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.storage import stored
from shopledger.llm.workers import send_package

#: Data pivots; query vectors per group; vectors per block of a data group.
PIVOTS, QUERIES, BLOCK = 128, 2048, 8192


def integer_vector(embedding: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null if a component is null, NaN or infinite."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, shorter ones filled up with zeros."""
    out = np.zeros((len(column), width))
    for row, value in enumerate(column):
        numbers = value.values.to_numpy(zero_copy_only=False)
        out[row, : len(numbers)] = numbers
    return out


def _near(rows: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest pivot of each row, and the distance to it."""
    square = (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    best = square.argmin(axis=1)
    return best, np.linalg.norm(rows - pivots[best], axis=1)


def _pivots(vectors: DataFrame, count: int, width: int) -> np.ndarray:
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(count).select("v").toArrow()
    return _matrix(chosen.column("v"), width)


def _grouped(vectors: DataFrame, pivots: np.ndarray, name: str) -> DataFrame:
    """Add each vector's group, its distance to the pivot and its length."""
    width = pivots.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("v"), width)
            group, distance = _near(rows, pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("v"), pa.array(group), pa.array(distance), pa.array(np.linalg.norm(rows, axis=1))],
                ["id", "v", "cell", "distance", "length"],
            )

    return stored(vectors.mapInArrow(place, "id long, v array<long>, cell long, distance double, length double"), name)


def _summary(grouped: DataFrame) -> np.ndarray:
    """Per group: number, size, radius and greatest length; at most one row per pivot."""
    rows = grouped.groupBy("cell").agg(F.count("id").alias("n"), F.max("distance").alias("r"), F.max("length").alias("l"))
    return rows.toPandas().sort_values("cell").to_numpy(float).reshape(-1, 4)


def needed(asking: np.ndarray, data: np.ndarray, query_pivots: np.ndarray, pivots: np.ndarray, k: int) -> list[tuple[int, int]]:
    """Pairs of a query group and a data group that may hold one of its ``k`` best."""
    at = data[:, 0].astype(int)
    out = []
    for group, _, radius, _ in asking:
        pivot = query_pivots[int(group)]
        middle = pivots[at] @ pivot
        slack = np.linalg.norm(pivot) * data[:, 2] + radius * data[:, 3] + 1e-6 * (1 + np.abs(middle))
        order = np.argsort(slack - middle)
        enough = np.searchsorted(np.cumsum(data[order, 1]), k + 1)  # one may be the query itself
        least = (middle - slack)[order[enough]] if enough < len(order) else -np.inf
        out += [(int(group), int(cell)) for cell in at[middle + slack >= least]]
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query with the other vectors.

    Both frames have ``id`` (long) and ``v`` (array of long; rows with a null take no
    part, shorter vectors count as filled up with zeros). A vector with the query's own
    id is left out; of equal scores the smaller id comes first. Returns ``query_id``,
    ``rank`` from 1, ``id`` and ``score``; a query without others has no row.
    """
    send_package(vectors.sparkSession)
    vectors, queries = (x.where("id is not null and v is not null").select("id", "v") for x in (vectors, queries))
    width = vectors.unionByName(queries).agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0]
    pivots = _pivots(vectors, PIVOTS, width)
    query_pivots = _pivots(queries, -(-queries.count() // QUERIES), width)
    if not len(pivots) or not len(query_pivots):
        return vectors.where("false").select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.col("id").alias("score"))
    data, asking = _grouped(vectors, pivots, "topk-data"), _grouped(queries, query_pivots, "topk-queries")
    pairs = needed(_summary(asking), _summary(data), query_pivots, pivots, k)
    sent = F.broadcast(vectors.sparkSession.createDataFrame(pairs, "asking long, cell long"))
    sizes = data.groupBy("cell").agg(F.ceil(F.count("id") / BLOCK).alias("blocks"))
    asked = asking.groupBy(F.col("cell").alias("asking")).agg(F.ceil(F.count("id") / QUERIES).alias("parts"))
    tasks = sent.join(F.broadcast(sizes), "cell").join(F.broadcast(asked), "asking")
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    left = (
        data.join(F.broadcast(tasks), "cell")
        .select("asking", "cell", F.pmod(F.xxhash64("id"), "blocks").alias("block"), part, "id", "v")
    )
    right = (
        asking.withColumnRenamed("cell", "asking").join(F.broadcast(tasks), "asking")
        .select("asking", "cell", block, F.pmod(F.xxhash64("id"), "parts").alias("part"), "id", "v")
    )

    def solve(rows: pa.Table, asks: pa.Table) -> pa.Table:
        ids, names = rows.column("id").to_numpy(), asks.column("id").to_numpy()
        a, b = _matrix(asks.column("v"), width), _matrix(rows.column("v"), width)
        if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) >= 2.0**53:
            a, b = (np.array([x.as_py() + [0] * (width - len(x)) for x in t.column("v")], object) for t in (asks, rows))
        order = np.argsort(ids, kind="stable")
        ids, scores = ids[order], a @ b[order].T if len(a) and len(b) else np.zeros((0, 0))
        out = []
        for name, row in zip(names, scores, strict=False):
            own = np.flatnonzero(ids != name)
            best = own[np.argsort(-row[own], kind="stable")[:k]]
            out.append((np.full(len(best), name), ids[best], row[best].astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["query_id", "id", "score"])

    keys = ["asking", "cell", "block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(solve, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

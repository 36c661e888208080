"""Exact nearest vectors by inner product, with two cover trees searched together.

Both the vectors and the queries are put into cover trees: each node has a vector as its
centre and a radius that covers all vectors below it.  For a node of queries and a node of
vectors, the inner product of the centres and the two radii bound every score between them.
A pair of nodes is dropped once that bound is below the worst k-th score of its queries.

The top level of the tree deals the vectors to tasks.  Each query first searches its own
cell, and then only those others that can still hold something better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwise.llm.shared import stored

#: Vectors below which a node isn't divided, and children of a divided node.
LEAF, CHILDREN = 64, 8
#: Queries and vectors that are multiplied at a time.
BLOCK = 1024
#: Vectors, and queries, of a cell that one task compares.
PART = 8192
#: Most cells of the top level, and the vectors that it is chosen from.
CELLS, SAMPLE = 1024, 20_000
#: Longest vector: inner products of such still fit into 64 bits.
LONGEST = 2.0**31
#: Stands for a null id, and for no score yet.
_NULL, _NONE = -(2**63), -(2**63) + 1


def whole_numbers(vector: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if a component is null or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def spread_centres(vectors: np.ndarray, count: int, first: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of up to ``count`` centres, each the farthest from those before; each row's nearest centre and distance."""
    centres, nearest = [first], np.zeros(len(vectors), np.int64)
    far = np.linalg.norm(vectors - vectors[first], axis=1)
    while len(centres) < count and far.max() > 0:
        centres.append(int(far.argmax()))
        there = np.linalg.norm(vectors - vectors[centres[-1]], axis=1)
        closer = there < far
        nearest[closer], far[closer] = len(centres) - 1, there[closer]
    return np.array(centres), nearest, far


@dataclass
class Node:
    """The rows ``low`` to ``high`` of a tree, all within ``radius`` of ``centre``."""

    low: int
    high: int
    centre: np.ndarray
    radius: float
    length: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray) -> tuple[Node, np.ndarray]:
    """The root of a cover tree, and the order of rows that its nodes refer to."""
    order = np.arange(len(vectors))

    def grow(low: int, high: int, first: int) -> Node:
        own = vectors[order[low:high]]
        centre = own[first]
        node = Node(low, high, centre, float(np.linalg.norm(own - centre, axis=1).max()), float(np.linalg.norm(centre)))
        if high - low > LEAF and node.radius > 0:
            # the first child keeps the centre of its parent
            centres, nearest, _ = spread_centres(own, CHILDREN, first)
            sorted_rows = np.argsort(nearest, kind="stable")
            order[low:high] = order[low:high][sorted_rows]
            edges = low + np.searchsorted(nearest[sorted_rows], np.arange(len(centres) + 1))
            places = np.argsort(sorted_rows)[centres] + low
            node.children = [grow(a, b, place - a) for a, b, place in zip(edges, edges[1:], places)]
        return node

    return grow(0, len(vectors), 0), order


def reach(asked: Node, held: Node) -> float:
    """No score between the two nodes is higher, rounding of the sums included."""
    most = (asked.length + asked.radius) * (held.length + held.radius)
    spread = asked.length * held.radius + held.length * asked.radius + asked.radius * held.radius
    return float(asked.centre @ held.centre) + spread + 1e-9 * most + 1e-6


class Best:
    """The ``k`` best scores of each query so far, ties to the smaller id."""

    def __init__(self, least: np.ndarray, k: int):
        self.least, self.k = least.copy(), k
        self.scores = np.full((len(least), k), _NONE)
        self.ids = np.full((len(least), k), np.iinfo(np.int64).max)

    def add(self, low: int, high: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer the queries from ``low`` to ``high`` a column of ``scores`` for each of ``ids``."""
        rows = low + np.flatnonzero((scores >= self.least[low:high, None]).any(axis=1))
        if not len(rows):
            return
        scores = np.column_stack([self.scores[rows], scores[rows - low]])
        ids = np.column_stack([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        best = np.lexsort((ids, -scores), axis=-1)[:, : self.k]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
        self.least[rows] = np.maximum(self.least[rows], self.scores[rows, -1])


def search(queries: np.ndarray, query_rows: np.ndarray, least: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Best:
    """The best of ``vectors`` for each query with a score of at least ``least``, itself (by row) left out."""
    (asked, query_order), (held, order) = cover_tree(queries), cover_tree(vectors)
    best = Best(least[query_order], k)
    queries, query_rows, vectors, rows, ids = queries[query_order], query_rows[query_order], vectors[order], rows[order], ids[order]
    # sums below 2**53 are exact in doubles, which multiply much faster
    exact = (asked.length + asked.radius) * (held.length + held.radius) < 2.0**52
    whole = (queries, vectors) if exact else (queries.astype(np.int64), vectors.astype(np.int64))

    def visit(a: Node, b: Node) -> None:
        if reach(a, b) < best.least[a.low : a.high].min():
            return
        if not a.children and not b.children:
            # a node of equal vectors isn't divided, however many they are
            for low in range(a.low, a.high, BLOCK):
                for start in range(b.low, b.high, BLOCK):
                    high, stop = min(low + BLOCK, a.high), min(start + BLOCK, b.high)
                    scores = (whole[0][low:high] @ whole[1][start:stop].T).astype(np.int64)
                    scores[query_rows[low:high, None] == rows[start:stop]] = _NONE
                    best.add(low, high, scores, ids[start:stop])
        elif b.children and (not a.children or b.radius >= a.radius):
            for child in sorted(b.children, key=lambda child: -reach(a, child)):
                visit(a, child)
        else:
            for child in a.children:
                visit(child, b)

    visit(asked, held)
    back = np.argsort(query_order)
    best.scores, best.ids = best.scores[back], best.ids[back]
    return best


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<f8").reshape(len(column), -1)


def exact_nearest(vectors: DataFrame, asks: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` (from 1), the found ``id_col`` and ``score`` of the ``k`` nearest of each row where ``asks`` holds.

    ``vector_col`` holds arrays of whole numbers; the score is their inner product, ties
    go to the smaller id, and a row isn't its own neighbour.  A query gets all others if they
    are fewer than ``k``.  Vectors that are null, hold nulls, are longer than 2**31 or have
    another number of components than most take no part.  Rows that repeat an id are
    queries and candidates of their own; a null id counts as the smallest number.  An empty
    table gives an empty result, and other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NULL)).alias("id"), F.coalesce(asks, F.lit(False)).alias("asks"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull())).where(length <= LONGEST)
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("count")).orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    width, count = widths
    rows = rows.where(F.size("vector") == width).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "whole-vectors")

    sample = np.array(rows.orderBy(F.xxhash64("id"), "row").limit(SAMPLE).toPandas()["vector"].tolist(), "f8")
    cells = sample[spread_centres(sample, int(min(CELLS, 1 + count / (4 * PART))))[0]]
    top = spark.sparkContext.broadcast(cells)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                far = np.stack([np.linalg.norm(values - centre, axis=1) for centre in top.value])
                parts = [pa.array(far.argmin(0).astype(np.int32)), pa.array(far.min(0)), pa.array([row.tobytes() for row in values], pa.binary())]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), *parts], ["id", "asks", "row", "cell", "far", "vector"])

    dealt = stored(rows.mapInArrow(deal, "id long, asks boolean, row long, cell int, far double, vector binary"), "dealt-vectors")
    # a row for each cell: at most CELLS
    sizes = {cell: (size, radius) for cell, size, radius in dealt.groupBy("cell").agg(F.count("*"), F.max("far")).collect()}
    reaches = spark.sparkContext.broadcast([Node(0, 0, cells[cell], radius, float(np.linalg.norm(cells[cell]))) for cell, (_, radius) in sorted(sizes.items())])
    numbers = sorted(sizes)

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query once for every other cell that can hold a better score."""
        for batch in batches:
            if len(batch):
                values = _matrix(batch["vector"])
                points = [Node(0, 0, value, 0.0, float(np.linalg.norm(value))) for value in values]
                for number, held in zip(numbers, reaches.value):
                    open_ = [reach(point, held) >= least for point, least in zip(points, batch["least"])]
                    yield batch[np.array(open_) & (batch["cell"] != number).to_numpy()].assign(cell=number)

    parts = spark.createDataFrame([(cell, -(-size // PART)) for cell, (size, _) in sizes.items()], "cell int, parts int")

    def found(asked: DataFrame, step: str) -> DataFrame:
        """(row, query_id, id, score) of the best vectors in the cells that ``asked`` queries look at."""
        cuts = asked.groupBy("cell").agg(F.ceil(F.count("*") / PART).cast("int").alias("slots")).join(parts, "cell")
        own = lambda count: F.pmod(F.xxhash64("row"), F.col(count)).cast("int")
        every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        held = dealt.join(F.broadcast(cuts), "cell").select("cell", own("parts").alias("part"), every("slots").alias("slot"), "row", "id", "vector")
        asked = asked.join(F.broadcast(cuts), "cell").select("cell", every("parts").alias("part"), own("slots").alias("slot"), "row", "id", "vector", "least")

        def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            if not len(asked) or not len(held):
                return pd.DataFrame({"row": [], "query_id": [], "id": [], "score": []})
            best = search(_matrix(asked["vector"]), asked["row"].to_numpy(), asked["least"].to_numpy(), _matrix(held["vector"]), held["row"].to_numpy(), held["id"].to_numpy(), k)
            out = {"row": np.repeat(asked["row"], k), "query_id": np.repeat(asked["id"], k), "id": best.ids.ravel(), "score": best.scores.ravel()}
            return pd.DataFrame(out)[best.scores.ravel() != _NONE]

        keys = ["cell", "part", "slot"]
        pairs = asked.groupBy(*keys).cogroup(held.toDF(*held.columns).groupBy(*keys))
        return stored(pairs.applyInPandas(compare, "row long, query_id long, id long, score long"), step)

    queries = dealt.where("asks").select("cell", "row", "id", "vector")
    near = found(queries.withColumn("least", F.lit(_NONE)), "nearest-in-cell")
    rank = F.expr("row_number() OVER (PARTITION BY row ORDER BY score DESC, id)")
    # the k-th score in a query's own cell is what others must reach
    least = near.withColumn("rank", rank).where(F.col("rank") == k).select("row", F.col("score").alias("least"))
    queries = queries.join(least, "row", "left").select(*queries.columns, F.coalesce("least", F.lit(_NONE)).alias("least"))
    queries = stored(queries.mapInPandas(others, "cell int, row long, id long, vector binary, least long"), "queries-elsewhere")
    near = near.union(found(queries, "nearest-elsewhere")).withColumn("rank", rank).where(F.col("rank") <= k)
    known = lambda name: F.nullif(F.col(name), F.lit(_NULL))
    return near.select(known("query_id").alias("query_id"), "rank", known("id").alias(id_col), "score")

"""Exact ranked search for texts, over ball trees of sparse document vectors.

A document's vector has a component for each term of the searched items, which grows with
the term's occurrences and shrinks with the document's length; an item weighs its terms by
how rare they are.  The score is the inner product.  Each task puts its documents into
ball trees.  The centroid and radius of a ball bound the scores inside, so that the most
promising balls are opened first, and the others never once an item has enough better ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwise.llm.shared import batches, stored, texts_as_bytes

#: Items that are searched for at a time; their terms and results fit into every task.
ITEMS_AT_ONCE = 5000
#: Components (documents times terms) of one ball tree, and documents of a ball that isn't divided.
TREE_CELLS, LEAF = 8_000_000, 128
#: One document in so many is searched first, to know what the others must reach.
FIRST_SHARE = 64
#: Bytes of terms: digits, letters (A-Z become a-z), and all of characters beyond ASCII.
_TERM_BYTES = bytes(x if x >= 0x80 or chr(x).isalnum() else 0x20 for x in range(256)).lower()
_NULL = -(2**63)


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of digits, letters and characters beyond ASCII."""
    return text.translate(_TERM_BYTES).split(b" ")


def term_counts(text: bytes, wanted: dict[bytes, int]) -> tuple[int, dict[int, int]]:
    """Number of terms of a text, and occurrences of each ``wanted`` one by its number."""
    counts = Counter(terms_of(text))
    counts.pop(b"", None)
    return counts.total(), {wanted[term]: counts[term] for term in counts.keys() & wanted.keys()}


class BallTree:
    """Centroids and radii over the rows of ``vectors``; node 0 is the root."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.ranges, self.children, centroids, radii = [], [], [], []
        squares = np.einsum("ij,ij->i", vectors, vectors, dtype="f8")

        def distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
            return squares[rows] - 2 * (vectors[rows] @ point).astype("f8") + point.astype("f8") @ point.astype("f8")

        def grow(low: int, high: int) -> int:
            node, rows = len(self.ranges), self.order[low:high]
            self.ranges.append((low, high))
            self.children.append(())
            centroids.append(vectors[rows].mean(axis=0, dtype="f8").astype("f4"))
            far = distances(rows, centroids[-1])
            # single precision may lose a millionth of the squares
            radii.append(np.sqrt(max(far.max(), 0) + 1e-5 * squares[rows].max()))
            if high - low > LEAF:
                one = vectors[rows[far.argmax()]]
                other = vectors[rows[distances(rows, one).argmax()]]
                self.order[low:high] = rows[np.argsort(vectors[rows] @ (other - one), kind="stable")]
                middle = (low + high) // 2
                self.children[node] = grow(low, middle), grow(middle, high)
            return node

        grow(0, len(vectors))
        self.centroids, self.radii = np.array(centroids), np.array(radii)

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """No document below a node scores higher, rounding included."""
        length = np.sqrt(weights @ weights)
        return (self.centroids[:, terms].astype("f8") @ weights + length * self.radii) * (1 + 1e-6) + 1


def search_tree(tree: BallTree, vectors: np.ndarray, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, best: tuple, k: int) -> tuple:
    """``best`` (scores, ids and the least score of use) with the tree's documents taken in."""
    bounds = tree.bounds(terms, weights)
    scores, found, least = best
    heap = [(-bounds[0], 0)]
    while heap and -heap[0][0] >= least:
        _, node = heappop(heap)
        for child in tree.children[node]:
            heappush(heap, (-bounds[child], child))
        if not tree.children[node]:
            rows = tree.order[slice(*tree.ranges[node])]
            # all are whole numbers, and their sums stay below 2**53
            own = (vectors[np.ix_(rows, terms)].astype("f8") @ weights).astype(np.int64)
            good = own >= least
            if good.any():
                scores, found = np.append(scores, own[good]), np.append(found, ids[rows[good]])
                first = np.lexsort((found, -scores))[:k]
                scores, found = scores[first], found[first]
                least = max(least, scores[-1]) if len(scores) == k else least
    return scores, found, least


def _search(spark: SparkSession, docs: DataFrame, items: list[tuple[int, set[bytes]]], k: int) -> DataFrame:
    """``item`` (its number), ``doc_id`` and ``score`` of the best documents, and some more, of each item."""
    wanted = {term: number for number, term in enumerate(sorted(set().union(*(terms for _, terms in items))))}
    table = spark.sparkContext.broadcast(wanted)

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows):
            sizes, found = zip(*(term_counts(text, table.value) for text in texts_as_bytes(batch.column(1))))
            terms, counts = pa.array([list(x) for x in found], pa.list_(pa.int32())), pa.array([list(x.values()) for x in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), terms, counts], ["id", "size", "terms", "counts"])

    counted = stored(docs.mapInArrow(count, "id long, size long, terms array<int>, counts array<long>").where("size > 0"), "term-counts")
    total, words = counted.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    # a row for each term of the items
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = [floor(1000 * log((2 * total + 2) / (2 * holders.get(term, 0) + 1))) for term in range(len(wanted))]
    # terms that no document holds add nothing
    numbers = [np.array(sorted(wanted[term] for term in terms if wanted[term] in holders), np.int64) for _, terms in items]
    asked = spark.sparkContext.broadcast([(terms, np.array(weight, "f8")[terms]) for terms in numbers])

    length = F.expr(f"50 + (50 * size * {total}L) div {max(words, 1)}L")
    parts = F.transform("counts", lambda n: F.call_function("div", F.lit(10**9) * n, 1000 * n + 20 * F.col("length")).cast("int"))
    sparse = counted.where("size(terms) > 0").withColumn("length", length).select("id", "terms", parts.alias("parts"))

    def searched(rows: DataFrame, least: list[int]) -> DataFrame:
        def run(given: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            empty = np.array([], np.int64)
            best = [(empty, empty, bound) for bound in least]
            step = max(LEAF, TREE_CELLS // max(len(wanted), 1))
            for batch in given:
                for start in range(0, batch.num_rows, step):
                    part = batch.slice(start, step)
                    vectors = np.zeros((part.num_rows, len(wanted)), "f4")
                    terms, values = part.column(1), part.column(2)
                    row = np.repeat(np.arange(part.num_rows), terms.value_lengths().to_numpy())
                    vectors[row, terms.flatten().to_numpy()] = values.flatten().to_numpy()
                    tree, ids = BallTree(vectors), part.column(0).to_numpy()
                    for number, (own, weights) in enumerate(asked.value):
                        if len(own):
                            best[number] = search_tree(tree, vectors, ids, own, weights, best[number], k)
            for number, (scores, ids, _) in enumerate(best):
                if len(scores):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), number, np.int32)), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

        return rows.mapInArrow(run, "item int, doc_id long, score long")

    # the k-th score among some documents is a bound for all
    rank = F.expr("row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id)")
    first = searched(sparse.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_SHARE)) == 0), [1] * len(items))
    known = dict(first.withColumn("rank", rank).where(F.col("rank") == k).select("item", "score").collect())
    return searched(sparse, [known.get(number, 1) for number in range(len(items))])


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_col``, ``rank`` (from 1), ``id_col`` and ``score`` of the ``k`` documents that match each item best.

    Terms are runs of digits, letters and characters beyond ASCII; only A-Z are lower-cased.
    An item's terms count once each.  Only scores above 0 are returned, fewer than ``k`` if
    there are no more; ties go to the smaller id.  Null texts have no terms, long texts are
    read whole, and other columns are not read.  Documents that repeat an id are ranked one by
    one.  Items equal in id and text count once; different texts with one id are items of
    their own.  An empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NULL)).alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item_id"), F.coalesce(item_text_col, F.lit("")).alias("text")).distinct()
    items = stored(items, "items")
    groups = -(-items.count() // ITEMS_AT_ONCE)
    found = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, {id_col} long, score long")
    rank = F.expr("row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id)")
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        best = _search(spark, docs, [(row.item_id, set(terms_of(row.text.encode())) - {b""}) for row in own], k)
        best = best.withColumn("rank", rank).where(F.col("rank") <= k)
        names = spark.createDataFrame([(number, row.item_id) for number, row in enumerate(own)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = best.join(F.broadcast(names), "item")
        found = found.union(best.select("item_id", "rank", F.nullif("doc_id", F.lit(_NULL)), "score"))
    return found.withColumnRenamed("item_id", item_col)

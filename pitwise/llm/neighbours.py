"""Approximate nearest neighbours by inner product, scanning few dimensions of most vectors.

Vectors are dealt into lists around centroids, and a query looks at the lists whose
centroids are nearest.  Within a list the vectors are rotated at random, so that the
distance over the first few columns tells about the whole: block of columns by
block, a candidate is dropped as soon as a test on its partial distance says that it
can hardly come among the best.  What remains is scored exactly.

The largest inner product is the smallest distance once each vector has one more
column that brings all to the same length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwise.llm.shared import stored

#: Columns that are added to the partial distances at a time.
BLOCK = 16
#: How sure the test is: larger values drop fewer candidates by mistake.
CONFIDENCE = 2.1
#: Vectors and queries of a list that one task compares.
LIST_PART = 4096


def _matrix(column: pd.Series | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<f4").reshape(len(column), -1)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with a column that makes all as long as ``longest``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - (vectors.astype("f8") ** 2).sum(1), 0))]).astype("f4")


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """``count`` centroids of the sample by k-means."""
    random = np.random.default_rng(0)
    centroids = sample[random.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = _nearest(sample, centroids, 1)[:, 0]
        sums, sizes = np.zeros_like(centroids, "f8"), np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, sample)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids).astype("f4")
    return centroids


def _nearest(rows: np.ndarray, centroids: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the ``count`` nearest centroids of each row."""
    far = (centroids**2).sum(1) - 2 * rows @ centroids.T
    return np.argpartition(far, min(count, len(centroids)) - 1, axis=1)[:, :count]


def scan_list(queries: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, longest: float, k: int) -> list[np.ndarray]:
    """For each query, the rows of ``vectors`` that survive the tests on partial distances."""
    turned = _lifted(vectors, longest) @ rotation
    asked = np.column_stack([queries, np.zeros(len(queries), "f4")]) @ rotation
    size = turned.shape[1]
    # the k-th distance among the first candidates bounds what can still be of use
    first = turned[: max(4 * k, 64)]
    known = (asked**2).sum(1)[:, None] + (first**2).sum(1) - 2 * asked @ first.T
    bound = np.partition(known, k - 1, axis=1)[:, k - 1] if len(first) >= k else np.full(len(asked), np.inf)
    out = []
    for query, limit in zip(asked, bound):
        left, partial = np.arange(len(turned)), np.zeros(len(turned), "f4")
        for start in range(0, size, BLOCK):
            stop = min(start + BLOCK, size)
            partial = partial + ((turned[left, start:stop] - query[start:stop]) ** 2).sum(1)
            slack = 1.0 + 1e-4 if stop == size else (1 + CONFIDENCE / np.sqrt(stop)) ** 2 * stop / size
            stays = partial <= limit * slack + 1e-6
            left, partial = left[stays], partial[stays]
        out.append(left)
    return out


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    probe_share: float = 0.7,
    sample_rows: int = 50_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the neighbour's ``id_col`` and ``score`` for the ``k`` nearest of each query.

    Nearness is the inner product in double precision, ties go to the smaller id,
    and a query is not its own neighbour.  All vectors are indexed; the centroids
    are fitted on at most ``sample_rows`` of them.  A query looks at ``probe_share``
    of the lists; vectors with little cluster structure need a large share.  Vectors that are null or zero,
    hold null or non-finite components, or differ in length from most take no part.
    Different vectors with one id are queries and candidates of their own; exact repeats
    of a row share its list.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        fine = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.where(fine & F.exists(vector_col, lambda x: x != 0))
        vector = F.col(vector_col).cast("array<float>")
        # the key tells vectors that share an id apart
        return rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.xxhash64(vector).alias("key"))

    rows = usable(vectors)
    shape = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("count"), F.max(F.expr("aggregate(vector, 0D, (s, x) -> s + x * x)")).alias("longest"))
    shape = shape.orderBy(F.desc("count"), "width").first()
    if shape is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    width, count, longest = shape["width"], shape["count"], shape["longest"] ** 0.5
    rows = rows.where(F.size("vector") == width)

    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toPandas()["vector"]
    lifted = _lifted(np.array(sample.tolist(), "f4"), longest)
    centroids = fit_centroids(lifted, max(1, round(count**0.5 / 8)))
    probes = max(1, math.ceil(probe_share * len(centroids)))
    rotation = np.linalg.qr(np.random.default_rng(1).standard_normal((width + 1, width + 1)))[0].astype("f4")
    # there are far fewer centroids than vectors, an eighth of the root of their number
    index = spark.sparkContext.broadcast((centroids, rotation, longest))

    def assign(lists: int, asking: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype("<f4").reshape(-1, width)
                lifted = _lifted(values, longest) if not asking else np.column_stack([values, np.zeros(len(values), "f4")])
                nearest = _nearest(lifted, index.value[0], lists)
                each = nearest.shape[1]
                binary = [row.tobytes() for row in values for _ in range(each)]
                columns = [np.repeat(batch.column(0).to_numpy(), each), np.repeat(batch.column(2).to_numpy(), each), nearest.ravel().astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(binary, pa.binary())], ["id", "key", "list", "vector"])

        return run

    schema = "id long, key long, list int, vector binary"
    indexed = stored(rows.mapInArrow(assign(1, False), schema), "indexed-vectors")
    asked = stored(usable(queries).where(F.size("vector") == width).mapInArrow(assign(probes, True), schema), "queries")

    # long lists are cut, so that each task compares a bounded number of vectors and queries
    def parts(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("list").agg(F.ceil(F.count("*") / LIST_PART).cast("int").alias(name))

    cuts = stored(parts(indexed, "vector_parts").join(parts(asked, "query_parts"), "list"), "list-parts")
    own = lambda name: F.pmod(F.xxhash64("id"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    indexed = indexed.join(cuts, "list").withColumn("a", own("vector_parts")).withColumn("b", every("query_parts"))
    asked = asked.join(cuts, "list").withColumn("b", own("query_parts")).withColumn("a", every("vector_parts"))

    def compare(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(wanted):
            candidates = candidates.sort_values("id", kind="stable")
            ids, keys, values, exact = candidates["id"].to_numpy(), candidates["key"].to_numpy(), _matrix(candidates["vector"]), _matrix(candidates["vector"]).astype("f8")
            found = scan_list(_matrix(wanted["vector"]), values, index.value[1], longest, k + 1)
            for query_id, key, query, rows in zip(wanted["id"], wanted["key"], _matrix(wanted["vector"]).astype("f8"), found):
                rows = rows[(ids[rows] != query_id) | (keys[rows] != key)]
                scores = (exact[rows] * query).sum(1)
                best = np.lexsort((ids[rows], -scores))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "key": key, "id": ids[rows][best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "key": [], "id": [], "score": []})

    keys = ["list", "a", "b"]
    pairs = indexed.select(*keys, "id", "key", "vector").groupBy(*keys).cogroup(asked.select(*keys, "id", "key", "vector").groupBy(*keys))
    found = pairs.applyInPandas(compare, "query_id long, key long, id long, score double")
    rank = F.expr("row_number() OVER (PARTITION BY query_id, key ORDER BY score DESC, id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")

"""Exact duplicates by two passes over the texts' hashes.

The first pass notes each hash in a Bloom filter whose cells remember whether
they were hit once or more often.  A hash all of whose cells were hit more often
is possibly repeated, and one with a cell that was hit once is certainly not.  In
the second pass only rows with possibly repeated hashes are shuffled and grouped;
the rest pass straight through.  The filter grows with the number of rows, so that
few unrepeated rows are shuffled at any size.  Beyond what an executor should hold,
hashes are dealt to several filters, each of which tests its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwise.llm.shared import stored

#: Cells for each row, at least: about one unrepeated row in 70 then looks repeated.
ROW_CELLS = 16
#: Most cells of one filter; one bit each is sent to the executors (128 MB).
FILTER_CELLS = 1 << 30
_BLOCK = 1 << 16


def _cells(hashes: np.ndarray, cells: int) -> np.ndarray:
    """Two cells for each 64-bit hash, as rows."""
    return np.stack([hashes & np.uint64(cells - 1), (hashes >> np.uint64(32)) & np.uint64(cells - 1)])


def possibly_repeated(keys: DataFrame, column: str, cells: int):
    """A function that tells, for a column of hashes (long), whether ``keys`` may hold a hash twice.

    It is never false for a repeated hash.  ``cells`` is a power of two, at most 2**32.
    """

    def hit(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            hashes = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            pairs = _cells(hashes, cells)
            pairs = np.where(pairs[0] == pairs[1], [pairs[0], pairs[0]], pairs)
            once = np.concatenate([pairs[0], pairs[1][pairs[0] != pairs[1]]])
            cell, count = np.unique(once, return_counts=True)
            cell = np.repeat(cell, np.minimum(count, 2)).astype(np.int64)
            block, start = np.unique(cell // _BLOCK, return_index=True)
            parts = [x.astype("<u2").tobytes() for x in np.split(cell % _BLOCK, start[1:])] if len(cell) else []
            yield pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), pa.array(parts, pa.binary())], ["block", "hits"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        count = np.zeros(_BLOCK, np.int64)
        for hits in rows["hits"]:
            count += np.bincount(np.frombuffer(hits, "<u2"), minlength=_BLOCK)
        return pd.DataFrame({"block": rows["block"].iloc[:1], "bits": [np.packbits(count > 1).tobytes()]})

    hits = keys.select(F.col(column).cast("long")).mapInArrow(hit, "block long, hits binary")
    often = hits.groupBy("block").applyInPandas(merge, "block long, bits binary")
    bits = np.zeros(max(cells, _BLOCK) // 8, np.uint8)
    for row in often.toLocalIterator():
        bits[row.block * _BLOCK // 8 : (row.block + 1) * _BLOCK // 8] = np.frombuffer(row.bits, np.uint8)
    sent = keys.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def test(hashes: pd.Series) -> pd.Series:
        pairs = _cells(hashes.to_numpy(np.int64).view(np.uint64), cells)
        found = sent.value[pairs // np.uint64(8)] >> (np.uint8(7) - (pairs % np.uint64(8)).astype(np.uint8)) & 1
        return pd.Series(found.all(axis=0))

    return test


def with_repeated(rows: DataFrame, keys: DataFrame, most_cells: int = FILTER_CELLS) -> DataFrame:
    """``rows`` with ``repeated``: whether their ``hash`` may occur twice in ``keys``, which holds all hashes.

    With more than one filter, rows are first written by filter, so that each is read once.
    """
    wanted = max(_BLOCK, ROW_CELLS * keys.count())
    filters = -(-wanted // most_cells)
    cells = min(most_cells, 1 << (wanted - 1).bit_length())
    if filters == 1:
        return rows.withColumn("repeated", possibly_repeated(keys, "hash", cells)("hash"))
    # the cells of a hash don't depend on this number
    part = F.pmod(F.xxhash64("hash"), F.lit(filters)).cast("int")
    keys = stored(keys.withColumn("filter", part), "hashes-by-filter", "filter")
    rows = stored(rows.withColumn("filter", part), "rows-by-filter", "filter")
    tested = [
        rows.where(F.col("filter") == k).withColumn("repeated", possibly_repeated(keys.where(F.col("filter") == k), "hash", cells)("hash"))
        for k in range(filters)
    ]
    return reduce(DataFrame.union, tested).drop("filter")


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of the text without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in " \n\r\t\x0b\x0c":
        text = F.replace(text, F.lit(space), F.lit(""))
    return F.unhex(F.sha2(text, 256))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_cells: int = FILTER_CELLS) -> DataFrame:
    """For each row: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they match after all ASCII white space is deleted.  Of
    equal texts the one with the most code points stays, then the smallest id.
    Null texts count as empty and equal each other; rows that repeat an id are
    counted one by one and share its decision.  An empty table gives an empty
    result; other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"), F.length(text).alias("chars"))
    rows = stored(rows.withColumn("hash", F.xxhash64("digest")), "text-digests")
    tested = stored(with_repeated(rows, rows.select("hash"), most_cells).drop("hash"), "tested-digests")
    best = F.max_by("id", F.struct("chars", -F.col("id")))
    groups = tested.where("repeated").groupBy("digest").agg(best.alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(groups, "text-groups")
    grouped = tested.where("repeated").join(groups, "digest").select("id", "keep_id", "group_size", "digest")
    alone = tested.where("not repeated").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    both = grouped.union(alone)
    return both.select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_cells: int = FILTER_CELLS) -> DataFrame:
    """``docs`` with one row for each distinct text, chosen as in ``exact_duplicates``, all columns unchanged.

    Of rows that repeat both text and id, one stays.
    """
    digest = text_digest(F.col(text_col))
    hashes = stored(docs.select(F.xxhash64(digest).alias("hash")), "text-hashes")
    row = F.struct(*[F.col(f"`{name}`").alias(f"c{k}") for k, name in enumerate(docs.columns)])
    order = F.struct(F.length(F.coalesce(F.col(text_col), F.lit(""))), -F.col(id_col))
    rows = docs.select(row.alias("row"), digest.alias("digest"), order.alias("order")).withColumn("hash", F.xxhash64("digest"))
    rows = with_repeated(rows, hashes, most_cells)
    # each task sends one row at most for each repeated text
    best = rows.where("repeated").groupBy("digest").agg(F.max_by("row", "order").alias("row")).select("row")
    both = rows.where("not repeated").select("row").union(best)
    return both.select(*[F.col(f"row.c{k}").alias(name) for k, name in enumerate(docs.columns)])

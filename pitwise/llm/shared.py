"""Helpers that several corpus operators use: stored steps and word offsets."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwise.session import run_folder

#: The white space that separates words, as a character class of regular expressions.
SPACE = r"\x20\x09-\x0D"

#: A space inside or at the end of longer white space.
_LONG_SPACE = re.compile(r" (?:\s|\Z)")


def stored(df: DataFrame, step: str, *folders: str) -> DataFrame:
    """Write ``df`` to the shared working folder, by the columns ``folders`` if there are any, and read it back.

    Later uses then read the stored rows instead of computing them again, and a
    lost executor costs no more than the tasks that it was running.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"corpus/{step}")
    df.write.partitionBy(*folders).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def by_merging(df: DataFrame) -> DataFrame:
    """``df`` as a side of joins that shuffle and merge both sides, so that it never passes through the driver.

    Spark sends a side whole to every task if its files are small.  Rows that are exploded or
    compress well can take a hundred times the memory that their files suggest.
    """
    return df.hint("merge")


def texts_as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text of an Arrow string column; null counts as empty."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def word_spans(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in the words joined by one space."""
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    return np.concatenate([[0], ends[:-1] + 1]) if len(words) else ends, ends


def batches(rows: Iterable[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterable[pa.RecordBatch]:
    """Cut record batches so that a slice holds about ``most_bytes``, one row at least."""
    for batch in rows:
        step = max(1, batch.num_rows * most_bytes // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def cut_at_spaces(text: str) -> list[str] | None:
    """The parts of a text that a byte-level tokenizer encodes independently, or None.

    Such tokenizers join a single space with the word after it, never with the one
    before, so that a text can be cut before each single space.  Parts come without
    that space; the first part, which has none, is marked by a space instead.  A
    text with longer white space has no such parts.
    """
    if _LONG_SPACE.search(text):
        return None
    parts = text.split(" ")
    parts[0] = " " + parts[0]
    return parts


def part_text(part: str) -> str:
    """The text that a part of ``cut_at_spaces`` stands for."""
    return part[1:] if part[:1] == " " else " " + part


def connected_components(links: DataFrame) -> DataFrame:
    """Node and smallest node that it can reach, for each node of ``links`` (a, b).

    Each pass points every node at its first neighbour in an order by hash and redraws the
    links between those.  In that order no chain keeps rising, so that chains and stars shrink by
    a large factor a pass.  Links and labels stay in stored tables, and a node with very many
    links is an ordinary skewed join, which Spark splits.
    """
    by_hash = lambda name: F.struct(F.xxhash64(name).alias("hash"), F.col(name).alias("node")).alias(name)
    links = links.where("a != b").select(by_hash("a"), by_hash("b"))
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels = links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    first = True
    while not links.isEmpty():
        pointers = links.select(F.col("b").alias("from"), F.col("a").alias("to")).union(links.select("a", "a"))
        pointers = stored(pointers.groupBy("from").agg(F.min("to").alias("to")), "pointers")
        if first:
            labels, first = pointers.toDF("node", "component"), False
        else:
            moved = labels.join(by_merging(pointers), labels.component == pointers["from"], "left")
            labels = stored(moved.select("node", F.coalesce("to", "component").alias("component")), "labels")
        ends = links.join(by_merging(pointers.toDF("a", "to_a")), "a").join(by_merging(pointers.toDF("b", "to_b")), "b")
        ends = ends.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        links = stored(ends.where("a < b").distinct(), "links")
    smallest = labels.groupBy("component").agg(F.min("node.node").alias("smallest"))
    return labels.join(by_merging(smallest), "component").select(F.col("node.node").alias("node"), F.col("smallest").alias("component"))

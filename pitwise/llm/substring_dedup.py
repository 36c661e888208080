"""Removes long passages that an earlier document holds too, by a compacted de Bruijn graph.

Every run of ``window`` words is an edge of the graph, and edges that follow each
other in a document form a path.  Storing all edges would multiply the corpus, so
paths are compacted first: consecutive edges that share their smallest k-mer, the
anchor, become one row with a hash of all their words.  Where all documents that
hold an anchor take the same path, there is no branch, and the path is repeated as
a whole.  Only where paths branch are they opened again, each once, at the place
where it occurs first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwise.llm.shared import batches, stored, texts_as_bytes

#: Words of an anchor.  A path has half as many edges as there are k-mers in a window, on average.
ANCHOR_WORDS = 16
#: An odd factor, whose powers make the hash of a run of words depend on their order.
_FACTOR = 0x9E3779B97F4A7C15


class WordHashes:
    """Hashes of all runs of words of a text, each computed from two sums."""

    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, words: list[bytes]):
        if len(words) >= len(self._powers):
            size = 2 * len(words) + 1
            steps = np.full(size, _FACTOR, np.uint64), np.full(size, pow(_FACTOR, -1, 1 << 64), np.uint64)
            for step in steps:
                step[0] = 1
            WordHashes._powers, WordHashes._inverse = map(np.cumprod, steps)
        values = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self._powers[: len(words)])])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of the words from each start up to each end."""
        runs = (self.sums[ends] - self.sums[starts]) * self._inverse[starts]
        runs ^= runs >> np.uint64(32)  # low bits alone depend on few bits of the words
        return runs * np.uint64(_FACTOR)


def compact_paths(words: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """First edge, number of edges, anchor and hash of each compacted path of a text."""
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 4
    hashes = WordHashes(words)
    size = min(ANCHOR_WORDS, window)
    kmer = np.arange(len(words) - size + 1)
    kmers = hashes.of(kmer, kmer + size)
    lowest = np.lib.stride_tricks.sliding_window_view(kmers, window - size + 1).argmin(axis=1)
    lowest += np.arange(len(lowest))
    starts = np.flatnonzero(np.diff(lowest, prepend=-1))
    counts = np.diff(starts, append=len(lowest))
    paths = hashes.of(starts, starts + counts + window - 1)
    return starts, counts, kmers[lowest[starts]].view(np.int64), paths.view(np.int64)


def _paths(docs: DataFrame, window: int) -> DataFrame:
    """``id``, ``key``, ``start``, ``edges``, ``anchor`` and ``path`` of each compacted path of ``docs`` (id, text, key)."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows):
            found = [compact_paths(text.split(), window) for text in texts_as_bytes(batch.column(1))]
            ids, keys = (np.repeat(batch.column(k).to_numpy(), [len(starts) for starts, *_ in found]) for k in (0, 2))
            starts, counts, anchors, paths = (np.concatenate(column) for column in zip(*found))
            columns = [ids, keys, starts.astype(np.int32), counts.astype(np.int32), anchors, paths]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["id", "key", "start", "edges", "anchor", "path"])

    return docs.mapInArrow(run, "id long, key long, start int, edges int, anchor long, path long")


def _open_edges(docs: DataFrame, opened: DataFrame, window: int) -> DataFrame:
    """``id``, ``key``, ``start``, ``anchor`` and ``edge`` (its hash) for each edge of the ``opened`` paths."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows):
            out = []
            ids, keys, found = (batch.column(k).to_pylist() for k in (0, 1, 3))
            for doc, key, text, paths in zip(ids, keys, texts_as_bytes(batch.column(2)), found):
                first, counts, anchors = (np.array([path[name] for path in paths]) for name in ("start", "edges", "anchor"))
                starts = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                edges = WordHashes(text.split()).of(starts, starts + window).view(np.int64)
                out.append((np.full(len(starts), doc), np.full(len(starts), key), starts.astype(np.int32), np.repeat(anchors, counts), edges))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*out)], ["id", "key", "start", "anchor", "edge"])

    by_doc = opened.groupBy("id", "key").agg(F.collect_set(F.struct("start", "edges", "anchor")).alias("paths"))
    docs = docs.join(by_doc, ["id", "key"]).select("id", "key", "text", "paths")
    return docs.mapInArrow(run, "id long, key long, start int, anchor long, edge long")


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """``id``, ``key``, ``start`` and ``edges`` of runs of edges that a document with a smaller id holds too.

    ``docs`` has ``id``, ``text`` and ``key``, which tells different texts with one id apart.
    """
    paths = stored(_paths(docs, window), "paths")
    anchors = paths.groupBy("anchor").agg(F.min("id").alias("least"), F.max("id").alias("most"), (F.min("path") != F.max("path")).alias("branches"))
    anchors = stored(anchors.where("least < most").select("anchor", "branches"), "anchors")
    shared = stored(paths.join(anchors, "anchor"), "shared-paths")
    firsts = stored(shared.groupBy("anchor", "path").agg(F.min("id").alias("first")), "first-paths")
    shared = stored(shared.join(firsts, ["anchor", "path"]), "placed-paths")
    whole = shared.where("id > first").select("id", "key", "start", "edges")

    # where a path occurs first, other paths of its anchor may still share some of its edges
    edges = stored(_open_edges(docs, shared.where("branches AND id = first"), window), "edges")
    firsts = edges.groupBy("anchor", "edge").agg(F.min("id").alias("first"), F.max("id").alias("most"))
    firsts = stored(firsts.where("first < most").drop("most"), "first-edges")
    single = edges.join(firsts, ["anchor", "edge"]).where("id > first").select("id", "key", "start", F.lit(1).alias("edges"))
    return whole.union(single)


def drop_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``text`` (the words left, joined by one space) of every row.

    Words are separated by ASCII white space.  A word goes if some run of
    ``window`` words around it also occurs in a document with a smaller id; that is
    judged on the given texts, so that the first document keeps every passage.
    Texts shorter than the window lose nothing; null texts have no words, and whole texts are
    read, however long.  Rows that repeat an id don't take words from each other.  Other
    columns are not read, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("text"))
    spans = repeated_spans(rows, window).groupBy("id", "key").agg(F.collect_set(F.struct("start", "edges")).alias("spans"))

    def run(batches_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(batches_):
            out = []
            for text, found in zip(texts_as_bytes(batch.column(1)), batch.column(2).to_pylist()):
                words = text.split()
                kept = words
                if found:
                    # +1 where a removed span begins, -1 after its last word
                    change = np.zeros(len(words) + 1, np.int64)
                    starts = np.array([span["start"] for span in found])
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + [span["edges"] + window - 1 for span in found], -1)
                    kept = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            sizes, removed, texts = zip(*out)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "text"])

    marked = rows.join(stored(spans, "spans"), ["id", "key"], "left").select("id", "text", "spans")
    return marked.mapInArrow(run, "id long, n_words long, n_removed long, text string").withColumnRenamed("id", id_col)

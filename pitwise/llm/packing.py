"""Packs tokenised documents into training sequences of a fixed length.

Only the number of pieces of each length matters for how full the sequences get,
so the packing is planned on those counts (a table no longer than the sequence
length) and every piece then finds its place by its rank among pieces of its
length.  Pieces above a third of the capacity fit at most twice in a sequence and
are matched greedily, the longest with the longest that still fits; smaller
pieces then go to the fullest sequence that has room for them.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwise.llm.shared import batches, cut_at_spaces, part_text, stored

#: Rows of one length that are ranked in one task.
RANKED_ROWS = 100_000


class WordEncoder(dict[str, bytes]):
    """Encodes texts with a byte-level tokenizer, remembering the ids of each part between spaces.

    Texts with longer white space are encoded whole.  ``most_words`` bounds the
    memory.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merge = self.tokenizer.model.tokenize
        self.most_words = most_words

    def __missing__(self, part: str) -> bytes:
        """The ids of a part of ``cut_at_spaces`` that is not known yet."""
        if part.isascii() and part.isalpha():
            # a single word to the tokenizer, whose vocabulary writes the space before it as this letter
            ids = array("I", [token.id for token in self.merge("\u0120" + part)]).tobytes()
        else:
            ids = self._encode(part_text(part))
        self[part] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self) > self.most_words:
            self.clear()
        cuts = map(cut_at_spaces, texts)
        return [self._encode(text) if cut is None else b"".join(map(self.__getitem__, cut)) for text, cut in zip(texts, cuts)]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that its words stay known."""
    return WordEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, with_ids: bool, id_col: str, text_col: str) -> DataFrame:
    """One row for each piece: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``."""
    schema = "id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    fields = [("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    fields = pa.schema(fields + [("ids", pa.binary())] * with_ids)
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(spec.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches(rows):
            out = []
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids += end
                size = len(ids) // 4
                first = (size - 1) % capacity + 1
                edges = [0, *range(first, size + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                    cut = ids[4 * start : 4 * stop]
                    out.append((doc, piece, start, stop - start, zlib.crc32(cut), cut)[: 5 + with_ids])
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*out), fields)], schema=fields)

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).mapInArrow(run, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """How many sequences hold which pieces: (sequences, [(length, copies), ...]).

    ``counts`` has the number of pieces of each length, from 1 to ``capacity``.
    """
    left = Counter(counts)
    open_bins: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
    large = [n for n in range(capacity, capacity // 3, -1) if left[n]]
    for n in large:
        for partner in [m for m in large if m <= min(n, capacity - n)]:
            pairs = left[n] // 2 if partner == n else min(left[n], left[partner])
            if pairs:
                left[n] -= pairs
                left[partner] -= pairs
                open_bins[capacity - n - partner].append((pairs, [(n, 2)] if partner == n else [(n, 1), (partner, 1)]))
        if left[n]:
            open_bins[capacity - n].append((left[n], [(n, 1)]))
            left[n] = 0
    for n in range(capacity // 3, 0, -1):
        while left[n]:
            gap = next((g for g in range(n, capacity) if open_bins.get(g)), capacity)
            bins, pieces = open_bins[gap].pop() if gap < capacity else (left[n], [])
            each = min(gap // n, left[n])
            filled = min(bins, left[n] // each)
            left[n] -= each * filled
            open_bins[gap - each * n].append((filled, [*pieces, (n, each)]))
            if gap < capacity and bins > filled:
                open_bins[gap].append((bins - filled, pieces))
    return [group for groups in open_bins.values() for group in groups]


def _places(plan: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[int, int, int, int, int, int]]:
    """For pieces of a length, from and up to a rank: first sequence, number of sequences and offset."""
    rank: Counter[int] = Counter()
    out, sequence = [], 0
    for bins, pieces in plan:
        offset = 0
        for length, copies in pieces:
            out.append((length, rank[length], rank[length] + bins * copies, sequence, bins, offset))
            rank[length] += bins * copies
            offset += length * copies
        sequence += bins
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 1024,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document, its end token included, in sequences of at most ``capacity`` tokens.

    Returns a row for each piece: ``id_col``, ``piece`` (from 0), ``start`` (tokens
    of its document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset`` (its
    place there), and with ``with_ids`` the ids themselves.  Only documents longer
    than a sequence are cut, into full pieces after a first one that may be
    shorter.  Null texts count as empty and hold just the end token; rows that
    repeat an id are packed one by one; an empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, end_id, capacity, with_ids, id_col, text_col), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(counts, capacity))
    schema = "length long, from_rank long, to_rank long, sequence long, sequences long, at long"
    places = docs.sparkSession.createDataFrame(places, schema)

    # ranks within a length: counts of the parts before, then a count within the part
    parts = 1 + sum(counts.values()) // RANKED_ROWS
    pieces = pieces.withColumn("part", F.expr(f"pmod(xxhash64(id, piece), {parts})"))
    before = F.expr("sum(size) OVER (PARTITION BY length ORDER BY part) - size")
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("size")).select("length", "part", before.alias("before"))
    within = F.expr("row_number() OVER (PARTITION BY length, part ORDER BY id, piece, ids_crc32) - 1")
    ranked = pieces.withColumn("within", within).join(sizes, ["length", "part"]).withColumn("rank", F.col("before") + F.col("within"))

    # the table of places is bounded by the capacity, whatever the number of documents
    placed = ranked.join(F.broadcast(places), "length").where("rank >= from_rank AND rank < to_rank")
    turn = F.col("rank") - F.col("from_rank")
    return placed.select(
        F.col("id").alias(id_col),
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("sequence") + turn % F.col("sequences")).alias("sequence_id"),
        (F.col("at") + F.floor(turn / F.col("sequences")) * F.col("length")).cast("long").alias("offset"),
        *["ids"] * with_ids,
    )

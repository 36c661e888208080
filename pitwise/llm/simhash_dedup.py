"""Near-duplicate documents by SimHash, found through one-wildcard segment variants.

A fingerprint of 64 bits is cut into so few segments that two fingerprints within
the allowed distance differ by at most one bit in some segment.  Each fingerprint
is indexed under every variant of its segments with one bit blanked out; those
two then share a variant, so an equality join finds them, and the full distance
is checked in the join itself.

Dense clusters have far more close pairs than it takes to connect them.  So fingerprints
that differ in a few neighbouring bits only are connected first, through the least of
each such group, and the join then looks for pairs between different components alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwise.llm.shared import by_merging, connected_components, stored, texts_as_bytes, word_spans

#: The bits of each byte value, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)

#: Members from which the pairs inside a component are left out of the search; of smaller ones they are few.
DENSE = 100


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of one text as a signed integer; 0 if it has no words.

    A-Z are lower-cased; words are separated by ASCII white space; shingles are
    runs of ``shingle_words`` words (the whole text, if it has fewer), repeats
    included, hashed by XXH64 with seed 42.  A bit is set if more than half of
    the hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle_words, len(words))
    starts, ends = word_spans(words)
    spans = map(slice, starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, spans), repeat(42)), "<u8", count)
    # count the values of each byte of the hashes, then the bits that those values have
    columns = hashes.view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(columns[:, k], minlength=256) @ _BITS for k in range(8)])
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` (signed 64 bits) of every row; a null text counts as empty."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            values = [fingerprint(text, shingle_words) for text in texts_as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long").withColumnRenamed("id", id_col)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment; some segment then differs by one bit at most."""
    count = max_bits // 2 + 1
    edges = [64 * k // count for k in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _mask(low: int, width: int) -> int:
    """The bits of a segment as a signed integer."""
    value = ((1 << width) - 1) << low
    return value - (1 << 64) if value >> 63 else value


def neighbouring_changes(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between fingerprints that differ only within one run of ``max_bits`` bits, through the least of each group.

    There are at most as many links as fingerprints times runs, however dense a cluster is.
    """
    runs = [(low, min(max_bits, 64 - low)) for low in range(0, 64, max(max_bits, 1))] if max_bits else []
    rests = [F.struct(F.lit(low).alias("run"), F.col("fingerprint").bitwiseAND(F.lit(~_mask(low, width))).alias("rest")) for low, width in runs]
    if not rests:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    members = distinct.select(F.inline(F.array(*rests)), "fingerprint")
    heads = members.groupBy("run", "rest").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("last")).where("a < last")
    links = members.join(by_merging(heads.drop("last")), ["run", "rest"]).where("a < fingerprint")
    return links.select("a", F.col("fingerprint").alias("b"))


def close_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of the column ``fingerprint`` that differ in ``max_bits`` bits or fewer, each once.

    If there is a column ``component``, only pairs of different components are returned.  Of
    all fingerprints with one variant, those of the largest dense component aren't compared with each other.
    """
    segments = _segments(max_bits)
    if "component" not in distinct.columns:
        distinct = distinct.select("fingerprint", F.col("fingerprint").alias("component"), F.lit(1).alias("members"))

    def by_segment(of_segment) -> Column:
        """The value for the segment that holds the blanked bit."""
        column = F.lit(of_segment(0))
        for k, (low, _) in enumerate(segments[1:], 1):
            column = F.when(F.col("blank") >= low, F.lit(of_segment(k))).otherwise(column)
        return column

    variants = distinct.select("*", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("blank"))
    inside = by_segment(lambda k: _mask(*segments[k]))
    blanked = F.expr("~shiftleft(1L, blank)")
    variants = variants.withColumn("rest", F.col("fingerprint").bitwiseAND(inside).bitwiseAND(blanked))
    # larger components come later, equal ones in an order by hash
    size = F.least(F.col("members"), F.lit(1 << 22)).cast("long")
    order = F.shiftleft(size, 40) + F.xxhash64("component").bitwiseAND(F.lit((1 << 40) - 1))
    largest = variants.where(F.col("members") >= DENSE).groupBy("blank", "rest").agg(F.max_by("component", order).alias("largest"))
    variants = variants.select("blank", "rest", "fingerprint", "component")

    outside = variants.join(by_merging(largest), ["blank", "rest"], "left").where("largest IS NULL OR component != largest")
    a, b = outside.alias("a"), variants.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    # a pair may share many variants: it counts at the bit that differs in the first such
    # segment, or at that segment's first bit if none differs there
    first = F.lit(False)
    for low, width in reversed(segments):
        here = differing.bitwiseAND(F.lit(_mask(low, width)))
        only = here == F.expr("shiftleft(1L, a.blank)")
        first = F.when(here == 0, F.col("a.blank") == low).when(F.bit_count(here) == 1, only).otherwise(first)
    same = (F.col("a.blank") == F.col("b.blank")) & (F.col("a.rest") == F.col("b.rest"))
    apart = (F.col("a.component") != F.col("b.component")) & (
        F.col("b.component").eqNullSafe(F.col("a.largest")) | (F.col("a.fingerprint") < F.col("b.fingerprint"))
    )
    pairs = a.join(by_merging(b), same & apart & (F.bit_count(differing) <= max_bits) & first)
    ends = F.col("a.fingerprint"), F.col("b.fingerprint")
    return pairs.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b"))


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the same fingerprints as all close pairs do, without all pairs of a dense cluster."""
    links = stored(neighbouring_changes(distinct, max_bits), "neighbouring-changes")
    near = stored(connected_components(links), "dense-clusters")
    sizes = near.groupBy("component").agg(F.count("*").alias("members"))
    near = near.join(by_merging(sizes), "component").withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(by_merging(near), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), F.coalesce("members", F.lit(1)).alias("members")
    )
    return links.union(close_fingerprints(stored(labelled, "labelled-fingerprints"), max_bits))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``id_col``, ``fingerprint`` and ``component_id``.

    Fingerprints link when they differ in ``max_bits`` bits or fewer, and
    ``component_id`` is the smallest id that links reach, a document's own
    included.  Documents without words, or with a null text, have fingerprint 0
    and link like any other.  Rows that repeat an id each get a row; an empty
    table gives an empty result; other columns are not read.
    """
    rows = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    linked = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    linked = stored(linked.join(by_merging(distinct), "fingerprint"), "linked-fingerprints")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    linked = linked.join(by_merging(smallest), "component").select("fingerprint", "linked_id")
    groups = distinct.join(by_merging(linked), "fingerprint", "left")
    groups = stored(groups.select("fingerprint", F.coalesce("linked_id", "first_id").alias("component_id")), "fingerprint-groups")
    return rows.join(by_merging(groups), "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the document of smallest id of each near-duplicate group, all columns unchanged.

    Null texts count as empty, and texts without words are one group.  Of rows that repeat an
    id, each stays or goes by its own text.  An empty table stays empty.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col)
    groups = groups.select(F.col(id_col).alias("_id"), "fingerprint", "component_id").distinct()
    shared = groups.groupBy("_id").agg(F.count("*").alias("texts"), F.bool_or(F.col("_id") != F.col("component_id")).alias("goes"))
    shared = stored(shared.where("goes"), "near-duplicates")
    single = docs.join(by_merging(shared.where("texts = 1")), docs[id_col] == F.col("_id"), "left_anti")
    several = by_merging(shared.where("texts > 1").select("_id"))
    if several.isEmpty():
        return single
    # ids that stand for different texts: their rows are told apart by fingerprint
    clear = single.join(several, single[id_col] == F.col("_id"), "left_anti")
    unclear = stored(single.join(several, single[id_col] == F.col("_id"), "left_semi").withColumn("_row", F.monotonically_increasing_id()), "shared-ids")
    marked = fingerprints(unclear, shingle_words, "_row", text_col).join(by_merging(unclear.select("_row", F.col(id_col).alias("_id"))), "_row")
    stays = marked.join(by_merging(groups), ["_id", "fingerprint"]).where("_id = component_id").select("_row")
    return clear.unionByName(unclear.join(by_merging(stays), "_row", "left_semi").drop("_row"))

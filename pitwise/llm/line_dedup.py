"""Removes repeated lines from documents, small changes in wording included.

Lines are compared in a normal form of lower-case words.  Equal ones are grouped by
hash.  Of the others, each change of a word spoils two pairs of neighbouring words at
most.  So two lines that match share a pair of words among the few rarest ones of
each, and an equality join on those finds every match.  An edit distance then
decides, and one occurrence stays of each connected group.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwise.llm.shared import connected_components, stored

#: From this similarity on, matching lines always share a pair of neighbouring words; below, only words.
PAIRS_FROM = 0.7
#: So many of the most frequent pairs of words are told apart by their own frequency, the others by that of their words.
COMMON_PAIRS = 32768
#: Places in the table of frequent pairs, by hash; two pairs in one place only share their rank.
PLACES = 1 << 19


def words_of(line: Column) -> Column:
    """The line's normal form: its words of letters and digits in lower case."""
    return F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), "")


def word_letters(words: Column) -> Column:
    """One character of two bytes (UTF-16BE) for each word of a normal form, so that an edit distance counts words."""
    # characters 0x1000 to 0xCFFF, chosen by hash
    code = lambda word: F.hex(F.pmod(F.xxhash64(word), F.lit(0xC000)) + 0x1000)
    return F.unhex(F.array_join(F.transform(words, code), ""))


def as_text(letters: str) -> Column:
    """The letters of ``word_letters`` as a string."""
    return F.decode(letters, "UTF-16BE")


def worded_lines(docs: DataFrame) -> DataFrame:
    """``id``, ``key``, ``line_no`` (from 0), ``line`` (hash of its normal form) and ``letters`` of each line that has words."""
    lines = docs.select("id", "key", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.select("id", "key", "line_no", words_of(F.col("line")).alias("words")).where("size(words) > 0")
    return lines.select("id", "key", "line_no", F.xxhash64("words").alias("line"), word_letters(F.col("words")).alias("letters"))


def letter_ranks(lines: DataFrame) -> bytes:
    """For each letter's code, a number that is higher the more frequent it is in a sixteenth of ``lines``.

    They only decide which words are looked at first, so that a part of the lines is enough.
    """
    letters = lines.where("pmod(line, 16) = 0").select(F.explode(F.split(as_text("letters"), "")).alias("letter"))
    ranks = bytearray(0xD000)
    for row in letters.groupBy("letter").count().collect():
        ranks[ord(row.letter)] = min(100, round(4 * log2(row["count"])))
    return bytes(ranks)


def rank_at(ranks: bytes, place: Column) -> Column:
    """The number (up to 127) at ``place`` in ``ranks``."""
    return F.ascii(F.substring(F.lit(ranks), place.cast("int") + 1, F.lit(1)).cast("string")).cast("long")


def each_key(keys: Column | str, *others: str) -> list[Column | str]:
    """Columns with one row for each of the ``keys``, and one without a key if there are none.

    A plain ``explode`` would leave that row out by computing all keys twice.
    """
    return [F.explode_outer(keys).alias("key"), *others]


def common_keys(lines: DataFrame) -> bytes:
    """For each place of a key's hash, how frequent the key is in ``lines`` (key arrays ``keys``); 0 for all but the most frequent."""
    keys = lines.select(*each_key("keys")).where("key IS NOT NULL").groupBy("key").count().where("count > 1")
    ranks = bytearray(PLACES)
    for row in keys.orderBy(F.desc("count"), "key").limit(COMMON_PAIRS).collect():
        place = row.key % PLACES
        ranks[place] = max(ranks[place], min(127, round(5 * log2(row["count"]))))
    return bytes(ranks)


def rarest_keys(lines: DataFrame, similarity: float) -> DataFrame:
    """``key``, ``line`` and ``size`` (in words), so that any two lines that match have a key in common.

    Of a line of n words, a match lacks at most ``most`` = (1 - similarity) * n words, or
    twice as many pairs of words, and one more pair if it is longer.  Keys have one order for all
    lines.  If each line gives more of its first keys than a match can lack, the two share one.
    """
    letters = letter_ranks(lines)
    # a word is its letter, with its rank of frequency (0 for rare ones) in the upper half
    words = F.transform(F.split(as_text("letters"), ""), lambda letter: F.shiftleft(rank_at(letters, F.ascii(letter)), 32) + F.ascii(letter))
    lines = lines.select("line", size_of("letters").alias("size"), words.alias("words"))
    # from the highest bit: 7 for the frequency of the pair itself, 8 for that of its words, 48 of a hash
    key = lambda ranks, *words: F.shiftleft(ranks, 48).bitwiseOR(F.xxhash64(*words).bitwiseAND(F.lit((1 << 48) - 1)))
    if similarity >= PAIRS_FROM:
        firsts, seconds = F.slice("words", 1, F.greatest(F.col("size") - 1, F.lit(0))), F.slice("words", 2, F.col("size"))
        keys, lacking = F.zip_with(firsts, seconds, lambda a, b: key(F.shiftright(a, 32) + F.shiftright(b, 32), a, b)), 2
    else:
        keys, lacking = F.transform("words", lambda a: key(F.shiftright(a, 32), a)), 1
    lines = lines.select("line", "size", F.array_distinct(keys).alias("keys"))
    # the order needs no more than a part of the lines
    common = common_keys(lines.where("line % 32 = 0"))
    by_rank = F.transform("keys", lambda key: key + F.shiftleft(rank_at(common, key.bitwiseAND(F.lit(PLACES - 1))), 56))
    most = most_edits(F.col("size"), similarity)
    return lines.select(*each_key(F.slice(F.sort_array(by_rank), 1, lacking * (most + 1)), "line", "size")).where("key IS NOT NULL")


def size_of(letters: str) -> Column:
    """The number of words in ``letters``."""
    return F.shiftright(F.length(letters), 1)


def most_edits(size: Column, similarity: float) -> Column:
    """How many words may differ between two lines, the longer of which has ``size`` words."""
    return F.floor((1 - similarity) * size + 1e-9).cast("int")


def matching(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) of ``lines`` that are similar enough."""
    ends = lines.select("line", "letters")
    pairs = pairs.join(ends.toDF("a", "letters_a"), "a").join(ends.toDF("b", "letters_b"), "b")
    most = most_edits(F.greatest(size_of("letters_a"), size_of("letters_b")), similarity)
    return pairs.where(F.call_function("levenshtein", as_text("letters_a"), as_text("letters_b"), most) >= 0).select("a", "b")


def similar_lines(lines: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect all of the different ``lines`` (line, letters) that matches connect.

    Lines with a common key are first compared with the least of them.  That connects
    large groups of near copies, and only lines that are still apart are compared in pairs:
    those outside the largest group of a key with all others of that key.
    """
    alike = Window.partitionBy("key")
    keys = rarest_keys(lines, similarity).withColumn("head", F.min("line").over(alike)).withColumn("last", F.max("line").over(alike))
    keys = stored(keys.where("head < last").drop("last"), "line-keys")
    sizes = lines.select(F.col("line").alias("head"), size_of("letters").alias("head_size"))

    def near(a: str, b: str) -> Column:
        # lines of the same few words are told apart by their hash alone
        most = most_edits(F.greatest(a, b), similarity)
        return (most > 0) & (F.abs(F.col(a) - F.col(b)) <= most)

    pairs = keys.where("line != head").select("head", "line", "size").distinct().join(sizes, "head").where(near("size", "head_size"))
    links = stored(matching(pairs.select(F.col("head").alias("a"), F.col("line").alias("b")), lines, similarity), "head-links")

    groups = stored(connected_components(links).withColumnRenamed("node", "line"), "line-groups")
    groups = groups.join(groups.groupBy("component").agg(F.count("*").alias("members")), "component")
    rest = keys.where("line != head").join(groups, "line", "left").select(
        "key", "line", "size", F.coalesce("component", "line").alias("component"), F.coalesce("members", F.lit(1)).alias("members")
    )
    rest = rest.withColumn("least", F.min("component").over(alike)).withColumn("most", F.max("component").over(alike))
    rest = rest.withColumn("largest", F.max(F.struct("members", "component")).over(alike)["component"])
    rest = stored(rest.where("least < most").drop("least", "most", "members"), "lines-apart")
    a = rest.where("component != largest").toDF("key", "a", "size_a", "component_a", "largest")
    b = rest.drop("largest").toDF("key", "b", "size_b", "component_b")
    once = "component_a != component_b AND (component_b = largest OR a < b)"
    pairs = a.join(b, "key").where(once).where(near("size_a", "size_b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    pairs = stored(pairs.select("a", "b").distinct(), "line-pairs")
    return links.union(matching(pairs, lines, similarity))


def removed_lines(rows: DataFrame, similarity: float) -> DataFrame:
    """``id``, ``key`` and ``removed_lines`` of those ``rows`` (id, key, text) that lose lines."""
    places = stored(worded_lines(rows), "lines")
    place = F.struct("id", "key", "line_no")
    distinct = places.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("copies"), F.first("letters").alias("letters"))
    distinct = stored(distinct, "distinct-lines")
    linked = connected_components(similar_lines(distinct.select("line", "letters"), similarity))

    groups = distinct.drop("letters").join(linked.withColumnRenamed("node", "line"), "line", "left").withColumn("component", F.coalesce("component", "line"))
    firsts = groups.groupBy("component").agg(F.min("first").alias("kept"), F.sum("copies").alias("copies")).where("copies > 1")
    repeated = stored(groups.join(firsts.drop("copies"), "component").select("line", "kept"), "repeated-lines")
    removed = places.drop("letters").join(repeated, "line").where(place != F.col("kept"))
    return stored(removed.groupBy("id", "key").agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines")), "removed-lines")


def repeated_lines(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_lines`` and ``removed_lines`` (numbers from 0, in order) of every row.

    Lines match when their normal forms are equal, or when one normal form becomes
    the other by changing, adding or leaving out at most one minus ``similarity`` of
    the longer one's words.  Of all lines connected by matches
    the first stays, in the document of smallest id.  Lines without letters or
    digits always stay; null texts have no lines.  Different texts with one id are documents
    of their own, and rows equal in both count as one.  Whole lines are compared, however
    long; the time grows with the square of a line's length.  An empty table gives an empty
    result, and other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    removed = removed_lines(rows, similarity)
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    counted = rows.select("id", "key", n_lines.alias("n_lines"))
    return counted.join(removed, ["id", "key"], "left").select(
        F.col("id").alias(id_col), "n_lines", F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines")
    )


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the lines of ``repeated_lines`` taken out of the text, other columns unchanged.

    Null texts stay null, and a text may become empty.  An empty table stays empty.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    removed = removed_lines(rows, similarity).toDF("of_id", "of_key", "removed_lines")
    names = [f"c{k}" for k in range(len(docs.columns))]
    text, doc_id = names[docs.columns.index(text_col)], names[docs.columns.index(id_col)]
    rows = docs.toDF(*names)
    rows = rows.join(removed, (F.col(doc_id) == F.col("of_id")) & (F.xxhash64(text) == F.col("of_key")), "left")
    kept = F.filter(F.split(text, "\n"), lambda line, k: ~F.array_contains("removed_lines", k))
    text_left = F.when(F.col("of_id").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    return rows.withColumn(text, text_left).select(*names).toDF(*docs.columns)

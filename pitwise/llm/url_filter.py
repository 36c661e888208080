"""URL rules by a cascade of Bloom filters.

A Bloom filter of the listed keys lets some other keys through.  The second level
holds just those of the corpus's keys that it lets through wrongly, the third the
listed keys that the second would take away wrongly, and so on until no error is
left.  Over all keys of the corpus the cascade then answers exactly, from a few
bits for each listed key and without a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwise.llm.shared import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, A-Z in lower case; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ?, # or the end; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> list[Column]:
    """Every text that a rule fitting this host and path could have; null where the url is too short."""
    labels = range(1, 1 + max(rule_host.count(".") + 1 for rule_host, _ in rules))
    sizes = sorted({len(rule_path) for _, rule_path in rules})
    return [
        F.when(F.length(path) >= size, F.concat(F.substring_index(host, ".", -count), F.substring(path, 1, size)))
        for count in labels
        for size in sizes
    ]


class Level:
    """One Bloom filter: its bits as an array of longs, computed from stored keys."""

    def __init__(self, keys: DataFrame, count: int, error: float, number: int):
        self.hashes = max(1, round(-math.log2(error)))
        self.bits = 64 * math.ceil(max(1, count) * self.hashes / math.log(2) / 64)
        self.number = number
        places = keys.select(F.explode(F.array(*self._places(F.col("key")))).alias("place"))
        words = places.groupBy(F.expr("place div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(place % 64 AS int))")).alias("bits"))
        filled = words.agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"))
        dense = F.expr(f"transform(sequence(0L, {self.bits // 64 - 1}L), word -> coalesce(bits[word], 0L))")
        self.filter = stored(filled.select(dense.alias("filter")), "url-filter")

    def _places(self, key: Column) -> list[Column]:
        first = F.pmod(F.xxhash64(F.lit(self.number), key), F.lit(self.bits))
        step = 1 + F.pmod(F.xxhash64(key, F.lit(self.number)), F.lit(self.bits - 1))
        return [(first + k * step) % self.bits for k in range(self.hashes)]

    def holds(self, key: Column, bits: Column) -> Column:
        """Whether ``key`` may be in the filter whose array is ``bits``."""
        tests = [F.getbit(F.get(bits, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1 for place in self._places(key)]
        return reduce(lambda a, b: a & b, tests)


class Cascade:
    """Exact membership of ``listed`` keys among the keys of ``universe`` (both with a column ``key``).

    Keys of neither may be answered wrongly.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame, universe_size: int):
        listed = stored(listed.select("key").distinct(), "listed")
        inside, count = listed, listed.count()
        self.levels: list[Level] = []
        outside, error = universe, min(0.5, max(count, 1) / max(universe_size, 1))
        while count:
            level = Level(inside, count, error, len(self.levels))
            self.levels.append(level)
            passed = outside.where(level.holds(F.col("key"), level.filter.scalar())).select("key").distinct()
            if len(self.levels) == 1:
                passed = passed.join(listed, "key", "left_anti")
            inside, outside, error = stored(passed, "wrongly-passed"), inside, 0.5
            count = inside.count()

    def with_filters(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with the filters' arrays as columns, one value for all rows."""
        return rows.withColumns({f"{name}_{level.number}": level.filter.scalar() for level in self.levels})

    def holds(self, key: Column, name: str) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(False)
        for level in reversed(self.levels):
            answer = level.holds(key, F.col(f"{name}_{level.number}")) & ~answer
        return answer


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]],
    otherwise: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` are (host, path, verdict).  A rule fits its host and all subdomains
    where the url's path starts with its own; of several the longest wins, and of
    equally long ones the last in the alphabet.  Urls that no rule fits have a null
    rule and the verdict ``otherwise``, as have null urls and those without ://,
    whose host and path are empty.  Repeated ids each get a row.
    """
    spark = pages.sparkSession
    url = F.col(url_col)
    rows = pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"))
    keys = rule_keys(F.col("host"), F.col("path"), [rule[:2] for rule in rules])
    universe = rows.select(F.explode(F.array(*keys)).alias("key")).where("key IS NOT NULL")
    size = rows.count() * len(keys)
    verdicts = sorted({verdict for *_, verdict in rules})
    found = []
    judged = rows
    for k, verdict in enumerate(verdicts):
        listed = spark.createDataFrame([(host + path,) for host, path, v in rules if v == verdict], "key string")
        cascade = Cascade(listed, universe, size)
        judged = cascade.with_filters(judged, f"filter_{k}")
        found += [
            F.when(cascade.holds(key, f"filter_{k}"), F.struct(F.length(key).alias("size"), key.alias("rule"), F.lit(verdict).alias("verdict")))
            for key in keys
        ]
    judged = judged.withColumn("best", F.array_max(F.array(*found)))
    return judged.select(id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))

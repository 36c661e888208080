"""What was known of other keys at a moment, where records are corrected over time.

Each record version holds from when it landed until the next version of its key.  A
question asks, at a moment, about all versions of a group that hold then.  Pairing the
questions of a group with its versions would grow with the square of a busy group.

Counts need no pairs: a version adds to its group when it begins and takes the same away
when it ends, so that a running total up to the moment of the question is the answer.
The latest value needs none either.  Versions that never end only add to a running maximum.
For groups where some end, time is cut into a tree of ranges, each version is noted at the few
ranges that it fills, and a question looks at the ranges around its moment.

Moments are whole Unix seconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwise.operators.ordering import running_totals
from pitwise.session import written

_DAY = 86_400
#: Ranges of 1, 2, 4, ... seconds; the largest reach beyond the year 2100.
_LEVELS = 33
_NEVER = 2 ** (_LEVELS - 1)
#: Groups are counted together in so many parts, by hash.
_PARTS = 65_536
#: Groups in a part with more versions and questions than this are cut into days.
MOST_ROWS = 100_000


def version_ranges(records: DataFrame, key: str, version: str) -> DataFrame:
    """Distinct versions of each key with the seconds ``since`` and ``until`` which they hold.

    ``until`` is null for the current version.  Versions that another one replaces within
    the same second never hold and are left out.
    """
    second = lambda moment: F.ceil(F.unix_micros(moment) / F.lit(1_000_000)).cast("long")
    following = F.expr(f"lead({version}) OVER (PARTITION BY {key} ORDER BY {version})")
    # rows of a key are brought together once, for both steps
    ranges = records.repartition(F.col(key)).dropDuplicates([key, version]).withColumn("_next", following)
    ranges = ranges.withColumns({"since": second(F.col(version)), "until": second(F.col("_next"))}).drop("_next")
    return ranges.where("until IS NULL OR until > since")


def totals_known(
    versions: DataFrame, asked: DataFrame, group: Sequence[str], counts: Sequence[str], at: str, latest: str | None = None, most_rows: int = MOST_ROWS
) -> DataFrame:
    """``asked`` with the sums of ``counts`` over the versions of its group that hold at second ``at``.

    With ``latest``, also its greatest value over all versions that began by then, whether
    they still hold or not.  Nulls in ``group`` match nothing.  Groups that may have more than ``most_rows``
    versions and questions are shared by tasks; all others are put in order as they are, which moves each row once.
    """
    group, largest = list(group), [latest] if latest else []
    nothing = [F.lit(0).cast("long").alias(c) for c in counts]
    begun = versions.select(*group, F.col("since").alias("_at"), *[F.col(c).cast("long").alias(c) for c in counts], *largest)
    ended = versions.where("until IS NOT NULL").select(
        *group, F.col("until").alias("_at"), *[(-F.col(c).cast("long")).alias(c) for c in counts], *[F.lit(None).cast("long").alias(c) for c in largest]
    )
    question = asked.select(*group, F.col(at).alias("_at"), *nothing, *[F.lit(None).cast("long").alias(c) for c in largest], F.struct(*asked.columns).alias("_asked"))
    events = begun.union(ended.toDF(*begun.columns)).withColumn("_asked", F.lit(None).cast(question.schema["_asked"].dataType))
    events = events.union(question).dropna(subset=group).withColumn("_part", F.pmod(F.xxhash64(*group), F.lit(_PARTS)))
    crowded = F.broadcast(written(events.groupBy("_part").count().where(F.col("count") > most_rows).select("_part"), "crowded-groups"))
    # a version that begins or ends at the very second of a question counts
    order = [F.col("_at"), F.col("_asked").isNotNull()]
    upto = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.sum(c).over(upto).alias(f"known_{c}") for c in counts] + [F.max(c).over(upto).alias(f"known_{c}") for c in largest]
    small = events.join(crowded, "_part", "left_anti").select("_asked", *totals)
    busy = events.join(crowded, "_part", "left_semi").withColumn("_day", F.floor(F.col("_at") / _DAY))
    busy = running_totals(busy, group, "_day", order, counts, prefix="known_", maxima=largest).select(*small.columns)
    found = small.union(busy).where("_asked IS NOT NULL").select("_asked.*", *small.columns[1:])
    unmatched = asked.where(" OR ".join(f"{c} IS NULL" for c in group))
    none = [F.lit(0).cast("long").alias(f"known_{c}") for c in counts] + [F.lit(None).cast("long").alias(f"known_{c}") for c in largest]
    return found.union(unmatched.select(*asked.columns, *none))


def _ranges_within(since: Column, until: Column) -> Column:
    """The largest ranges (level, number) of the tree that fill the seconds from ``since`` to before ``until``."""

    def of_level(level: Column) -> Column:
        width = F.call_function("shiftleft", F.lit(1).cast("long"), level)
        low, high = F.ceil(since / width).cast("long"), F.floor(until / width).cast("long")
        at = lambda number, wanted: F.when((low < high) & wanted, F.struct(level.alias("level"), number.alias("number")))
        # all others lie in a range of the next level that is filled too
        return F.array(at(low, low % 2 == 1), at(high - 1, high % 2 == 1))

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(_LEVELS - 1)), of_level)))


def latest_known(versions: DataFrame, asked: DataFrame, group: str, key: str, value: str, at: str) -> DataFrame:
    """``key`` and ``latest``: the greatest ``value`` up to ``at`` over the versions of other keys that hold then.

    A row for each of ``asked`` that has one.  Each question looks at one range a level, and
    each range keeps the two greatest values, one of which is another key's.
    """
    held = versions.where(F.col(value).isNotNull()).withColumn("_since", F.greatest("since", value))
    held = held.select(group, F.col(key).alias("_of"), F.col(value).alias("_value"), F.explode(_ranges_within(F.col("_since"), F.coalesce("until", F.lit(_NEVER)))).alias("_range"))
    held = held.withColumn("_rank", F.expr(f"row_number() OVER (PARTITION BY {group}, _range ORDER BY _value DESC)")).where("_rank <= 2")
    around = F.transform(
        F.sequence(F.lit(0), F.lit(_LEVELS - 1)),
        lambda level: F.struct(level.alias("level"), F.call_function("shiftright", F.col(at), level).alias("number")),
    )
    questions = asked.select(group, key, F.explode(around).alias("_range"))
    return questions.join(held, [group, "_range"]).where(F.col("_of") != F.col(key)).groupBy(key).agg(F.max("_value").alias("latest"))

"""Daily summaries of scores, from which any span of days can be answered.

A summary holds the number of scores of a group and day, and a hundred of them at even
ranks.  The number of its points at or below a value tells the share of the day's
scores there to within a hundredth.  Summaries of several days add up with the same error, so
that a rolling window costs the same however many scores there were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Points of a summary; shares are off by one of them at most.
POINTS = 100


def daily_summaries(rows: DataFrame, group_cols: Sequence[str], day: str, score: str) -> DataFrame:
    """(groups, day, ``scored``, ``points``): distinct values with the number of scores that each stands for."""
    ranks = [k / POINTS for k in range(1, POINTS + 1)]
    picked = rows.groupBy(*group_cols, day).agg(F.count("*").alias("scored"), F.percentile_approx(score, ranks, 10_000).alias("_picked"))
    point = lambda value: F.struct(value.alias("value"), (F.size(F.filter("_picked", lambda x: x == value)) * F.col("scored") / POINTS).alias("stands_for"))
    return picked.select(*group_cols, day, "scored", F.transform(F.array_distinct("_picked"), point).alias("points"))


def rolling_shift(summaries: DataFrame, group_cols: Sequence[str], day: str, days: int = 28) -> DataFrame:
    """Per group and day: ``scored``, ``median`` and ``shift`` of the last ``days`` days.

    ``shift`` is the greatest difference between the shares of scores up to any value in
    the window and in the group's first ``days`` days.
    """
    g = list(group_cols)
    first = summaries.groupBy(*g).agg(F.min(day).alias("_first"))
    base = summaries.join(first, g).where(F.datediff(day, "_first") < days)
    ends = summaries.select(*g, F.col(day).alias("_end"))
    spans = summaries.withColumn("_end", F.explode(F.expr(f"transform(sequence(0, {days - 1}), k -> date_add({day}, k))"))).join(ends, [*g, "_end"])
    sizes = spans.groupBy(*g, "_end").agg(F.sum("scored").alias("scored"))
    base_sizes = base.groupBy(*g).agg(F.sum("scored").alias("_base"))
    points = spans.select(*g, "_end", F.explode("points").alias("_p"), F.lit(1).alias("_own"))
    # the points of the first days are the same for every window
    merged = base.select(*g, F.explode("points").alias("_p")).groupBy(*g, "_p.value").agg(F.sum("_p.stands_for").alias("stands_for"))
    merged = merged.select(*g, F.struct("value", "stands_for").alias("_p")).join(ends, g).select(*g, "_end", "_p", F.lit(0).alias("_own"))
    joined = points.union(merged).join(sizes, [*g, "_end"]).join(base_sizes, g)
    up_to = Window.partitionBy(*g, "_end").orderBy("_p.value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda own, total: F.sum(F.when(F.col("_own") == own, F.col("_p.stands_for")).otherwise(0)).over(up_to) / F.col(total)
    ranked = joined.select(*g, "_end", "scored", "_own", "_p.value", share(1, "scored").alias("_window"), share(0, "_base").alias("_first"))
    # just under a half, since shares are rounded down by up to one point
    middle = F.min(F.when((F.col("_own") == 1) & (F.col("_window") >= 0.5 - 0.5 / POINTS), F.col("value")))
    return ranked.groupBy(*g, F.col("_end").alias(day), "scored").agg(middle.alias("median"), F.max(F.abs(F.col("_window") - F.col("_first"))).alias("shift"))

"""Mixes sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, and again for a second
copy.  A copy's virtual finish time is the number of words that its source has
queued up to it, divided by the source's target.  In the order of these times the
sources advance in proportion to their targets, and the mix takes copies in that
order until the total budget is spent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwise.llm.shared import SPACE, stored

#: Rows that one task sums up in order.
ORDERED_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for rows of ``source`` and ``size``.

    Sources in the order of their code points, null last, have the weights in
    turn.  They divide ``share`` times the total size by weight; none gets more
    than ``most_copies`` times its own size, and what it can't use the others
    divide again.
    """
    cases = " ".join(f"WHEN {k} THEN {float(weight)!r}D" for k, weight in enumerate(weights))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.selectExpr(
        "source",
        "source_size",
        f"{most_copies} * source_size AS most",
        f"CASE (row_number() OVER (ORDER BY source ASC NULLS LAST) - 1) % {len(weights)} {cases} END AS weight",
        f"{share}D * sum(source_size) OVER () AS budget",
    )
    # if sources are full in the order of most / weight, this is the level at which the
    # others would divide what is left; it holds from the first source that it doesn't fill
    full = "OVER (ORDER BY most / weight, source ROWS UNBOUNDED PRECEDING)"
    left = f"(budget - (sum(most) {full} - most)) / (sum(weight) OVER () - (sum(weight) {full} - weight))"
    levels = sources.selectExpr("*", f"{left} AS level")
    level = "min(CASE WHEN level <= most / weight THEN struct(most / weight AS at, level) END) OVER ()"
    levels = levels.selectExpr("source", "source_size", "most", "weight", f"{level}.level AS level")
    return levels.selectExpr("source", "source_size", "least(CAST(most AS double), coalesce(weight * level, most)) AS target")


def _running(rows: DataFrame, group: str, part: str, order: str) -> DataFrame:
    """``rows`` with ``upto``: the sum of ``size`` in the order of ``part``, then ``order``, within ``group``.

    Each part is summed by a task of its own, and sums of whole parts are added.
    """
    keys = [*group.split(), part]
    over = f"PARTITION BY {group} ORDER BY {part}" if group else f"ORDER BY {part}"
    parts = rows.groupBy(*keys).agg(F.sum("size").alias("part_size"))
    parts = parts.selectExpr(*[f"{key} AS of_{key}" for key in keys], f"sum(part_size) OVER ({over}) - part_size AS before")
    same = [F.col(key).eqNullSafe(F.col(f"of_{key}")) for key in keys]
    within = f"sum(size) OVER (PARTITION BY {', '.join(keys)} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    return rows.selectExpr("*", f"{within} AS within").join(parts, same).selectExpr(*rows.columns, "before + within AS upto")


def mix_plan(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_copies: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """What the mix takes of each document.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target``, ``taken``
    (words, copies counted) and ``finish_times`` (one for each copy taken, for the
    order of the mix).  Null texts have no words and are never taken.  Rows that
    repeat an id are one document with their words together, of the smallest source
    named.  Reruns give the same result; an empty table gives an empty one.
    """
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    sizes = stored(sizes.groupBy("id").agg(F.min("source").alias("source"), F.sum("size").alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, share, most_copies).withColumnRenamed("source", "of_source"), "targets")
    # as a stored table of known size it is broadcast only if it is small
    sized = sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")

    parts = 1 + sizes.count() // ORDERED_ROWS
    queued = sized.where("size > 0 AND target > 0").withColumn("turn", F.xxhash64(F.lit("mix"), "id"))
    queued = _running(queued.withColumn("part", F.expr(f"pmod(turn, {parts})")), "source", "part", "turn, id")
    copies = queued.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(most_copies - 1))))
    copies = copies.selectExpr("id", "size", "copy", "(copy * source_size + upto) / target AS finish_time")
    # beyond twice the time at which all targets are met, no copy can be within the budget
    copies = stored(copies.where("finish_time <= 2").selectExpr("*", f"floor(finish_time * {parts}) AS slice"), "copies")
    budget = targets.agg(F.sum("target").alias("budget"))
    mixed = _running(copies, "", "slice", "finish_time, id, copy").join(F.broadcast(budget), F.col("upto") <= F.col("budget"))
    taken = mixed.groupBy("id").agg(F.sum("size").alias("taken"), F.sort_array(F.collect_list("finish_time")).alias("finish_times"))
    rows = sized.join(taken, "id", "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))
    return rows.select(F.col("id").alias(id_col), "size", "source_size", "target", "taken", "finish_times")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: rows of ``docs``, copies repeated, in the order of their finish times.

    Takes the options of ``mix_plan``.
    """
    plan = stored(mix_plan(docs, id_col=id_col, **options).where("taken > 0").select(F.col(id_col).alias("mixed_id"), "finish_times"), "mix")
    names = [f"c{k}" for k in range(len(docs.columns))]
    rows = docs.toDF(*names).join(plan, F.col(names[docs.columns.index(id_col)]) == F.col("mixed_id"))
    return rows.select(*names, F.explode("finish_times").alias("finish_time")).orderBy("finish_time").select(*names).toDF(*docs.columns)

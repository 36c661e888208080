"""Calibration: turn scores into the rates that were observed at them."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwise.operators.ordering import BOUNDS_MAX_GROUPS, count_at_or_below
from pitwise.operators.joins import join_dimension


def calibration_map(counts: DataFrame) -> list[tuple[float, float]]:
    """(score from which it holds, value) of the best non-decreasing fit to the labels.

    ``counts`` has ``pos`` and ``neg`` for each distinct score.  Partitions merge falling
    neighbours into blocks first, so that only blocks reach the driver; there are far fewer
    of them than scores, since single labels rise and fall at random.
    """
    rows = F.col("pos") + F.col("neg")
    data = counts.select("score", (F.col("pos") / rows).alias("label"), rows.cast("double").alias("weight"))
    if data.isEmpty():
        return []
    model = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight").fit(data)
    steps: list[tuple[float, float]] = []
    for score, value in zip(model.boundaries, model.predictions):
        if not steps or value != steps[-1][1]:
            steps.append((float(score), float(value)))
    return steps


def calibrated(rows: DataFrame, maps: DataFrame, group_cols: list[str], score: str = "score") -> DataFrame:
    """Add ``calibrated``: the value of the group's map at each score.

    ``maps`` has, for each group, ascending ``scores`` and their ``values``.  A score between
    two steps takes the lower one, a score below all the first; null where either is missing.
    """
    longest = maps.agg(F.coalesce(F.max(F.size("scores")), F.lit(1))).first()[0]
    joined = join_dimension(rows, maps, group_cols, "left", BOUNDS_MAX_GROUPS)
    found = count_at_or_below(joined, "scores", score, "_step", longest)
    value = F.get("values", F.greatest(F.col("_step") - 1, F.lit(0)))
    return found.select(*rows.columns, F.when(F.col(score).isNotNull(), value).alias("calibrated"))

"""Decisions that rest on held-out calls: is the test fair, and where to set the threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwise.operators.evaluation import exact_auc
from pitwise.operators.ordering import count_at_or_below
from pitwise.operators.records import latest_per_key
from pitwise.plans.modelling import KEY, LABEL, THRESHOLD, held_out_scores, split_rows
from pitwise.session import written
from pitwise.sources import load_support_calls

# Cost of a missed core-topic call where a false alarm costs 1.
MISS_COSTS = (0.5, 1.0, 2.0)
# Thresholds are whole hundredths from 0 to 1.
STEPS = 100


def check_disjoint(rows: DataFrame, key: str, split: str = "split") -> None:
    """Raise if a key is in more than one split."""
    shared = rows.groupBy(key).agg(F.min(split).alias("a"), F.max(split).alias("b")).where("a <> b")
    if not shared.isEmpty():
        raise ValueError(f"a {key} is in more than one split")


def split_leakage_check(spark: SparkSession, base: str) -> DataFrame:
    """Held-out results of calls whose reservation is in the training split, and of the rest.

    Several calls can be about one reservation.  A model that scores much better on
    reservations it was trained on will do worse on new ones than its test suggests.
    """
    splits = split_rows(spark, base)
    check_disjoint(splits, KEY)
    calls = load_support_calls(spark, base).select(KEY, "ingested_at", "reservation_id")
    reservations = latest_per_key(calls, KEY, "ingested_at").where("reservation_id is not null").drop("ingested_at")
    train = splits.where("split = 'train'").join(reservations, KEY).select("reservation_id").distinct()
    seen = reservations.join(train, "reservation_id", "left_semi").select(KEY, F.lit(1).alias("_seen"))
    scored = held_out_scores(spark, base).join(seen, KEY, "left")
    groups = ["split", "reservation_in_train"]
    scored = written(scored.select("split", F.coalesce("_seen", F.lit(0)).alias(groups[1]), LABEL, "score"), "leakage-scores")
    counts = scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col(LABEL) == 1, F.lit(1))).alias("positives")
    )
    auc = exact_auc(scored, "score", LABEL, groups, fail_on_one_class=False).select(*groups, "auc")
    return counts.join(auc, groups, "left")


def threshold_errors(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """(split, step, false_alarms, misses) at every threshold ``step / 100``.

    A call is flagged if its ``score`` is strictly above the threshold.  The rows are
    first counted by how many thresholds leave them unflagged, which gives at most
    102 rows a split, whatever the number of calls.
    """
    # with signs changed, "threshold >= score" is a count in an ascending array
    cuts = F.array(*[F.lit(-(k / STEPS)) for k in range(STEPS, -1, -1)])
    rows = scored.select("split", F.col(label).alias("_y"), (-F.col("score")).alias("_s"), cuts.alias("_cuts"))
    rows = count_at_or_below(rows, "_cuts", "_s", "_unflagged", STEPS + 1)
    counts = written(rows.groupBy("split", "_unflagged", "_y").agg(F.count(F.lit(1)).alias("_n")), "threshold-counts")
    steps = counts.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(STEPS))))
    flagged = F.col("step") <= STEPS - F.col("_unflagged")
    return steps.groupBy("split", "step").agg(
        F.sum(F.when(flagged & (F.col("_y") == 0), F.col("_n")).otherwise(0)).alias("false_alarms"),
        F.sum(F.when(~flagged & (F.col("_y") == 1), F.col("_n")).otherwise(0)).alias("misses"),
    )


def cheapest_thresholds(scored: DataFrame, miss_costs: Sequence[float] = MISS_COSTS, default: float = THRESHOLD) -> DataFrame:
    """Per cost of a miss: the threshold with the least cost on the test rows, and its errors.

    Among equally cheap thresholds the highest wins.  The validation rows only
    confirm the choice; their errors at the ``default`` threshold stand beside it.
    """
    errors = written(threshold_errors(scored), "threshold-errors")
    cost = F.col("false_alarms") + F.col("miss_cost") * F.col("misses")
    test = errors.where("split = 'test'").withColumn("miss_cost", F.explode(F.array(*[F.lit(float(c)) for c in miss_costs])))
    best = test.groupBy("miss_cost").agg(
        F.min(F.struct(cost.alias("cost"), (-F.col("step")).alias("down"), "step", "false_alarms", "misses")).alias("b")
    )
    best = best.select("miss_cost", "b.step", F.col("b.false_alarms").alias("test_false_alarms"), F.col("b.misses").alias("test_misses"))
    confirm = errors.where("split = 'validate'")
    chosen = confirm.select("step", F.col("false_alarms").alias("validate_false_alarms"), F.col("misses").alias("validate_misses"))
    usual = confirm.where(F.col("step") == round(default * STEPS)).select(
        F.explode(F.array(*[F.lit(float(c)) for c in miss_costs])).alias("miss_cost"),
        F.col("false_alarms").alias("default_false_alarms"), F.col("misses").alias("default_misses"),
    )
    out = best.join(chosen, "step", "left").join(usual, "miss_cost", "left").fillna(0)
    return out.select(
        "miss_cost", (F.col("step") / float(STEPS)).alias("threshold"), "test_false_alarms", "test_misses",
        "validate_false_alarms", "validate_misses", "default_false_alarms", "default_misses",
    )


def choose_flag_threshold(spark: SparkSession, base: str) -> DataFrame:
    """The logistic model's cheapest flag threshold for three costs of a missed call."""
    return cheapest_thresholds(held_out_scores(spark, base))

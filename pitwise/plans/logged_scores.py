"""Monitoring of the scores that deployed models logged when calls started.

A *logged row* is one distinct (call_id, model_name, model_version) row of the
score log with NaN made null; a *model* is a (model_name, model_version) pair.
A call's label is the core topic of its current call record.

Physical plan: the score log is de-duplicated by a hash aggregation that
drops copies map-side, before anything is shuffled, so even a call delivered
millions of times costs one row per task in the shuffle.  The per-call labels
come out of an aggregation on ``call_id`` (also combined map-side), and the
join between the two is a shuffle join on a key with at most a few rows per
side.  Per-model curves aggregate to one row per distinct score before any
ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwise.functions.flags import apply_threshold, nan_to_null, share_above_cutoffs
from pitwise.functions.times import parse_wall_clock
from pitwise.operators.evaluation import (
    DECILE_CUTOFFS,
    auc_differences,
    binned_auc,
    compare_models,
    counts_at_cutoffs,
    cutoff_counts,
    exact_auc,
    quantile_cutoff_counts,
    with_rates,
)
from pitwise.operators.joins import exclude_keys, when_model
from pitwise.operators.ordering import exact_percentiles
from pitwise.plans.call_quality import percentiles_long
from pitwise.session import written

MODEL = ["model_name", "model_version"]
THRESHOLD = 0.6
# Vote share above which a logged forest predicts class 1 (a majority of trees).
FOREST_MAJORITY = 0.5


def logged_rows(scores: DataFrame) -> DataFrame:
    """Distinct logged rows, NaN scores made null; copies are dropped before the shuffle."""
    distinct = scores.dropDuplicates(["call_id", *MODEL])
    return distinct.withColumn("score", nan_to_null("score"))


def current_call_attributes(calls: DataFrame, *columns: str) -> DataFrame:
    """Per call: the given columns of its current (latest-landed) record."""
    picks = [F.max_by(F.col(c), F.col("ingested_at")).alias(c) for c in columns]
    return calls.groupBy("call_id").agg(*picks)


def labelled_scores(scores: DataFrame, calls: DataFrame, *extra: str) -> DataFrame:
    """Logged rows with a non-null score whose call has a non-null label.

    Adds ``label`` and any ``extra`` columns of the call's current record.
    """
    labels = current_call_attributes(calls, "core_topic", *extra).withColumnRenamed("core_topic", "label")
    rows = logged_rows(scores).where(F.col("score").isNotNull())
    return rows.join(labels, on="call_id", how="inner").where(F.col("label").isNotNull())


def clean_scores(scores: DataFrame) -> DataFrame:
    """One row per call and model, NaN scores made null."""
    return logged_rows(scores).select("call_id", *MODEL, "score", "scored_at")


def threshold_flags(scores: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every logged row's 0/1 flag at ``threshold``, strictly above; null stays null."""
    return logged_rows(scores).select("call_id", *MODEL, apply_threshold("score", threshold).alias("flag"))


def _pivot(col: str, name: str, version: str) -> Column:
    return F.max(when_model(name, version, F.col(col)))


def scores_with_labels(scores: DataFrame, calls: DataFrame) -> DataFrame:
    """Per labelled call with a logistic v1 or forest v1 row: actual class and both flags."""
    rows = logged_rows(scores)
    per_call = rows.groupBy("call_id").agg(
        _pivot("score", "logistic", "v1").alias("_glm"),
        _pivot("score", "forest", "v1").alias("_rf"),
        F.max(when_model("logistic", "v1", F.lit(1))).alias("_has_glm"),
        F.max(when_model("forest", "v1", F.lit(1))).alias("_has_rf"),
    )
    labels = current_call_attributes(calls, "core_topic")
    joined = per_call.where(F.col("_has_glm").isNotNull() | F.col("_has_rf").isNotNull()).join(labels, on="call_id")
    return joined.where(F.col("core_topic").isNotNull()).select(
        "call_id",
        F.col("core_topic").alias("actual_results"),
        apply_threshold("_glm", THRESHOLD).alias("glm_predictions"),
        apply_threshold("_rf", FOREST_MAJORITY).alias("rf_predictions"),
    )


def model_comparison(scores: DataFrame, calls: DataFrame) -> DataFrame:
    """Per true class: calls with both v1 scores and how many each model flags."""
    aligned = scores_with_labels(scores, calls).where(
        F.col("glm_predictions").isNotNull() & F.col("rf_predictions").isNotNull()
    )
    return compare_models(aligned, "actual_results", ["glm_predictions", "rf_predictions"])


def model_cutoff_counts(scores: DataFrame, calls: DataFrame) -> DataFrame:
    """Per model: confusion counts at every distinct score and at +Infinity."""
    return cutoff_counts(labelled_scores(scores, calls), "score", "label", MODEL, fail_on_one_class=False)


def model_roc_curves(scores: DataFrame, calls: DataFrame) -> DataFrame:
    """Per model: rates at every distinct score, from (0,0) to (1,1)."""
    return with_rates(model_cutoff_counts(scores, calls))


def model_roc_at_cutoffs(scores: DataFrame, calls: DataFrame) -> DataFrame:
    """Per model: rates at cutoffs 0, 0.1, ..., 1 and their height above chance."""
    counts = counts_at_cutoffs(labelled_scores(scores, calls), "score", "label", DECILE_CUTOFFS, MODEL, fail_on_one_class=False)
    return with_rates(counts).withColumn("tpr_minus_fpr", F.col("tpr") - F.col("fpr"))


def model_auc(scores: DataFrame, calls: DataFrame) -> DataFrame:
    """Per model: exact AUC with its class counts."""
    return exact_auc(labelled_scores(scores, calls), "score", "label", MODEL, fail_on_one_class=False)


def model_auc_differences(scores: DataFrame, calls: DataFrame) -> DataFrame:
    """Per pair of models: AUC of both on the calls that both scored, and whether they really differ."""
    model = F.sort_array(F.collect_list(F.struct(*MODEL, "score")))
    per_call = labelled_scores(scores, calls).groupBy("call_id", "label").agg(model.alias("_m"))
    # a call has one score a model at most, so that these are few
    later = lambda a, k: F.transform(F.slice("_m", k + 2, F.size("_m")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = per_call.select("label", F.explode(F.flatten(F.transform("_m", later))).alias("_p")).select(
        F.col("_p.a.model_name").alias("name_a"), F.col("_p.a.model_version").alias("version_a"),
        F.col("_p.b.model_name").alias("name_b"), F.col("_p.b.model_version").alias("version_b"),
        "label", F.col("_p.a.score").alias("score_a"), F.col("_p.b.score").alias("score_b"),
    )
    return auc_differences(written(pairs, "score-pairs"), "score_a", "score_b", "label", ["name_a", "version_a", "name_b", "version_b"])


def model_best_cutoff(scores: DataFrame, calls: DataFrame) -> DataFrame:
    """Per model: the finite cutoff with the largest ``tpr - fpr``; ties go to the highest cutoff."""
    curves = model_roc_curves(scores, calls).where(F.col("cutoff") != float("inf"))
    tp, fp, tn, fn = (F.col(c).cast("decimal(19,0)") for c in ("tp", "fp", "tn", "fn"))
    # (tpr - fpr) * P * N in whole numbers, since rounded rates would break ties at random
    height = tp * (fp + tn) - fp * (tp + fn)
    best = curves.groupBy(*MODEL).agg(F.max(F.struct(height.alias("height"), "cutoff", "tpr", "fpr")).alias("b"))
    return best.select(*MODEL, "b.cutoff", "b.tpr", "b.fpr", (F.col("b.tpr") - F.col("b.fpr")).alias("tpr_minus_fpr"))


def forest_class_cutoffs(scores: DataFrame, cutoffs: tuple[float, float] = (0.7, 0.3)) -> DataFrame:
    """Logged forest vote shares under per-class cutoffs (class 0, class 1)."""
    rows = logged_rows(scores).where((F.col("model_name") == "forest") & F.col("score").isNotNull())
    return rows.select("call_id", "model_version", share_above_cutoffs("score", cutoffs).alias("predicted"))


def calls_without_scores(scores: DataFrame, calls: DataFrame, name: str = "logistic", version: str = "v1") -> DataFrame:
    """Distinct calls with no non-null, non-NaN score of one model."""
    scored = scores.where(
        (F.col("model_name") == name) & (F.col("model_version") == version) & nan_to_null("score").isNotNull()
    ).select("call_id")
    return exclude_keys(calls.select("call_id").distinct(), "call_id", scored)


def version_comparison(scores: DataFrame, calls: DataFrame, name: str = "logistic", old: str = "v1", new: str = "v2") -> DataFrame:
    """Champion against challenger on the same labelled calls at the threshold."""
    per_call = logged_rows(scores).groupBy("call_id").agg(
        _pivot("score", name, old).alias("_a"), _pivot("score", name, new).alias("_b")
    )
    labels = current_call_attributes(calls, "core_topic")
    both = per_call.where(F.col("_a").isNotNull() & F.col("_b").isNotNull()).join(labels, on="call_id")
    flagged = both.where(F.col("core_topic").isNotNull()).select(
        F.col("core_topic").alias("actual_results"),
        apply_threshold("_a", THRESHOLD).alias("v1_predictions"),
        apply_threshold("_b", THRESHOLD).alias("v2_predictions"),
    ).withColumn("both_predictions", F.col("v1_predictions") * F.col("v2_predictions"))
    return compare_models(flagged, "actual_results", ["v1_predictions", "v2_predictions", "both_predictions"])


def _confusion(flag: Column, label: Column) -> list[Column]:
    return [
        F.count(F.when((flag == 1) & (label == 1), F.lit(1))).alias("tp"),
        F.count(F.when((flag == 1) & (label == 0), F.lit(1))).alias("fp"),
        F.count(F.when((flag == 0) & (label == 0), F.lit(1))).alias("tn"),
        F.count(F.when((flag == 0) & (label == 1), F.lit(1))).alias("fn"),
    ]


def confusion_by_channel(scores: DataFrame, calls: DataFrame) -> DataFrame:
    """Per call channel (as stored) and model: confusion counts at the threshold."""
    rows = labelled_scores(scores, calls, "call_source")
    flag = apply_threshold("score", THRESHOLD)
    return rows.groupBy("call_source", *MODEL).agg(*_confusion(flag, F.col("label")))


def dated_scores(scores: DataFrame, calls: DataFrame) -> DataFrame:
    """Logged rows with a non-null score and their call's Amsterdam date and label."""
    attrs = current_call_attributes(calls, "core_topic", "call_start_time")
    dated = attrs.withColumn("call_date", F.to_date(parse_wall_clock("call_start_time"))).where(F.col("call_date").isNotNull())
    return logged_rows(scores).where(F.col("score").isNotNull()).join(dated, on="call_id", how="inner")


def weekly_score_drift(scores: DataFrame, calls: DataFrame) -> DataFrame:
    """Per model and call week: calls scored, exact score percentiles and the flag rate.

    A model whose inputs drift gives other scores long before labels arrive.  The
    rows are reduced to one per week and distinct score before any ordering.
    """
    week = F.to_date(F.date_trunc("week", "call_date")).alias("week_start")
    per_week = [*MODEL, "week_start"]
    counts = dated_scores(scores, calls).groupBy(*MODEL, week, "score").agg(F.count(F.lit(1)).alias("rows"))
    counts = written(counts, "weekly-scores")
    flagged = F.sum(F.when(F.col("score") > THRESHOLD, F.col("rows")).otherwise(0))
    totals = counts.groupBy(*per_week).agg(F.sum("rows").alias("scored"), (flagged / F.sum("rows")).alias("flag_rate"))
    percentiles = exact_percentiles(counts, per_week, "score", "rows", (5, 25, 50, 75, 95))
    return totals.join(percentiles, per_week).select(*per_week, "scored", "p05", "p25", "p50", "p75", "p95", "flag_rate")


def daily_flag_rates(scores: DataFrame, calls: DataFrame) -> DataFrame:
    """Per Amsterdam call date and model: scored, flagged, labelled, positives, true flags."""
    rows = dated_scores(scores, calls)
    flagged = F.col("score") > F.lit(THRESHOLD)
    label = F.col("core_topic")
    return rows.groupBy("call_date", *MODEL).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count(F.when(flagged, F.lit(1))).alias("flagged"),
        F.count(label).alias("labelled"),
        F.count(F.when(label == 1, F.lit(1))).alias("positives"),
        F.count(F.when(flagged & (label == 1), F.lit(1))).alias("true_flags"),
    )


def approx_roc(scores: DataFrame, calls: DataFrame, num_quantiles: int = 100) -> DataFrame:
    """Per model: exact counts at ``num_quantiles`` approximate score quantiles."""
    return quantile_cutoff_counts(labelled_scores(scores, calls), "score", "label", MODEL, num_quantiles)


def approx_auc(scores: DataFrame, calls: DataFrame) -> DataFrame:
    """Per model: AUC from score quantile bins, with exact class counts."""
    return binned_auc(labelled_scores(scores, calls), "score", "label", MODEL)


def score_percentiles(scores: DataFrame) -> DataFrame:
    """Per model: approximate score percentiles p = 0.01 .. 0.99."""
    rows = logged_rows(scores).where(F.col("score").isNotNull())
    long = percentiles_long(rows, ["score"], group_cols=MODEL, value_col="score_at_p")
    return long.select(*MODEL, "p", "score_at_p")

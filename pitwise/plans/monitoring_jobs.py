"""Jobs over the logged model scores: each takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwise.plans import logged_scores as ls
from pitwise.plans.artifacts import stored_table
from pitwise.sources import load_model_scores, load_support_calls


def _both(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return load_model_scores(spark, base), load_support_calls(spark, base)


def clean_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Stored score log with one row per call and model, NaN made null."""
    path = f"{base.rstrip('/')}/model_scores.parquet"
    return stored_table(spark, "clean_model_scores", [path], lambda: ls.clean_scores(load_model_scores(spark, base)))


def logged_threshold_flags(spark: SparkSession, base: str) -> DataFrame:
    """Every logged score as a 0/1 flag at 0.6, strictly above."""
    return ls.threshold_flags(load_model_scores(spark, base))


def logged_scores_with_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each labelled call's class beside the logged logistic and forest predictions."""
    return ls.scores_with_labels(*_both(spark, base))


def logged_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """The comparison table on logged production scores."""
    return ls.model_comparison(*_both(spark, base))


def logged_cutoff_counts(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts of every logged model at every distinct score."""
    return ls.model_cutoff_counts(*_both(spark, base))


def logged_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """ROC curve of every logged model."""
    return ls.model_roc_curves(*_both(spark, base))


def logged_roc_at_cutoffs(spark: SparkSession, base: str) -> DataFrame:
    """Every logged model's rates at cutoffs 0, 0.1, ..., 1."""
    return ls.model_roc_at_cutoffs(*_both(spark, base))


def logged_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact AUC of every logged model."""
    return ls.model_auc(*_both(spark, base))


def logged_auc_differences(spark: SparkSession, base: str) -> DataFrame:
    """Whether one logged model really ranks calls better than another."""
    return ls.model_auc_differences(load_model_scores(spark, base), load_support_calls(spark, base))


def logged_best_cutoff(spark: SparkSession, base: str) -> DataFrame:
    """Per logged model, the cutoff with the greatest height above the chance line."""
    return ls.model_best_cutoff(*_both(spark, base))


def forest_cutoff_rule(spark: SparkSession, base: str) -> DataFrame:
    """Logged forest vote shares under class cutoffs (0.7, 0.3)."""
    return ls.forest_class_cutoffs(load_model_scores(spark, base))


def unscored_calls(spark: SparkSession, base: str) -> DataFrame:
    """Calls the production logistic model never scored."""
    return ls.calls_without_scores(*_both(spark, base))


def logged_version_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Logistic v1 against v2 on the same labelled calls."""
    return ls.version_comparison(*_both(spark, base))


def logged_confusion_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts at 0.6 of every logged model per call channel."""
    return ls.confusion_by_channel(*_both(spark, base))


def logged_daily_flag_rates(spark: SparkSession, base: str) -> DataFrame:
    """Daily scored, flagged, labelled and correctly flagged counts per model."""
    return ls.daily_flag_rates(*_both(spark, base))


def logged_score_drift(spark: SparkSession, base: str) -> DataFrame:
    """Weekly score percentiles and flag rate of every logged model."""
    return ls.weekly_score_drift(*_both(spark, base))


def approx_logged_roc(spark: SparkSession, base: str) -> DataFrame:
    """Approximate ROC of every logged model at 100 score quantiles."""
    return ls.approx_roc(*_both(spark, base))


def approx_logged_auc(spark: SparkSession, base: str) -> DataFrame:
    """Approximate AUC of every logged model from score quantile bins."""
    return ls.approx_auc(*_both(spark, base))


def score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate score percentiles of every logged model."""
    return ls.score_percentiles(load_model_scores(spark, base))

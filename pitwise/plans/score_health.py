"""Are logged scores still what they were, and do they mean what they say?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwise.operators.calibration import calibrated, calibration_map
from pitwise.operators.evaluation import score_counts
from pitwise.operators.score_summaries import daily_summaries, rolling_shift
from pitwise.plans.artifacts import stored_table
from pitwise.plans.logged_scores import MODEL, dated_scores, labelled_scores, logged_rows
from pitwise.session import written
from pitwise.sources import load_model_scores, load_support_calls


def _tables(base: str) -> list[str]:
    return [f"{base.rstrip('/')}/{name}.parquet" for name in ("model_scores", "support_calls")]


def calibration_maps(scores: DataFrame, calls: DataFrame) -> DataFrame:
    """Per model: the ascending scores at which its calibrated value changes, and those values."""
    counts = written(score_counts(labelled_scores(scores, calls), "score", "label", MODEL), "scores-to-calibrate")
    models = [tuple(row) for row in counts.select(*MODEL).distinct().collect()]
    rows = []
    for name, version in models:
        steps = calibration_map(counts.where((counts.model_name == name) & (counts.model_version == version)))
        rows.append((name, version, [score for score, _ in steps], [value for _, value in steps]))
    return scores.sparkSession.createDataFrame(rows, "model_name string, model_version string, scores array<double>, values array<double>")


def calibrated_logged_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every logged score with the core-topic rate that its model's scores of that height had."""
    scores, calls = load_model_scores(spark, base), load_support_calls(spark, base)
    maps = stored_table(spark, "calibration_maps", _tables(base), lambda: calibration_maps(scores, calls))
    return calibrated(logged_rows(scores).select("call_id", *MODEL, "score"), maps, MODEL)


def rolling_score_shift(spark: SparkSession, base: str) -> DataFrame:
    """Per model and day: how far the last 28 days of scores have moved from the first 28."""
    scores, calls = load_model_scores(spark, base), load_support_calls(spark, base)
    build = lambda: daily_summaries(dated_scores(scores, calls), MODEL, "call_date", "score")
    summaries = stored_table(spark, "daily_score_summaries", _tables(base), build)
    return rolling_shift(summaries, MODEL, "call_date").select(*MODEL, "call_date", "scored", "median", "shift")

"""The modelling stage: split, encode, fit, score held-out calls, compare.

Model rows are the feature rows whose label and predictors are all present.
They are split 60/30/10 by a seeded hash of the call key.  Level lists are
fixed over all model rows before the split and saved with each model.  The
logistic model and the forest are fitted on the training rows only, saved,
and loaded by every job that scores with them; the default models and the
parity models with the label-derived flag are kept apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwise.functions.flags import apply_threshold, class_indicator
from pitwise.operators.encoding import Encoding, Predictor, complete_rows, fit_encoding, level_rates
from pitwise.operators.evaluation import compare_models, cutoff_counts, exact_auc, roc_at_cutoffs, with_rates
from pitwise.operators.joins import align_predictions
from pitwise.operators.forest import MOST_ROWS, ForestModel, fit_forest
from pitwise.operators.models import LogisticModel, fit_logistic
from pitwise.operators.sampling import sample_fraction, split_dataset
from pitwise.plans.artifacts import artifact_path, stored_table
from pitwise.plans.call_features import LABEL_DERIVED
from pitwise.plans.feature_jobs import call_features
from pitwise.session import path_exists

LABEL = "core_topic"
KEY = "call_id"
SEED = 42
THRESHOLD = 0.6
FOREST_TREES = 500
# Class cutoffs (class 0, class 1) suggested for the forest's vote shares.
FOREST_CLASS_CUTOFFS = (0.7, 0.3)

PREDICTORS = [
    Predictor("cancel_start", "int"),
    Predictor("status_request_start", "int"),
    Predictor("call_source", "text"),
    Predictor("is_cancelled", "int"),
    Predictor("call_start_day", "weekday"),
    Predictor("age_of_reservation", "numeric"),
    Predictor("distance_to_checkin", "numeric"),
]
# The parity predictors add the label-derived flag as a category.
REFERENCE_PREDICTORS = [*PREDICTORS[:5], Predictor(LABEL_DERIVED, "int"), *PREDICTORS[5:]]


def _predictors(reference: bool) -> list[Predictor]:
    return REFERENCE_PREDICTORS if reference else PREDICTORS


def _suffix(reference: bool) -> str:
    return "_reference" if reference else ""


def _logistic_settings() -> str:
    return f"seed={SEED}"


def _forest_settings() -> str:
    return f"seed={SEED},trees={FOREST_TREES},rows={MOST_ROWS},exact"


def _inputs(base: str) -> list[str]:
    return [f"{base.rstrip('/')}/support_calls.parquet"]


def model_rows(features: DataFrame, predictors: list[Predictor]) -> DataFrame:
    """Feature rows with a label and every predictor present."""
    enc = Encoding(predictors, {})
    return features.where(F.col(LABEL).isNotNull() & complete_rows(enc))


def split_rows(spark: SparkSession, base: str, reference: bool = False) -> DataFrame:
    """Stored model rows with their ``split`` column (train, test, validate)."""
    predictors = _predictors(reference)

    def build() -> DataFrame:
        rows = model_rows(call_features(spark, base, include_label_derived=reference), predictors)
        return split_dataset(rows, KEY, 0.6, 0.75, SEED)

    return stored_table(spark, f"split_model_rows{_suffix(reference)}", _inputs(base), build, params=_logistic_settings())


def encoding_for(spark: SparkSession, base: str, reference: bool = False) -> Encoding:
    """Level lists over all model rows, with the levels present in training."""
    rows = split_rows(spark, base, reference)
    return fit_encoding(rows, rows.where(F.col("split") == "train"), _predictors(reference))


# Models loaded in this application, by artifact path: a 500-tree forest takes
# a while to read back, and several jobs of one run score with the same model.
_LOADED: dict[tuple[str, str], object] = {}


def _remember(spark: SparkSession, path: str, model):
    _LOADED[(spark.sparkContext.applicationId, path)] = model
    return model


def _recall(spark: SparkSession, path: str):
    return _LOADED.get((spark.sparkContext.applicationId, path))


def _mark_complete(spark: SparkSession, path: str, name: str) -> None:
    spark.createDataFrame([(name,)], "model string").write.mode("overwrite").json(f"{path}/_COMPLETE")


def logistic_path(spark: SparkSession, base: str, name: str = "logistic") -> str:
    """Folder of a saved logistic model; it changes with the calls that the model is fitted on."""
    return artifact_path(spark, "models", name, _inputs(base), _logistic_settings())


def saved_logistic(spark: SparkSession, base: str, name: str, fit: Callable[[], LogisticModel]) -> LogisticModel:
    """The logistic model ``name`` with its level lists; fitted and saved once."""
    path = logistic_path(spark, base, name)
    known = _recall(spark, path)
    if known is not None:
        return known
    if path_exists(spark, f"{path}/_COMPLETE"):
        return _remember(spark, path, LogisticModel.load(spark, path))
    model = fit()
    model.save(spark, path)
    _mark_complete(spark, path, "logistic")
    return _remember(spark, path, model)


def logistic_model(spark: SparkSession, base: str, reference: bool = False) -> LogisticModel:
    """The saved logistic model fitted on the training rows."""

    def fit() -> LogisticModel:
        train = split_rows(spark, base, reference).where(F.col("split") == "train")
        return fit_logistic(train, encoding_for(spark, base, reference), LABEL)

    return saved_logistic(spark, base, f"logistic{_suffix(reference)}", fit)


def forest_model(spark: SparkSession, base: str, reference: bool = False) -> ForestModel:
    """The saved 500-tree forest fitted on the training rows; fitted once."""
    path = artifact_path(spark, "models", f"forest{_suffix(reference)}", _inputs(base), _forest_settings())
    known = _recall(spark, path)
    if known is not None:
        return known
    if path_exists(spark, f"{path}/_COMPLETE"):
        return _remember(spark, path, ForestModel.load(spark, path))
    rows = split_rows(spark, base, reference)
    enc = encoding_for(spark, base, reference)
    train = rows.where(F.col("split") == "train")
    model = fit_forest(spark, train, enc, LABEL, path, FOREST_TREES, SEED)
    _mark_complete(spark, path, "forest")
    return _remember(spark, path, model)


# ------------------------------------------------------------------ jobs


def split_model_rows(spark: SparkSession, base: str) -> DataFrame:
    """The exact, repeatable 60/30/10 split assignment of the model rows."""
    return split_rows(spark, base).select(KEY, "split")


def split_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows and positive labels in each split."""
    return split_rows(spark, base).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(LABEL) == 1, F.lit(1))).alias("positives")
    )


def sample_calls_fraction(spark: SparkSession, base: str) -> DataFrame:
    """Exactly 60% of the feature rows, by the seeded hash order."""
    return sample_fraction(call_features(spark, base), 0.6, KEY, SEED).select(KEY)


def category_levels(spark: SparkSession, base: str) -> DataFrame:
    """Every categorical predictor's level list, fixed before the split."""
    enc = encoding_for(spark, base)
    rows = [(name, i, lvl) for name, levels in enc.levels.items() for i, lvl in enumerate(levels)]
    return spark.createDataFrame(rows, "predictor string, position int, level string")


def design_matrix_rows(spark: SparkSession, base: str) -> DataFrame:
    """The numeric design row of every training call, as the logistic model sees it."""
    from pitwise.operators.encoding import design_array

    enc = encoding_for(spark, base)
    train = split_rows(spark, base).where(F.col("split") == "train")
    return train.select(KEY, F.col(LABEL).alias("label"), design_array(enc).alias("features"))


def level_label_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per level of each categorical predictor on the training rows: count and rate."""
    train = split_rows(spark, base).where(F.col("split") == "train")
    return level_rates(train, PREDICTORS, LABEL)


def fit_logistic_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients of the logistic model on the seven known predictors."""
    return spark.createDataFrame(logistic_model(spark, base).terms(), "term string, estimate double")


def logistic_with_leak_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients of the parity logistic model that includes the label-derived flag."""
    return spark.createDataFrame(logistic_model(spark, base, reference=True).terms(), "term string, estimate double")


def held_out_scores(spark: SparkSession, base: str, reference: bool = False) -> DataFrame:
    """Rows outside the training split with their ``split`` and the logistic score."""
    model = logistic_model(spark, base, reference)
    rows = split_rows(spark, base, reference).where(F.col("split") != "train")
    return rows.select(KEY, LABEL, "split", model.probability().alias("score"))


def scored_split(spark: SparkSession, base: str, split: str, reference: bool = False) -> DataFrame:
    """Rows of one held-out split with the logistic score."""
    return held_out_scores(spark, base, reference).where(F.col("split") == split).drop("split")


def logistic_scores(spark: SparkSession, base: str, reference: bool = False) -> DataFrame:
    """Stored held-out (test) logistic scores."""
    return stored_table(
        spark, f"logistic_test_scores{_suffix(reference)}", _inputs(base),
        lambda: scored_split(spark, base, "test", reference), params=_logistic_settings(),
    )


def logistic_test_scores(spark: SparkSession, base: str) -> DataFrame:
    """P(core topic) of every held-out test call under the logistic model."""
    return logistic_scores(spark, base)


def logistic_heldout_roc(spark: SparkSession, base: str) -> DataFrame:
    """ROC curve of the logistic model on the test calls."""
    return with_rates(cutoff_counts(logistic_scores(spark, base), "score", LABEL))


def logistic_heldout_cutoffs(spark: SparkSession, base: str) -> DataFrame:
    """Logistic test rates at cutoffs 0, 0.1, ..., 1 and their height above chance."""
    return roc_at_cutoffs(logistic_scores(spark, base), "score", LABEL)


def logistic_heldout_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact AUC of the logistic model on the test calls."""
    return exact_auc(logistic_scores(spark, base), "score", LABEL)


def heldout_flag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per true class of the test calls: rows and logistic flags at 0.6."""
    flagged = logistic_scores(spark, base).select(
        F.col(LABEL).alias("actual_results"), apply_threshold("score", THRESHOLD).alias("glm_predictions")
    )
    return compare_models(flagged, "actual_results", ["glm_predictions"])


def validation_flag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per true class of the validation calls: rows, flags at 0.6 and the AUC."""
    scored = scored_split(spark, base, "validate")
    flagged = scored.select(F.col(LABEL).alias("actual_results"), apply_threshold("score", THRESHOLD).alias("glm_predictions"), "score")
    counts = compare_models(flagged, "actual_results", ["glm_predictions"])
    auc = exact_auc(scored, "score", LABEL).select("auc").withColumn("_k", F.lit(1))
    return counts.withColumn("_k", F.lit(1)).join(F.broadcast(auc), "_k").drop("_k").orderBy("actual_results")


def score_new_calls(spark: SparkSession, base: str) -> DataFrame:
    """Score the not-yet-labelled calls with the saved logistic model; stored by call."""

    def build() -> DataFrame:
        unlabelled = call_features(spark, base).where(F.col(LABEL).isNull())
        return unlabelled.select(KEY, logistic_model(spark, base).probability().alias("score"))

    return stored_table(spark, "new_call_scores", _inputs(base), build, params=_logistic_settings())


# ------------------------------------------------------------------ forest


def fit_forest_job(spark: SparkSession, base: str) -> DataFrame:
    """Grow (once) and save the 500-tree forest; returns one row per tree."""
    return forest_model(spark, base).trees(spark).select("tree", "nodes")


def forest_votes(spark: SparkSession, base: str, reference: bool = False) -> DataFrame:
    """Stored test-row votes of the saved forest (trees voting class 1)."""

    def build() -> DataFrame:
        model = forest_model(spark, base, reference)
        test = split_rows(spark, base, reference).where(F.col("split") == "test")
        votes = model.votes(spark, test, [KEY, LABEL])
        half = model.num_trees // 2
        return votes.withColumn("predicted", (F.col("votes") > F.lit(half)).cast("int"))

    return stored_table(spark, f"forest_test_votes{_suffix(reference)}", _inputs(base), build, params=_forest_settings())


def forest_test_votes(spark: SparkSession, base: str) -> DataFrame:
    """Votes for core topic of the 500 trees on each test call, and the majority class."""
    return forest_votes(spark, base).select(KEY, LABEL, "votes", "predicted")


def forest_heldout_roc(spark: SparkSession, base: str) -> DataFrame:
    """ROC curve of the forest's vote shares on the test calls."""
    shares = forest_votes(spark, base).withColumn("share", F.col("votes") / F.lit(float(FOREST_TREES)))
    return with_rates(cutoff_counts(shares, "share", LABEL))


def forest_heldout_cutoff_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per true class: forest flags by majority and under class cutoffs (0.7, 0.3)."""
    from pitwise.functions.flags import share_above_cutoffs

    votes = forest_votes(spark, base)
    share = F.col("votes") / F.lit(float(FOREST_TREES))
    flagged = votes.select(
        F.col(LABEL).alias("actual_results"),
        F.col("predicted").alias("majority_predictions"),
        share_above_cutoffs(share, FOREST_CLASS_CUTOFFS).alias("cutoff_predictions"),
    )
    return compare_models(flagged, "actual_results", ["majority_predictions", "cutoff_predictions"])


def aligned_predictions(spark: SparkSession, base: str, reference: bool = False) -> DataFrame:
    """Per test call: actual class, logistic flag at 0.6 and forest majority vote."""
    scores = logistic_scores(spark, base, reference)
    return align_predictions(
        scores.select(KEY, class_indicator(LABEL).alias("actual_results")),
        KEY,
        {
            "glm_predictions": scores.select(KEY, apply_threshold("score", THRESHOLD).alias("glm_predictions")),
            "rf_predictions": forest_votes(spark, base, reference).withColumnRenamed("predicted", "rf_predictions"),
        },
    )


def heldout_aligned_predictions(spark: SparkSession, base: str) -> DataFrame:
    """The true class beside each model's prediction, joined by call key."""
    return aligned_predictions(spark, base)


def _train_and_compare(spark: SparkSession, base: str, reference: bool) -> DataFrame:
    aligned = aligned_predictions(spark, base, reference)
    # the held-out ROC is written with the run
    stored_table(
        spark, f"logistic_heldout_roc{_suffix(reference)}", _inputs(base),
        lambda: with_rates(cutoff_counts(logistic_scores(spark, base, reference), "score", LABEL)),
        params=_logistic_settings(),
    )
    table = compare_models(aligned, "actual_results", ["glm_predictions", "rf_predictions"])
    return stored_table(spark, f"model_comparison{_suffix(reference)}", _inputs(base), lambda: table,
                        params=f"{_forest_settings()},threshold={THRESHOLD}")


def train_and_compare(spark: SparkSession, base: str) -> DataFrame:
    """The whole modelling run: split, fit both models, score test, compare per class."""
    return _train_and_compare(spark, base, reference=False)


def train_and_compare_reference(spark: SparkSession, base: str) -> DataFrame:
    """The parity run with the label-derived flag as an eighth predictor of both models."""
    return _train_and_compare(spark, base, reference=True)


def forest_heldout_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact AUC of the forest's vote shares on the test calls, with class counts."""
    shares = forest_votes(spark, base).withColumn("share", F.col("votes") / F.lit(float(FOREST_TREES)))
    return exact_auc(shares, "share", LABEL)


def logistic_heldout_calibration(spark: SparkSession, base: str, bins: int = 10) -> DataFrame:
    """Observed core-topic rate against mean logistic score per score decile of the test calls.

    Deciles are approximate quantile ranges of the test scores (ties stay in
    one bin); a well-calibrated model has ``observed_rate`` close to
    ``mean_score`` in every bin, which is what a probability threshold needs.
    """
    from pitwise.operators.ordering import quantile_buckets

    scores = logistic_scores(spark, base).withColumn("_g", F.lit(0))
    binned = quantile_buckets(scores, ["_g"], "score", bins)
    return binned.groupBy(F.col("_qb").alias("score_bin")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col(LABEL).cast("double")).alias("observed_rate"),
    )

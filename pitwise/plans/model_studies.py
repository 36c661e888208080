"""Studies of the logistic model: on new reservations, with histories, and without single predictors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwise.operators.encoding import Predictor, fit_encoding
from pitwise.operators.evaluation import exact_auc
from pitwise.operators.models import fit_logistic
from pitwise.operators.records import latest_per_key
from pitwise.operators.sampling import split_groups
from pitwise.operators.staged_logistic import StagedLogistic
from pitwise.plans.artifacts import stored_table
from pitwise.plans.call_history import hotel_history_features, prior_call_features
from pitwise.plans.feature_jobs import call_features
from pitwise.plans.modelling import KEY, LABEL, PREDICTORS, SEED, THRESHOLD, encoding_for, model_rows, saved_logistic, split_rows
from pitwise.session import written
from pitwise.sources import load_support_calls

HISTORY = [Predictor(name, "numeric") for name in ("prior_calls", "prior_core_topics", "hotel_core_topic_rate")]


def _calls(base: str) -> list[str]:
    return [f"{base.rstrip('/')}/support_calls.parquet"]


def train_on_whole_reservations(spark: SparkSession, base: str) -> DataFrame:
    """Every model row with its split and, outside training, the score of a model that never saw its reservation.

    The split assignment, the model and the AUC on the test calls are stored; the AUC is also logged.
    """

    def split() -> DataFrame:
        reservations = latest_per_key(load_support_calls(spark, base).select(KEY, "ingested_at", "reservation_id"), KEY, "ingested_at")
        rows = model_rows(call_features(spark, base), PREDICTORS).join(reservations.drop("ingested_at"), KEY)
        alone = F.concat(F.lit("c"), F.col(KEY).cast("string"))
        return split_groups(rows, F.coalesce(F.concat(F.lit("r"), F.col("reservation_id").cast("string")), alone), seed=SEED)

    rows = stored_table(spark, "whole_reservation_split", _calls(base), split, params=f"seed={SEED}")
    train = rows.where("split = 'train'")
    model = saved_logistic(spark, base, "logistic_whole_reservations", lambda: fit_logistic(train, fit_encoding(rows, train, PREDICTORS), LABEL))
    scored = rows.withColumn("score", F.when(F.col("split") != "train", model.probability()))
    test = scored.where("split = 'test'")
    auc = stored_table(spark, "whole_reservation_auc", _calls(base), lambda: exact_auc(test, "score", LABEL, fail_on_one_class=False), params=f"seed={SEED}")
    logging.getLogger(__name__).info("AUC on test calls of new reservations: %s", [row.auc for row in auc.collect()])
    return scored.select(KEY, "reservation_id", "split", "score")


def train_with_history(spark: SparkSession, base: str) -> DataFrame:
    """The logistic model with and without what earlier calls of the reservation and the hotel tell."""
    reservations = prior_call_features(spark, base).select(KEY, "prior_calls", "prior_core_topics")
    hotels = hotel_history_features(spark, base).select(KEY, "hotel_core_topic_rate").where("hotel_core_topic_rate IS NOT NULL")
    past = reservations.join(hotels, KEY)
    rows = stored_table(spark, "split_rows_with_history", _calls(base), lambda: split_rows(spark, base).join(past, KEY), params=f"seed={SEED}")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    scored = None
    for name, predictors in (("known", PREDICTORS), ("with_history", [*PREDICTORS, *HISTORY])):
        model = saved_logistic(spark, base, f"logistic_{name}", lambda: fit_logistic(train, fit_encoding(rows, train, predictors), LABEL))
        own = test.select(F.lit(name).alias("model"), LABEL, model.probability().alias("score"))
        scored = own if scored is None else scored.union(own)
    scored = written(scored, "history-scores")
    given = F.when(F.col(LABEL) == 1, F.col("score")).otherwise(1 - F.col("score"))
    flagged = F.col("score") > THRESHOLD
    summary = scored.groupBy("model").agg(
        F.count("*").alias("test_rows"), F.count(F.when(F.col(LABEL) == 1, 1)).alias("positives"),
        # a level with one class gives chances of 0 or 1, whose logarithm must stay finite
        F.avg(-F.log(F.greatest(given, F.lit(1e-300)))).alias("log_loss"),
        F.count(F.when(flagged, 1)).alias("flagged"), F.count(F.when(flagged & (F.col(LABEL) == 1), 1)).alias("true_flags"),
    )
    auc = exact_auc(scored, "score", LABEL, ["model"], fail_on_one_class=False).select("model", "auc")
    return summary.join(auc, "model", "left").select("model", "test_rows", "positives", "auc", "log_loss", "flagged", "true_flags")


def predictor_contributions(spark: SparkSession, base: str) -> DataFrame:
    """What the logistic model loses without each predictor: fit on the training rows and test AUC.

    The full model and the seven reduced ones are fitted in the same passes over the rows.
    """
    names = [None, *(p.name for p in PREDICTORS)]
    rows = split_rows(spark, base)
    train = rows.where("split = 'train'").withColumns({"first_stage": F.lit(0).cast("long"), "end_stage": F.lit(len(names)).cast("long")})
    models = StagedLogistic(encoding_for(spark, base), len(names), names)
    models.fit(train, LABEL)
    fits, ranks = models.likelihoods(train, LABEL)
    found = [(stage, name or "(none)", int(ranks[0] - ranks[stage]), max(0.0, float(2 * (fits[0] - fits[stage])))) for stage, name in enumerate(names)]
    losses = spark.createDataFrame(found, "stage long, predictor string, degrees_of_freedom int, deviance_increase double")
    test = rows.where("split = 'test'").withColumn("stage", F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1))))
    scored = models.score(test, "stage", ["stage", LABEL])
    auc = exact_auc(scored, "score", LABEL, ["stage"], fail_on_one_class=False).select("stage", F.col("auc").alias("test_auc"))
    return losses.join(auc, "stage", "left").drop("stage")

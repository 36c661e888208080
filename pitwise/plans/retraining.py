"""Replays monthly retraining of the logistic model on what had landed before each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwise.functions.times import from_epoch_seconds, localize, parse_wall_clock, to_epoch_seconds
from pitwise.operators.columns import drop_outcomes
from pitwise.operators.encoding import collect_levels, Encoding
from pitwise.operators.evaluation import exact_auc
from pitwise.operators.staged_logistic import StagedLogistic
from pitwise.plans import call_features as cf
from pitwise.plans.modelling import LABEL, PREDICTORS, THRESHOLD, model_rows
from pitwise.session import written
from pitwise.sources import load_support_calls


def versioned_features(calls: DataFrame) -> DataFrame:
    """Complete, labelled feature rows of every record version, with ``month`` of the call.

    ``landed`` is when the version landed and ``replaced`` when the next one of its call did.
    """
    month = F.to_date(F.date_trunc("month", parse_wall_clock(cf.AS_OF)))
    # features are formed before the shuffle, since they are much smaller than the time texts
    rows = cf.with_point_in_time(cf.with_call_instants(drop_outcomes(calls).select(*cf.FEATURE_INPUTS)))
    good = (F.size("bad_columns") == 0).alias("_good")
    rows = rows.select(*cf.FEATURE_COLUMNS, "call_start", F.col(cf.VERSION).alias("landed"), month.alias("month"), good)
    rows = rows.dropDuplicates([cf.KEY, "landed"])
    rows = rows.withColumn("replaced", F.expr(f"lead(landed) OVER (PARTITION BY {cf.KEY} ORDER BY landed)")).where("_good").drop("_good")
    return model_rows(rows, PREDICTORS)


def monthly_backtest(calls: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per month with training rows of both classes: how a model fitted just before it scores its calls.

    A call trains a month's model by the record of it that had landed before the month began,
    and is tested by its current one.  Only the months and their models reach the driver.
    """
    spark = calls.sparkSession
    rows = written(versioned_features(calls), "versioned-features")
    tested = rows.where("replaced IS NULL")
    begins = to_epoch_seconds(localize(F.col("month").cast("timestamp_ntz"), cf.CALL_ZONE))
    months = sorted(tested.select("month", begins.alias("begins")).distinct().collect())
    begun = F.array(*[F.lit(begins) for _, begins in months]).cast("array<long>")

    def months_by(moment: Column) -> Column:
        """How many months had begun at a moment, which is also the number of the next one."""
        return F.size(F.filter(begun, lambda second: from_epoch_seconds(second) <= moment)).cast("long")

    training = rows.withColumn("first_stage", months_by(F.greatest("landed", "call_start")))
    training = training.withColumn("end_stage", F.coalesce(F.when(F.col("replaced").isNotNull(), months_by(F.col("replaced"))), F.lit(len(months)))).where("first_stage < end_stage")
    models = StagedLogistic(Encoding(PREDICTORS, collect_levels(rows, PREDICTORS)), len(months))
    counts = models.fit(training, LABEL) if months else []
    stages = [(month, number, int(size)) for number, ((month, _), (size, ones)) in enumerate(zip(months, counts)) if 0 < ones < size]
    stages = spark.createDataFrame(stages, "month date, stage long, train_rows long")
    scored = written(models.score(tested.join(F.broadcast(stages), "month"), "stage", ["month", "train_rows", LABEL]), "backtest-scores")
    flagged = F.col("score") > threshold
    summary = scored.groupBy("month", "train_rows").agg(
        F.count("*").alias("test_rows"), F.count(F.when(F.col(LABEL) == 1, 1)).alias("positives"),
        F.count(F.when(flagged, 1)).alias("flagged"), F.count(F.when(flagged & (F.col(LABEL) == 1), 1)).alias("true_flags"),
    )
    auc = exact_auc(scored, "score", LABEL, ["month"], fail_on_one_class=False).select("month", "auc")
    return summary.join(auc, "month", "left")


def monthly_retrain_backtest(spark: SparkSession, base: str) -> DataFrame:
    """How well a logistic model retrained every month would have served."""
    return monthly_backtest(load_support_calls(spark, base))

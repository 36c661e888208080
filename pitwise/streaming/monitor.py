"""Streaming monitor of logged model scores against corrected call labels.

Both the score log and the call records arrive as streams, in any order
relative to each other, and are unioned into one stream of per-call events.
A streaming aggregation keyed by ``call_id`` keeps, in Spark's checkpointed
state store, each call's latest label (``max_by`` on the landing time; score
events carry none and are ignored by it) and its logged logistic v1 and forest
v1 scores (copies are identical; NaN is made null first).  In update mode
each micro-batch emits the new state of the calls it touched.

The comparison table is then maintained by deltas: the touched calls' previous
state is looked up in the per-call table (a semi-join on the batch's keys
before any shuffle), their old contributions are retracted and the new ones
added, and the per-class sums are added to the previous snapshot.  Shuffles
and aggregations grow with the batch, not with the calls seen so far.  All
writes go under the batch id, so a replayed batch reproduces the same state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwise.functions.flags import nan_to_null
from pitwise.operators.joins import when_model
from pitwise.sources import MODEL_SCORES_SCHEMA, SUPPORT_CALLS_SCHEMA
from pitwise.streaming.keyed_table import KeyedTable

THRESHOLD = 0.6
FOREST_MAJORITY = 0.5

CALL_STATE = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("glm_score", T.DoubleType()),
        T.StructField("rf_score", T.DoubleType()),
    ]
)
COMPARISON = T.StructType(
    [
        T.StructField("actual_results", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("glm_predictions", T.LongType()),
        T.StructField("rf_predictions", T.LongType()),
    ]
)


def monitor_events(calls: DataFrame, scores: DataFrame) -> DataFrame:
    """Call records and logged scores as one stream of per-call events."""
    call_events = calls.select(
        "call_id", "ingested_at", "core_topic",
        F.lit(None).cast("string").alias("model_name"), F.lit(None).cast("string").alias("model_version"),
        F.lit(None).cast("double").alias("score"),
    )
    score_events = scores.select(
        "call_id", F.lit(None).cast("timestamp").alias("ingested_at"), F.lit(None).cast("int").alias("core_topic"),
        "model_name", "model_version", nan_to_null("score").alias("score"),
    )
    return call_events.unionByName(score_events)


def per_call_state(events: DataFrame) -> DataFrame:
    """Per call: current label and the logged logistic v1 and forest v1 scores."""
    return events.groupBy("call_id").agg(
        F.max_by("core_topic", "ingested_at").alias("label"),
        F.max(when_model("logistic", "v1", F.col("score"))).alias("glm_score"),
        F.max(when_model("forest", "v1", F.col("score"))).alias("rf_score"),
    )


def contributions(state: DataFrame, sign: int) -> DataFrame:
    """What each call adds to the table (times ``sign``); calls lacking a label or a score add nothing."""
    ready = state.where(F.col("label").isNotNull() & F.col("glm_score").isNotNull() & F.col("rf_score").isNotNull())

    def flag(c: Column, cut: float) -> Column:
        return (c > F.lit(cut)).cast("bigint") * F.lit(sign)

    return ready.select(
        F.col("label").cast("bigint").alias("actual_results"),
        F.lit(sign).cast("bigint").alias("dn"),
        flag(F.col("glm_score"), THRESHOLD).alias("dglm"),
        flag(F.col("rf_score"), FOREST_MAJORITY).alias("drf"),
    )


class ModelMonitor:
    """Per-call monitor state and the comparison table under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.calls = KeyedTable(spark, f"{self.path}/calls", "call_id", CALL_STATE, T.LongType())
        self.table = KeyedTable(spark, f"{self.path}/comparison", "actual_results", COMPARISON, T.LongType())

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.calls.maybe_compact(batch_id)
        self.table.maybe_compact(batch_id)
        batch = batch.persist()
        try:
            change = contributions(batch, 1)
            if self.calls.has_batches():
                before = self.calls.current(before_version=batch_id, keys=batch.select("call_id"))
                change = change.unionByName(contributions(before, -1))
            delta = change.groupBy("actual_results").agg(
                F.sum("dn").alias("dn"), F.sum("dglm").alias("dglm"), F.sum("drf").alias("drf")
            )
            previous = self.table.current(before_version=batch_id)
            merged = previous.join(delta, "actual_results", "full_outer").select(
                "actual_results",
                F.lit(batch_id).cast("bigint").alias("_version"),
                F.lit(False).alias("_deleted"),
                (F.coalesce("n", F.lit(0)) + F.coalesce("dn", F.lit(0))).alias("n"),
                (F.coalesce("glm_predictions", F.lit(0)) + F.coalesce("dglm", F.lit(0))).alias("glm_predictions"),
                (F.coalesce("rf_predictions", F.lit(0)) + F.coalesce("drf", F.lit(0))).alias("rf_predictions"),
            )
            # the snapshot (one row per class) is computed from the state before
            # this batch, so it is taken before this batch's call rows are written
            snapshot = self.spark.createDataFrame(merged.collect(), merged.schema)
            rows = batch.select("call_id", F.lit(batch_id).cast("bigint").alias("_version"), F.lit(False).alias("_deleted"),
                                "label", "glm_score", "rf_score")
            self.calls.write_batch(rows, batch_id)
            self.table.write_batch(snapshot, batch_id)
        finally:
            batch.unpersist()

    def run(self, calls: DataFrame, scores: DataFrame, available_now: bool = True):
        writer = (
            per_call_state(monitor_events(calls, scores))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def comparison(self) -> DataFrame:
        """The current table: one row per class with at least one call."""
        current = self.table.current().where(F.col("n") > 0)
        return current.select(
            F.col("actual_results").cast("int"), "n", "glm_predictions", "rf_predictions"
        ).orderBy("actual_results")


def stream_scores(spark: SparkSession, folder: str, pattern: str = "model_scores*.parquet") -> DataFrame:
    """Logged scores landing as Parquet files in ``folder``."""
    return spark.readStream.schema(MODEL_SCORES_SCHEMA).option("pathGlobFilter", pattern).parquet(folder)


def stream_calls(spark: SparkSession, folder: str, pattern: str = "support_calls*.parquet") -> DataFrame:
    """Call records landing as Parquet files in ``folder``."""
    return spark.readStream.schema(SUPPORT_CALLS_SCHEMA).option("pathGlobFilter", pattern).parquet(folder)

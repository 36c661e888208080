"""Structured Streaming builds of the feature table and of live scores.

Call records are read as a stream in landing order.  A streaming aggregation
keeps, per call, the record with the latest ``ingested_at`` in Spark's state
store (checkpointed with the query, so a restart resumes from the last
committed offsets and state).  In update mode each micro-batch emits the
current record of every call it touched; ``foreachBatch`` turns those into
feature or score rows, or into deletions when the current record is bad, and
upserts them into a :class:`KeyedTable` under the batch id, so a replayed
batch rewrites the same folder.  No record is dropped for lateness: there is
no watermark, because a correction may land weeks after its call.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwise.operators.columns import drop_outcomes
from pitwise.plans import call_features as cf
from pitwise.sources import SUPPORT_CALLS_SCHEMA, stream_table
from pitwise.streaming.keyed_table import KeyedTable

FEATURE_PAYLOAD = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("core_topic", T.IntegerType()),
        T.StructField("cancel_start", T.IntegerType()),
        T.StructField("status_request_start", T.IntegerType()),
        T.StructField("is_cancelled", T.IntegerType()),
        T.StructField("call_source", T.StringType()),
        T.StructField("call_start_day", T.StringType()),
        T.StructField("age_of_reservation", T.LongType()),
        T.StructField("distance_to_checkin", T.LongType()),
    ]
)
SCORE_PAYLOAD = T.StructType([T.StructField("call_id", T.LongType()), T.StructField("score", T.DoubleType())])


def stream_support_calls(spark: SparkSession, folder: str, pattern: str = "support_calls*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Call records landing as Parquet files in ``folder``, with the declared schema."""
    reader = spark.readStream.schema(SUPPORT_CALLS_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def current_call_state(records: DataFrame) -> DataFrame:
    """Streaming aggregation: per call, the feature inputs of its latest record."""
    known = drop_outcomes(records).select(*cf.FEATURE_INPUTS)
    others = [c for c in known.columns if c != cf.KEY]
    latest = known.groupBy(cf.KEY).agg(F.max_by(F.struct(*others), F.col(cf.VERSION)).alias("_rec"))
    return latest.select(cf.KEY, *[F.col(f"_rec.{c}").alias(c) for c in others])


def feature_changes(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(upsert rows, quarantine rows) for a batch of current call records."""
    prepared = cf.with_call_instants(current)
    bad = F.size("bad_columns") > 0
    pit = cf.with_point_in_time(prepared)
    rows = pit.select(
        cf.KEY,
        F.col(cf.VERSION).alias("_version"),
        bad.alias("_deleted"),
        *[F.when(~bad, F.col(f.name)).alias(f.name) for f in FEATURE_PAYLOAD.fields if f.name != cf.KEY],
    )
    quarantine = prepared.where(bad).select(cf.KEY, cf.VERSION, "bad_columns")
    return rows, quarantine


def run_call_stream(
    spark: SparkSession,
    records: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    available_now: bool = True,
):
    """Run the per-call state aggregation and hand each batch of changes to ``on_batch``.

    With ``available_now`` the query processes everything that has landed
    and stops; otherwise it keeps running and the caller owns the handle.
    """
    writer = (
        current_call_state(records)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


class StreamingFeatureTable:
    """The feature table kept current by a stream of call records.

    Layout under ``path``: ``features`` (keyed table), ``quarantine`` (bad
    current records per batch) and ``checkpoint`` (stream offsets and state).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table = KeyedTable(spark, f"{self.path}/features", cf.KEY, FEATURE_PAYLOAD, T.TimestampType())

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows, quarantine = feature_changes(batch)
        self.table.maybe_compact(batch_id)
        self.table.write_batch(rows, batch_id)
        quarantine.write.mode("overwrite").parquet(f"{self.path}/quarantine/batch={batch_id:012d}")

    def run(self, records: DataFrame, available_now: bool = True):
        return run_call_stream(self.spark, records, f"{self.path}/checkpoint", self._on_batch, available_now)

    def current(self) -> DataFrame:
        return self.table.current()


class StreamingScores:
    """Live logistic scores per call, from a stream of call records.

    The model is loaded once by the caller and only applied here; a call whose
    current record turns bad loses its score row.
    """

    def __init__(self, spark: SparkSession, path: str, model):
        self.spark = spark
        self.path = path.rstrip("/")
        self.model = model
        self.table = KeyedTable(spark, f"{self.path}/scores", cf.KEY, SCORE_PAYLOAD, T.TimestampType())

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows, _ = feature_changes(batch)
        scored = rows.select(cf.KEY, "_version", "_deleted", F.when(~F.col("_deleted"), self.model.probability()).alias("score"))
        self.table.maybe_compact(batch_id)
        self.table.write_batch(scored, batch_id)

    def run(self, records: DataFrame, available_now: bool = True):
        return run_call_stream(self.spark, records, f"{self.path}/checkpoint", self._on_batch, available_now)

    def current(self) -> DataFrame:
        return self.table.current()

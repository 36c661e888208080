"""Pairs logged scores with the labels that land around the same time, as both stream in.

A label counts for a score if its record landed within 30 days of it.  Both tables are read as
one stream.  Each batch is joined with the open rows of earlier ones: scores that a later record may
still count for, and records that may count for a later score.  Once the other table has gone 30 days
further, a row is forgotten.  Open rows hold two months of calls, however long the streams run, unless
one stream runs ahead of the other.

Open rows are stored tables, so that a first batch of many years needs no more memory than any join.
Every batch has folders of its own, which a repeated batch writes again, and a read takes the latest
record of each score.  Old folders are not deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwise.functions.flags import nan_to_null
from pitwise.session import path_exists

KEY = ["call_id", "model_name", "model_version"]
#: Hours between a score and a record that counts for it, in either direction.
SPAN = 720
#: How many hours later than newer rows of the same table a row may be read and still find all of its partners.
DELAY = 1
_ROWS = "call_id long, model_name string, model_version string, score double, core_topic int, record_landed_at timestamp"


def _latest(rows: DataFrame) -> DataFrame:
    """One row for each score with its latest record."""
    topic = F.max_by("core_topic", "record_landed_at").alias("core_topic")
    return rows.groupBy(*KEY).agg(F.max("score").alias("score"), topic, F.max("record_landed_at").alias("record_landed_at"))


class ScoreOutcomes:
    """Scores and their outcomes under ``path``, with the progress and open rows of the stream."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _folder(self, part: str, batch_id: int) -> str:
        return f"{self.path}/{part}/batch={batch_id:012d}"

    def run(self, scores: DataFrame, calls: DataFrame) -> None:
        """Read what has landed in both tables since the last run."""
        scores = scores.select(F.lit(True).alias("is_score"), *KEY, nan_to_null("score").alias("score"), F.col("scored_at").alias("at"))
        records = calls.select(F.lit(False).alias("is_score"), "call_id", "core_topic", F.col("ingested_at").alias("at"))
        rows = scores.unionByName(records, allowMissingColumns=True)
        writer = rows.writeStream.option("checkpointLocation", f"{self.path}/checkpoints/landed").foreachBatch(self._pair)
        writer.trigger(availableNow=True).start().awaitTermination()

    def _pair(self, batch: DataFrame, batch_id: int) -> None:
        """Write the outcomes that a batch adds, and the rows that stay open after it."""
        rows, before = batch.withColumn("new", F.lit(True)), self._folder("open", batch_id - 1)
        if path_exists(self.spark, before):
            known = batch.sparkSession.read.schema(batch.schema).parquet(before)
            rows = rows.union(known.withColumn("new", F.lit(False)))
        # copies are dropped first: they would match each other's partners again and again
        scores = rows.where("is_score").dropDuplicates([*KEY, "at"])
        records = rows.where("NOT is_score").dropDuplicates(["call_id", "at"])

        partners = records.select(F.col("call_id").alias("of_call"), "core_topic", F.col("at").alias("record_landed_at"), F.col("new").alias("new_record"))
        near = F.expr(f"call_id = of_call AND record_landed_at BETWEEN at - INTERVAL '{SPAN}' HOUR AND at + INTERVAL '{SPAN}' HOUR")
        pairs = scores.drop("core_topic").join(partners, near, "left").where("new OR new_record")
        _latest(pairs).write.mode("overwrite").parquet(self._folder("outcomes", batch_id))

        newest = rows.agg(*[F.unix_micros(F.max(F.when(F.col("is_score") == kind, F.col("at")))) for kind in (True, False)]).first()

        def still_open(own: int | None, other: int | None) -> Column:
            # the newest row stays, since it tells how far its table has come
            at = F.unix_micros("at")
            return (at == own) | (at >= other - (SPAN + DELAY) * 3_600_000_000) if other is not None else F.lit(True)

        left = scores.where(still_open(*newest)).union(records.where(still_open(*reversed(newest))))
        left.drop("new").write.mode("overwrite").parquet(self._folder("open", batch_id))

    def current(self) -> DataFrame:
        """One row for each score with its latest record that counts, nulls if none does yet."""
        if not path_exists(self.spark, f"{self.path}/outcomes"):
            return self.spark.createDataFrame([], _ROWS)
        return _latest(self.spark.read.schema(_ROWS).parquet(f"{self.path}/outcomes"))

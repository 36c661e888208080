"""What earlier calls tell about a call, as far as it was known when the call started.

Labels are coded and corrected weeks after a call.  A history taken from today's table would
tell a model what nobody knew at call start.  Here another call counts by the record of it
that had landed by then, even if that has been corrected since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwise.operators.asof import latest_known, totals_known, version_ranges
from pitwise.plans import call_features as cf
from pitwise.plans.artifacts import stored_table
from pitwise.session import written
from pitwise.sources import load_support_calls

COUNTS = ("calls", "labelled", "core_topics")


def call_versions(calls: DataFrame) -> DataFrame:
    """Every version of each call's record: its start, what it counts for and when it held.

    ``taken_back`` marks those that another one with a different start or reservation replaced.
    ``asks`` marks the current record of each call with features.  There, ``own`` is what the call's
    record said when the call started, if one had landed by then.
    """
    versions = version_ranges(cf.dated_records(calls, "reservation_id", "hotel_id"), cf.KEY, cf.VERSION)
    following = F.expr(f"lead(struct(version_start, reservation_id)) OVER (PARTITION BY {cf.KEY} ORDER BY since)")
    label = F.col("core_topic")
    versions = versions.select(
        cf.KEY, "reservation_id", "hotel_id", "version_start", "since", "until",
        (F.col("until").isNotNull() & ~following.eqNullSafe(F.struct("version_start", "reservation_id"))).alias("taken_back"),
        F.lit(1).alias("calls"), label.isNotNull().cast("int").alias("labelled"), F.coalesce((label == 1).cast("int"), F.lit(0)).alias("core_topics"),
        (F.col("until").isNull() & F.col("good")).alias("asks"),
    )
    of_call = Window.partitionBy(cf.KEY)
    versions = versions.withColumn("_start", F.max(F.when(F.col("asks"), F.col("version_start"))).over(of_call))
    known = F.expr("since <= _start AND (until IS NULL OR until > _start)")
    own = F.max(F.when(known, F.struct("reservation_id", "hotel_id", *COUNTS))).over(of_call)
    return versions.withColumn("own", F.when(F.col("asks"), own)).drop("_start")


def asking_calls(versions: DataFrame) -> DataFrame:
    """Calls with features: reservation, hotel, ``start`` in seconds, and ``own``, their own record if it had landed by then."""
    return versions.where("asks").select(cf.KEY, "reservation_id", "hotel_id", F.col("version_start").alias("start"), "own")


def without_own(known: DataFrame, group: str | None = None) -> DataFrame:
    """Take each call's own record out of the known counts, where it is of the same ``group``."""
    mine = F.col("own").isNotNull()
    if group:
        mine = mine & F.coalesce(F.col(f"own.{group}") == F.col(group), F.lit(False))
    return known.withColumns({f"known_{c}": F.col(f"known_{c}") - F.when(mine, F.col(f"own.{c}")).otherwise(0) for c in COUNTS})


def reservation_history(asked: DataFrame, versions: DataFrame) -> DataFrame:
    """Per call: earlier calls of its reservation, their core topics, and seconds since the last one."""
    known = without_own(totals_known(versions, asked.drop("hotel_id"), ["reservation_id"], COUNTS, "start", "version_start"), "reservation_id")
    # a running maximum is right unless a start was taken back, landed before its time or is the call's own
    unsteady = versions.where("taken_back OR version_start > since").select("reservation_id")
    unsteady = unsteady.union(asked.where("own IS NOT NULL").select("reservation_id")).where("reservation_id IS NOT NULL")
    unsteady = written(unsteady.distinct(), "unsteady-reservations")
    only = lambda rows: rows.join(unsteady, "reservation_id", "left_semi")
    exact = latest_known(only(versions), only(asked), "reservation_id", cf.KEY, "version_start", "start")
    known = known.join(unsteady.withColumn("_unsteady", F.lit(True)), "reservation_id", "left").join(exact, cf.KEY, "left")
    latest = F.when(F.col("_unsteady"), F.col("latest")).otherwise(F.col("known_version_start"))
    return known.select(
        cf.KEY, F.col("known_calls").alias("prior_calls"), F.col("known_core_topics").alias("prior_core_topics"),
        (F.col("start") - latest).alias("seconds_since_previous_call"),
    )


def hotel_history(asked: DataFrame, versions: DataFrame) -> DataFrame:
    """Per call: earlier calls of its hotel and their core-topic rate; that of all hotels if none is labelled."""
    known = without_own(totals_known(versions, asked.drop("reservation_id"), ["hotel_id"], COUNTS, "start"), "hotel_id")
    # what asks about all hotels is only kept where it is needed
    needed = [F.when(F.col("known_labelled") == 0, F.col(name)).alias(name) for name in ("start", "own")]
    known = written(known.select(cf.KEY, *[f"known_{c}" for c in COUNTS], *needed), "hotel-history")
    # over all hotels, what happens in one second is summed up first
    begun = versions.groupBy("since").agg(*[F.sum(c).alias(c) for c in COUNTS])
    ended = versions.where("until IS NOT NULL").groupBy("until").agg(*[(-F.sum(c)).alias(c) for c in COUNTS])
    sums = begun.union(ended).toDF("since", *COUNTS).withColumns({"until": F.lit(None).cast("long"), "everywhere": F.lit(1)})
    lacking = known.where("known_labelled = 0").select(cf.KEY, "start", "own", F.lit(1).alias("everywhere"))
    overall = without_own(totals_known(written(sums, "calls-by-second"), written(lacking, "calls-without-history"), ["everywhere"], COUNTS, "start"))
    rate = lambda rows: F.try_divide(F.col(f"{rows}_core_topics"), F.col(f"{rows}_labelled"))
    overall = overall.select(cf.KEY, rate("known").alias("overall_rate"))
    return known.join(overall, cf.KEY, "left").select(
        cf.KEY, *[F.col(f"known_{c}").alias(f"hotel_{c}") for c in COUNTS], F.coalesce(rate("known"), "overall_rate").alias("hotel_core_topic_rate")
    )


# ------------------------------------------------------------------ jobs


def _history_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The questions and the stored record versions that both histories start from."""
    inputs = [f"{base.rstrip('/')}/support_calls.parquet"]
    versions = stored_table(spark, "call_versions", inputs, lambda: call_versions(load_support_calls(spark, base)))
    return asking_calls(versions), versions.drop("asks", "own")


def prior_call_features(spark: SparkSession, base: str) -> DataFrame:
    """Earlier calls of each call's reservation, as known when the call started."""
    inputs = [f"{base.rstrip('/')}/support_calls.parquet"]
    return stored_table(spark, "prior_call_features", inputs, lambda: reservation_history(*_history_inputs(spark, base)))


def hotel_history_features(spark: SparkSession, base: str) -> DataFrame:
    """Earlier calls of each call's hotel and their core-topic rate, as known when the call started."""
    inputs = [f"{base.rstrip('/')}/support_calls.parquet"]
    return stored_table(spark, "hotel_history_features", inputs, lambda: hotel_history(*_history_inputs(spark, base)))

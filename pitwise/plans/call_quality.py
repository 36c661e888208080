"""Data-quality checks of the call export against itself and the hotel master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwise.operators.joins import join_dimension
from pitwise.operators.records import first_and_latest, latest_per_key
from pitwise.session import written


def hotel_zone_issues(current: DataFrame, hotels: DataFrame) -> DataFrame:
    """Calls whose hotel zone is missing, whose hotel is unknown, or whose zone differs.

    The hotel master is a fixed-size dimension: it is broadcast after a size
    check, which also keeps the hot hotel (a tenth of all calls) from landing
    in one shuffle task.
    """
    calls = current.select("call_id", "hotel_id", F.col("timezone_hotel").alias("call_zone"))
    master = hotels.select("hotel_id", F.col("timezone_hotel").alias("hotel_zone"), F.lit(True).alias("_known"))
    joined = join_dimension(calls, master, on="hotel_id", how="left")
    zone = F.trim("call_zone")
    missing = F.col("call_zone").isNull() | (zone == "")
    unknown = F.col("_known").isNull()
    issue = F.when(missing, "missing").when(unknown, "unknown_hotel").otherwise("mismatch")
    flagged = missing | unknown | (zone != F.col("hotel_zone"))
    return joined.where(flagged).select("call_id", "hotel_id", "call_zone", "hotel_zone", issue.alias("issue"))


def label_changes(calls: DataFrame) -> DataFrame:
    """Calls whose label differs between their first and current record.

    A null and a value differ; two nulls are equal.  Only the first and the
    current record are compared, so a label that changed back is not reported.
    """
    versions = first_and_latest(calls.select("call_id", "ingested_at", "core_topic"), "call_id", "ingested_at", "core_topic")
    changed = ~F.col("first_core_topic").eqNullSafe(F.col("current_core_topic"))
    return versions.where(changed).select(
        "call_id", "first_core_topic", "current_core_topic", "first_ingested_at", "current_ingested_at"
    )


def topic_rates_by_hotel(calls: DataFrame) -> DataFrame:
    """Per hotel: calls, labels and core-topic rate, against all other hotels together.

    A hotel with a large share of the calls can carry the label's overall rate; it
    is marked ``busiest``.  Calls count for the hotel of their current record.  Only
    one row of overall sums, taken from the per-hotel table, reaches the driver.
    """
    current = latest_per_key(calls.select("call_id", "ingested_at", "hotel_id", "core_topic"), "call_id", "ingested_at")
    hotels = current.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("core_topic").alias("labelled"),
        F.count(F.when(F.col("core_topic") == 1, F.lit(1))).alias("positives"),
    )
    hotels = written(hotels, "hotel-topics")
    every = hotels.agg(
        F.coalesce(F.sum("labelled"), F.lit(0)).alias("labelled"),
        F.coalesce(F.sum("positives"), F.lit(0)).alias("positives"),
        F.max_by("hotel_id", F.struct("calls", -F.col("hotel_id"))).alias("busiest"),
    ).first()
    rest = F.try_divide(every.positives - F.col("positives"), every.labelled - F.col("labelled"))
    return hotels.select(
        "hotel_id",
        (F.col("hotel_id") == F.lit(every.busiest)).cast("int").alias("busiest"),
        "calls",
        "labelled",
        "positives",
        F.try_divide("positives", "labelled").alias("core_topic_rate"),
        rest.alias("rest_core_topic_rate"),
    )


def label_rates_by_weekday(features: DataFrame) -> DataFrame:
    """Call volume and core-topic rate per weekday of call start, labelled calls only."""
    labelled = features.where(F.col("core_topic").isNotNull())
    days = F.array(*[F.lit(d) for d in ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")])
    agg = labelled.groupBy("call_start_day").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("core_topic") == 1, F.lit(1))).alias("positives"),
    )
    return agg.select(
        "call_start_day",
        F.array_position(days, F.col("call_start_day")).cast("int").alias("day_order"),
        "calls",
        "positives",
        (F.col("positives") / F.col("calls")).alias("positive_rate"),
    )


def percentiles_long(df: DataFrame, columns: list[str], accuracy: int = 10_000, group_cols: list[str] | None = None,
                     name_col: str = "feature", value_col: str = "value") -> DataFrame:
    """Approximate percentiles p = 0.01 .. 0.99 of numeric columns, one row per (column, p).

    ``percentile_approx`` keeps a mergeable sketch per group and returns
    actual values of the column, with rank error at most ``1 / accuracy``.
    The columns are unpivoted first, so one aggregation serves all of them.
    """
    group_cols = list(group_cols or [])
    probs = [k / 100 for k in range(1, 100)]
    long = df.select(*group_cols, F.explode(F.array(*[
        F.struct(F.lit(c).alias("_name"), F.col(c).alias("_raw")) for c in columns
    ])).alias("_u"))
    long = long.select(*group_cols, "_u._name", "_u._raw").where(F.col("_raw").isNotNull())
    sketches = long.groupBy(*group_cols, "_name").agg(F.percentile_approx("_raw", probs, accuracy).alias("_qs"))
    exploded = sketches.select(*group_cols, "_name", F.posexplode("_qs").alias("_i", value_col))
    return exploded.select(
        *group_cols,
        F.col("_name").alias(name_col),
        ((F.col("_i") + 1) / F.lit(100.0)).alias("p"),
        value_col,
    )

"""From raw call records to the point-in-time model table.

The export delivers each call one or more times; its *current* record is the
one that landed last.  A current record with an unreadable time text or hotel
zone is quarantined.  For the rest, facts that were not known when the call
started are hidden, the time texts become instants (check-in in the hotel's
own zone, the others in Amsterdam time) and then signed durations relative to
call start, and the call's weekday becomes a category.

Physically this is one shuffle (the latest-record aggregation on ``call_id``,
combined map-side) followed by a single narrow projection; the zone check is an
in-set test against the fixed zone list, so no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwise.functions.flags import conditional_flag, mask_future, presence_flag
from pitwise.functions.times import (
    is_known_zone,
    localize,
    localize_by_row,
    parse_wall_clock,
    to_epoch_seconds,
    weekday_label,
)
from pitwise.operators.columns import derive_columns, drop_outcomes
from pitwise.operators.records import latest_per_key

CALL_ZONE = "Europe/Amsterdam"
KEY = "call_id"
VERSION = "ingested_at"
AS_OF = "call_start_time"
# Time texts in Amsterdam wall-clock time, then the check-in in the hotel's zone.
AMSTERDAM_TIMES = ("call_start_time", "reservation_created", "reservation_cancelled", "ticket_created")
HOTEL_TIME = "checkin"
HOTEL_ZONE = "timezone_hotel"
TIME_COLUMNS = (*AMSTERDAM_TIMES, HOTEL_TIME)

FEATURE_COLUMNS = (
    "call_id",
    "core_topic",
    "cancel_start",
    "status_request_start",
    "is_cancelled",
    "call_source",
    "call_start_day",
    "age_of_reservation",
    "distance_to_checkin",
)
LABEL_DERIVED = "core_ticket_already_open"
# Raw columns the features are formed from; everything else is pruned before the shuffle.
FEATURE_INPUTS = (
    KEY,
    VERSION,
    *TIME_COLUMNS,
    HOTEL_ZONE,
    "call_source",
    "cancel_start",
    "status_request_start",
    "core_topic",
)


def current_records(calls: DataFrame) -> DataFrame:
    """The current (latest-landed) record of every call, all columns unchanged."""
    return latest_per_key(calls, KEY, VERSION)


def _wall(c: str) -> Column:
    return F.col(f"_wall_{c}")


def _instant(c: str) -> Column:
    return F.col(f"_at_{c}")


def with_call_instants(current: DataFrame) -> DataFrame:
    """Add parsed wall clocks, instants, the zone check and ``bad_columns``.

    ``bad_columns`` lists, in column order with the zone last, every time text
    that is present but unreadable and an unknown or missing hotel zone.
    """
    zone = F.trim(F.col(HOTEL_ZONE))
    zone_ok = is_known_zone(F.col(HOTEL_ZONE))
    walls = {f"_wall_{c}": parse_wall_clock(c) for c in TIME_COLUMNS}
    df = current.withColumns({**walls, "_zone_ok": zone_ok})
    instants = {f"_at_{c}": localize(_wall(c), CALL_ZONE) for c in AMSTERDAM_TIMES}
    instants[f"_at_{HOTEL_TIME}"] = localize_by_row(_wall(HOTEL_TIME), F.when(F.col("_zone_ok"), zone))
    bad = [F.when(F.col(c).isNotNull() & _wall(c).isNull(), F.lit(c)) for c in TIME_COLUMNS]
    bad.append(F.when(~F.col("_zone_ok"), F.lit(HOTEL_ZONE)))
    return df.withColumns({**instants, "bad_columns": F.array_compact(F.array(*bad))})


def with_point_in_time(df: DataFrame) -> DataFrame:
    """Masked events, flags and the four signed durations, from the instants."""
    start = _instant(AS_OF)
    cancelled = mask_future(_instant("reservation_cancelled"), start)
    ticket = mask_future(_instant("ticket_created"), start)
    start_s = to_epoch_seconds("call_start")
    return derive_columns(
        df,
        {"call_start": start, "cancelled_known": cancelled, "ticket_known": ticket},
        {
            "is_cancelled": presence_flag("cancelled_known"),
            "ticket_open": presence_flag("ticket_known"),
            LABEL_DERIVED: conditional_flag(F.col("core_topic") == 1, "ticket_known"),
            "age_of_ticket": start_s - to_epoch_seconds("ticket_known"),
            "time_since_reservation_was_cancelled": start_s - to_epoch_seconds("cancelled_known"),
            "age_of_reservation": start_s - to_epoch_seconds(_instant("reservation_created")),
            "distance_to_checkin": to_epoch_seconds(_instant(HOTEL_TIME)) - start_s,
            "call_start_day": weekday_label(_wall(AS_OF)),
        },
    )


def prepared_calls(calls: DataFrame, *extra: str) -> DataFrame:
    """Current records with outcome columns dropped, instants and ``bad_columns``.

    Outcome columns (``touches_to_resolve`` and ``*complete``) are removed
    before any feature is formed, and only the feature inputs (and ``extra``
    columns) travel through the shuffle.
    """
    known = drop_outcomes(calls).select(*FEATURE_INPUTS, *extra)
    return with_call_instants(current_records(known))


def good_calls(calls: DataFrame, *extra: str) -> DataFrame:
    """Prepared current records that are not bad, with point-in-time and ``extra`` columns."""
    prepared = prepared_calls(calls, *extra)
    return with_point_in_time(prepared.where(F.size("bad_columns") == 0))


def build_call_features(calls: DataFrame, include_label_derived: bool = False) -> DataFrame:
    """The model table: one row per call whose current record is readable.

    With ``include_label_derived`` the label-derived ``core_ticket_already_open``
    flag is added for parity runs; it is computed from the label,
    so it must never feed a model that scores unlabelled calls.
    """
    cols = list(FEATURE_COLUMNS) + ([LABEL_DERIVED] if include_label_derived else [])
    # features are formed for every record, since they are much smaller to shuffle than the time texts
    rows = with_point_in_time(with_call_instants(drop_outcomes(calls).select(*FEATURE_INPUTS)))
    rows = rows.select(*cols, VERSION, (F.size("bad_columns") == 0).alias("_good"))
    return current_records(rows).where("_good").select(*cols)


def dated_records(calls: DataFrame, *extra: str) -> DataFrame:
    """Every delivered record with its label and ``extra`` columns: ``version_start``, its call start in seconds, and whether it is ``good``."""
    rows = with_call_instants(drop_outcomes(calls).select(*FEATURE_INPUTS, *extra))
    start = to_epoch_seconds(_instant(AS_OF)).alias("version_start")
    return rows.select(KEY, VERSION, *extra, "core_topic", start, (F.size("bad_columns") == 0).alias("good"))


def quarantined_calls(calls: DataFrame) -> DataFrame:
    """Current records that cannot become features, all columns plus ``bad_columns``."""
    prepared = with_call_instants(current_records(calls))
    keep = [c for c in prepared.columns if not c.startswith("_")]
    return prepared.where(F.size("bad_columns") > 0).select(*keep)


def call_instants(calls: DataFrame) -> DataFrame:
    """Unix seconds of every time text of each good call, before masking."""
    df = good_calls(calls)
    return df.select(
        KEY,
        to_epoch_seconds(_instant("call_start_time")).alias("call_start_epoch"),
        to_epoch_seconds(_instant("reservation_created")).alias("reservation_created_epoch"),
        to_epoch_seconds(_instant("reservation_cancelled")).alias("reservation_cancelled_epoch"),
        to_epoch_seconds(_instant("ticket_created")).alias("ticket_created_epoch"),
        to_epoch_seconds(_instant("checkin")).alias("checkin_epoch"),
    )


def masked_events(calls: DataFrame) -> DataFrame:
    """Call start and the cancellation and ticket instants known at call start."""
    return good_calls(calls).select(KEY, "call_start", "cancelled_known", "ticket_known")


def point_in_time_flags(calls: DataFrame) -> DataFrame:
    """Known-cancellation and open-ticket flags, and the label-derived flag."""
    return good_calls(calls).select(KEY, "is_cancelled", "ticket_open", LABEL_DERIVED)


def relative_times(calls: DataFrame) -> DataFrame:
    """All four signed durations in seconds relative to call start."""
    return good_calls(calls).select(
        KEY, "age_of_ticket", "time_since_reservation_was_cancelled", "age_of_reservation", "distance_to_checkin"
    )


def localized_checkins(calls: DataFrame) -> DataFrame:
    """Check-in instant of every distinct delivered record, null when unreadable.

    Works on all records, not only current ones; exact repeats count once.
    """
    records = calls.select(KEY, VERSION, HOTEL_TIME, HOTEL_ZONE).dropDuplicates([KEY, VERSION])
    zone = F.when(is_known_zone(F.col(HOTEL_ZONE)), F.trim(F.col(HOTEL_ZONE)))
    instant = localize_by_row(parse_wall_clock(HOTEL_TIME), zone)
    return records.select(KEY, VERSION, to_epoch_seconds(instant).alias("checkin_epoch"))


def feature_profile(calls: DataFrame) -> DataFrame:
    """One-row run profile: records, calls, quarantine, labels, masking, totals.

    All counts come from one pass over the prepared current records plus a
    count of the raw records; ``calls = bad_calls + feature_rows`` holds.
    """
    prepared = prepared_calls(calls)
    good = F.size("bad_columns") == 0
    pit = with_point_in_time(prepared)

    def count_if(cond: Column) -> Column:
        return F.count(F.when(good & cond, F.lit(1)))

    profile = pit.agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(~good, F.lit(1))).alias("bad_calls"),
        count_if(F.lit(True)).alias("feature_rows"),
        count_if(F.col("core_topic").isNotNull()).alias("labelled"),
        count_if(F.col("core_topic") == 1).alias("positives"),
        count_if(F.col("reservation_cancelled").isNotNull()).alias("cancellations_raw"),
        count_if(F.col("cancelled_known").isNotNull()).alias("cancellations_known"),
        count_if(F.col("ticket_created").isNotNull()).alias("tickets_raw"),
        count_if(F.col("ticket_known").isNotNull()).alias("tickets_known"),
        count_if(F.col("distance_to_checkin") < 0).alias("checkin_before_call"),
        F.sum(F.when(good, F.col("age_of_reservation"))).alias("sum_age_of_reservation"),
        F.sum(F.when(good, F.col("distance_to_checkin"))).alias("sum_distance_to_checkin"),
    )
    records = calls.agg(F.count(F.lit(1)).alias("records"))
    joined = records.withColumn("_k", F.lit(1)).join(profile.withColumn("_k", F.lit(1)), "_k")
    return joined.select(
        "records",
        "calls",
        "bad_calls",
        "feature_rows",
        "labelled",
        "positives",
        "cancellations_raw",
        "cancellations_known",
        "tickets_raw",
        "tickets_known",
        "checkin_before_call",
        F.coalesce("sum_age_of_reservation", F.lit(0)).cast("bigint").alias("sum_age_of_reservation"),
        F.coalesce("sum_distance_to_checkin", F.lit(0)).cast("bigint").alias("sum_distance_to_checkin"),
    )

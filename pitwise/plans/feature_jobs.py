"""Jobs of the feature stage: each takes a session and the folder of the raw tables.

Tables that later jobs reuse (current records, the feature table, the
quarantine) are written once under the shared working folder and read back,
which cuts the lineage for the modelling stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwise.plans import call_features as cf
from pitwise.plans.artifacts import stored_table
from pitwise.plans.call_quality import (
    hotel_zone_issues,
    label_changes,
    label_rates_by_weekday,
    percentiles_long,
    topic_rates_by_hotel,
)
from pitwise.operators.columns import drop_outcomes
from pitwise.sources import load_hotels, load_support_calls


def _calls_input(base: str) -> list[str]:
    return [f"{base.rstrip('/')}/support_calls.parquet"]


def load_support_calls_checked(spark: SparkSession, base: str) -> DataFrame:
    """The raw export with its declared schema, after the required-column check."""
    return load_support_calls(spark, base)


def current_call_versions(spark: SparkSession, base: str) -> DataFrame:
    """The current record of every call, stored keyed by ``call_id``."""
    return stored_table(spark, "current_calls", _calls_input(base), lambda: cf.current_records(load_support_calls(spark, base)))


def drop_outcome_columns(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows without the columns known only after the call."""
    return drop_outcomes(load_support_calls(spark, base))


def quarantined_records(spark: SparkSession, base: str) -> DataFrame:
    """Stored quarantine: bad current records, all columns plus ``bad_columns``."""
    return stored_table(spark, "quarantine", _calls_input(base), lambda: cf.quarantined_calls(load_support_calls(spark, base)))


def quarantine_bad_calls(spark: SparkSession, base: str) -> DataFrame:
    """Calls whose current record cannot become features, with the offending columns."""
    return quarantined_records(spark, base).select("call_id", "ingested_at", "bad_columns")


def call_features(spark: SparkSession, base: str, include_label_derived: bool = False) -> DataFrame:
    """Stored point-in-time model table, one row per good call.

    The default table and the table with the label-derived flag are stored
    apart, so that a model for unlabelled calls can never read the latter.
    """
    name = "call_features_reference" if include_label_derived else "call_features"
    return stored_table(
        spark,
        name,
        _calls_input(base),
        lambda: cf.build_call_features(load_support_calls(spark, base), include_label_derived),
    )


def build_call_features(spark: SparkSession, base: str) -> DataFrame:
    """The point-in-time model table of the calls in ``base``; bad records are stored apart."""
    quarantined_records(spark, base)
    return call_features(spark, base)


def build_call_features_reference(spark: SparkSession, base: str) -> DataFrame:
    """The model table with the label-derived open-ticket flag, for parity runs only."""
    return call_features(spark, base, include_label_derived=True)


def parse_call_instants(spark: SparkSession, base: str) -> DataFrame:
    """Unix seconds of every time text of each good call, before masking."""
    return cf.call_instants(load_support_calls(spark, base))


def localize_checkins(spark: SparkSession, base: str) -> DataFrame:
    """Check-in instant of every distinct delivered record; null when unreadable."""
    return cf.localized_checkins(load_support_calls(spark, base))


def mask_future_events(spark: SparkSession, base: str) -> DataFrame:
    """Cancellation and ticket instants as known when each call started."""
    return cf.masked_events(load_support_calls(spark, base))


def point_in_time_flags(spark: SparkSession, base: str) -> DataFrame:
    """Known-cancellation, open-ticket and label-derived core-ticket flags."""
    return cf.point_in_time_flags(load_support_calls(spark, base))


def relative_call_times(spark: SparkSession, base: str) -> DataFrame:
    """All four signed durations relative to call start."""
    return cf.relative_times(load_support_calls(spark, base))


def feature_profile(spark: SparkSession, base: str) -> DataFrame:
    """One-row profile of the feature build, for checking each run."""
    return cf.feature_profile(load_support_calls(spark, base))


def hotel_zone_check(spark: SparkSession, base: str) -> DataFrame:
    """Calls whose hotel zone is missing, whose hotel is unknown, or whose zone differs."""
    return hotel_zone_issues(current_call_versions(spark, base), load_hotels(spark, base))


def label_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Calls whose label changed between their first and current record."""
    return label_changes(load_support_calls(spark, base))


def hotel_core_topic_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per hotel: calls, labelled calls and core-topic rate, set against all other hotels."""
    return topic_rates_by_hotel(load_support_calls(spark, base))


def weekday_label_rates(spark: SparkSession, base: str) -> DataFrame:
    """Call volume and core-topic rate per weekday of call start."""
    return label_rates_by_weekday(call_features(spark, base))


def feature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate percentiles of reservation age and distance to check-in."""
    return percentiles_long(call_features(spark, base), ["age_of_reservation", "distance_to_checkin"])

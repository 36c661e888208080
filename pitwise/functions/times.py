"""Wall clocks, time zones and calendar features as built-in column expressions.

A wall-clock text such as ``2024-10-27 02:30:00`` means nothing until a zone is
attached.  These helpers parse the text strictly into a ``TIMESTAMP_NTZ`` value,
attach a zone that may differ per row (``make_timestamp`` takes the zone as a
column, so no row-wise Python is needed), and turn instants into Unix seconds.
All of it is JVM-side and stays inside whole-stage code generation; results do
not depend on the session time zone.

Daylight saving: a wall clock inside a spring-forward gap moves forward by the
gap, and one inside a repeated autumn hour takes the earlier instant.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The only accepted layout: four-digit year, two-digit fields, one space.
_WALL_CLOCK_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# English abbreviated weekday labels, Sunday first, as the level order of the
# weekday category (Spark's dayofweek is 1 for Sunday up to 7 for Saturday).
WEEKDAY_LABELS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(text: Column | str) -> Column:
    """Text to ``TIMESTAMP_NTZ``; null unless it is a real ``yyyy-MM-dd HH:mm:ss``.

    Surrounding spaces are trimmed.  Impossible dates (``2024-02-30``), hour 24,
    ``0000-00-00 00:00:00``, a ``T`` separator, missing seconds, fractions and
    day-first dates all give null.  Text that is already a timestamp is kept as
    its wall clock.
    """
    c = _col(text)
    trimmed = F.trim(c)
    # straight to a wall clock: by way of an instant, the session zone's clock changes would show
    return F.when(trimmed.rlike(_WALL_CLOCK_SHAPE), trimmed.try_cast("timestamp_ntz"))


def valid_wall_clock(text: Column | str) -> Column:
    """True when a non-null text parses as a wall clock; null input gives null."""
    c = _col(text)
    return F.when(c.isNotNull(), parse_wall_clock(c).isNotNull())


@lru_cache(maxsize=1)
def _python_zone_names() -> frozenset[str]:
    import zoneinfo

    return frozenset(zoneinfo.available_timezones())


def zone_names(spark: SparkSession | None = None) -> frozenset[str]:
    """Region names of the time-zone database that Spark's JVM knows.

    About 600 names: a fixed, data-independent set, embedded in plans as an
    in-set literal.  Falls back to Python's zone list without a JVM gateway.
    """
    spark = spark or SparkSession.getActiveSession()
    try:
        jvm = spark.sparkContext._jvm
        return frozenset(str(z) for z in jvm.java.time.ZoneId.getAvailableZoneIds())
    except Exception:
        return _python_zone_names()


def is_known_zone(zone: Column | str, spark: SparkSession | None = None) -> Column:
    """True if the text (trimmed) is a case-sensitive zone-database region name.

    Null or empty text gives false, never null.
    """
    z = F.trim(_col(zone))
    names = sorted(zone_names(spark))
    return F.coalesce(z.isin(names), F.lit(False))


def localize_by_row(wall_clock: Column | str, zone: Column | str) -> Column:
    """Read a ``TIMESTAMP_NTZ`` wall clock in a per-row zone; returns the instant.

    Null wall clock or zone gives null.  The zone must be valid: guard unknown
    names with :func:`is_known_zone`, since an unknown zone is an error.
    """
    w = _col(wall_clock)
    z = _col(zone)
    return F.make_timestamp(
        F.year(w), F.month(w), F.dayofmonth(w), F.hour(w), F.minute(w), F.second(w).cast("decimal(8,6)"), z
    )


def localize(wall_clock: Column | str, zone: str = "Europe/Amsterdam") -> Column:
    """Read a wall clock in one fixed zone (default Amsterdam); returns the instant."""
    return localize_by_row(wall_clock, F.lit(zone))


def to_epoch_seconds(instant: Column | str) -> Column:
    """Instant to whole Unix seconds (bigint)."""
    return F.unix_seconds(_col(instant))


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Unix seconds to an instant."""
    return F.timestamp_seconds(_col(seconds))


def weekday_order(wall_clock: Column | str) -> Column:
    """1 for Sunday up to 7 for Saturday, of the wall clock's own date."""
    return F.dayofweek(_col(wall_clock))


def weekday_label(wall_clock: Column | str) -> Column:
    """English three-letter weekday (``Sun`` .. ``Sat``) of a wall clock's date.

    Computed from the wall clock itself, so the label belongs to the zone the
    text was written in, whatever the session zone or locale.
    """
    labels = F.array(*[F.lit(d) for d in WEEKDAY_LABELS])
    return F.element_at(labels, weekday_order(wall_clock))

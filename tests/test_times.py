"""Wall-clock parsing, zones, epochs and weekdays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitwise.functions.times import (
    is_known_zone,
    localize,
    localize_by_row,
    parse_wall_clock,
    to_epoch_seconds,
    valid_wall_clock,
    weekday_label,
)


def test_strict_wall_clock_parsing(spark):
    texts = [
        ("2024-05-01 10:00:00", dt.datetime(2024, 5, 1, 10, 0, 0)),
        (" 2024-05-01 10:00:00 ", dt.datetime(2024, 5, 1, 10, 0, 0)),
        ("2024-05-01T10:00:00", None),
        ("2024-05-01 10:00", None),
        ("", None),
        ("01/05/2024 10:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("2024-05-01 10:00:00.000", None),
        ("2024-02-30 10:00:00", None),
        ("2024-05-01 24:00:00", None),
        ("12024-05-01 10:00:00", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_wall_clock("t")).collect()]
    assert got == [e for _, e in texts]


def test_valid_wall_clock_keeps_null_null(spark):
    df = spark.createDataFrame([(None,), ("x",), ("2024-01-01 00:00:00",)], "t string")
    assert [r[0] for r in df.select(valid_wall_clock("t")).collect()] == [None, False, True]


def test_per_row_zones_and_daylight_saving(spark):
    rows = [
        ("2024-10-27 02:30:00", "Europe/Amsterdam", 1729989000),  # repeated hour: earlier instant
        ("2024-03-31 02:30:00", "Europe/Amsterdam", 1711848600),  # gap: moved forward by the gap
        ("2024-06-01 15:00:00", "Asia/Kathmandu", 1717233300),
        ("2024-06-01 15:00:00", "Pacific/Chatham", 1717208100),
        ("2019-03-28 15:00:00", "America/New_York", 1553799600),
        ("2019-03-10 02:30:00", "Asia/Tokyo", 1552152600),
        ("2024-06-01 15:00:00", None, None),
    ]
    df = spark.createDataFrame(rows, "t string, z string, e long")
    out = df.select(to_epoch_seconds(localize_by_row(parse_wall_clock("t"), "z")).alias("got"), "e").collect()
    assert [r.got for r in out] == [r.e for r in out]


def test_results_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-10-27 02:30:00",), ("2024-07-01 23:30:00",)], "t string")
    expr = [to_epoch_seconds(localize(parse_wall_clock("t"))).alias("e"), weekday_label(parse_wall_clock("t")).alias("d")]
    before = df.select(*expr).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = df.select(*expr).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_weekday_of_the_wall_clock_date(spark):
    df = spark.createDataFrame([("2019-04-01 00:30:00",), ("2024-01-06 23:59:59",), ("2024-01-07 00:00:00",)], "t string")
    assert [r[0] for r in df.select(weekday_label(parse_wall_clock("t"))).collect()] == ["Mon", "Sat", "Sun"]


def test_zone_names_are_case_sensitive_region_names(spark):
    zones = ["Europe/Amsterdam", " Europe/Amsterdam ", "europe/amsterdam", "Amsterdam", "", None, "Asia/Kolkata"]
    df = spark.createDataFrame([(z,) for z in zones], "z string")
    assert [r[0] for r in df.select(is_known_zone(F.col("z"))).collect()] == [True, True, False, False, False, False, True]


def test_wall_clocks_do_not_depend_on_the_session_zone(spark):
    # 02:30 on this day does not exist in New York
    df = spark.createDataFrame([("2024-03-10 02:30:00",)], "t string")
    seconds = to_epoch_seconds(localize_by_row(parse_wall_clock("t"), F.lit("Asia/Tokyo")))
    before = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append(df.select(seconds).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == [1710005400, 1710005400]

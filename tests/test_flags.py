"""Point-in-time masks, presence flags, thresholds and class cutoffs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitwise.functions.flags import (
    apply_threshold,
    class_indicator,
    conditional_flag,
    mask_future,
    presence_flag,
    share_above_cutoffs,
)

TEN = dt.datetime(2024, 1, 1, 10, 0, 0)
SECOND = dt.timedelta(seconds=1)


def test_mask_and_flags_truth_table(spark):
    # (event, as of, expected mask, flag, conditional flag for condition true/false/null)
    cases = [
        (TEN - SECOND, TEN, TEN - SECOND, 1, (1, 0, None)),
        (TEN, TEN, TEN, 1, (1, 0, None)),
        (TEN + SECOND, TEN, None, 0, (0, 0, 0)),
        (None, TEN, None, 0, (0, 0, 0)),
        (TEN - SECOND, None, None, 0, (0, 0, 0)),
    ]
    df = spark.createDataFrame([(e, a) for e, a, *_ in cases], "e timestamp_ntz, a timestamp_ntz")
    masked = df.select(mask_future("e", "a").alias("m")).withColumn("f", presence_flag("m"))
    out = masked.select(
        "m",
        "f",
        conditional_flag(F.lit(True), "m").alias("t"),
        conditional_flag(F.lit(False), "m").alias("n"),
        conditional_flag(F.lit(None).cast("boolean"), "m").alias("u"),
    ).collect()
    for row, (_, _, m, f, (t, n, u)) in zip(out, cases):
        assert (row.m, row.f, row.t, row.n, row.u) == (m, f, t, n, u)


def test_threshold_is_strict_and_keeps_unknown(spark):
    df = spark.createDataFrame([(0.59,), (0.6,), (0.61,), (None,), (float("nan"),)], "s double")
    assert [r[0] for r in df.select(apply_threshold("s", 0.6)).collect()] == [0, 0, 1, None, None]


def test_class_indicator_by_value(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "c int")
    assert [r[0] for r in df.select(class_indicator("c")).collect()] == [1, 0, None]


def test_forest_class_cutoffs(spark):
    df = spark.createDataFrame([(0.29,), (0.31,), (150 / 500,), (151 / 500,), (None,)], "s double")
    assert [r[0] for r in df.select(share_above_cutoffs("s", (0.7, 0.3))).collect()] == [0, 1, 0, 1, None]
    # uneven cutoffs use the cross-multiplied rule: s / 0.2 > (1 - s) / 0.5  <=>  s > 2/7
    df2 = spark.createDataFrame([(0.28,), (0.29,)], "s double")
    assert [r[0] for r in df2.select(share_above_cutoffs("s", (0.5, 0.2))).collect()] == [0, 1]

"""Column, record, join and sampling operators."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from pitwise.operators.columns import drop_by_suffix, drop_columns, drop_outcomes
from pitwise.operators.joins import exclude_keys
from pitwise.operators.records import first_and_latest, latest_per_key
from pitwise.operators.sampling import sample_fraction, split_dataset


def test_drop_by_suffix_ignores_case(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a_complete int, B_COMPLETE int, completed int, x int")
    assert drop_by_suffix(df, "complete").columns == ["completed", "x"]
    assert drop_by_suffix(df.select("x"), "complete").columns == ["x"]


def test_drop_columns_rejects_unknown_names(spark):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        drop_columns(df, ["y"])
    with pytest.raises(ValueError):
        drop_outcomes(df)


def test_latest_record_per_key_keeps_columns(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, t0, "a"), (1, t0 + dt.timedelta(days=1), "b"), (1, t0 + dt.timedelta(days=1), "b"), (2, t0, None)]
    df = spark.createDataFrame(rows, "k long, v timestamp, p string")
    out = sorted(latest_per_key(df, "k", "v").collect())
    assert [tuple(r) for r in out] == [(1, t0 + dt.timedelta(days=1), "b"), (2, t0, None)]
    assert latest_per_key(df, "k", "v").columns == ["k", "v", "p"]


def test_first_and_latest_versions(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, t0, None), (1, t0 + dt.timedelta(1), 1), (2, t0, 0), (3, t0, 1), (3, t0 + dt.timedelta(1), 0),
            (3, t0 + dt.timedelta(2), 1)]
    out = {r.k: r for r in first_and_latest(spark.createDataFrame(rows, "k long, v timestamp, y int"), "k", "v", "y").collect()}
    assert set(out) == {1, 3}
    assert (out[1].first_y, out[1].current_y) == (None, 1)
    assert (out[3].first_y, out[3].current_y) == (1, 1)


def test_exclude_keys_matches_null_to_null(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k long")
    other = spark.createDataFrame([(1,), (None,)], "k long")
    assert sorted(r.k for r in exclude_keys(df, "k", other).collect()) == [2, 2]


@pytest.mark.parametrize("n,sizes", [(0, (0, 0, 0)), (1, (1, 0, 0)), (5, (3, 2, 0)), (10, (6, 3, 1)), (15, (9, 4, 2))])
def test_split_sizes_round_half_even(spark, n, sizes):
    df = spark.range(1, n + 1).withColumnRenamed("id", "k")
    got = {r.split: r["count"] for r in split_dataset(df, "k").groupBy("split").count().collect()}
    assert (got.get("train", 0), got.get("test", 0), got.get("validate", 0)) == sizes


def test_split_follows_seeded_md5_order_on_any_partitioning(spark):
    keys = list(range(1, 1001)) + [10**12 + 7, 5]
    keys = sorted(set(keys))
    order = sorted(keys, key=lambda k: (hashlib.md5(f"42:{k}".encode()).hexdigest(), k))
    n = len(keys)
    n_train = round(0.6 * n)
    n_test = round(0.75 * (n - n_train))
    want = {k: ("train" if i < n_train else "test" if i < n_train + n_test else "validate") for i, k in enumerate(order)}
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    for parts in (1, 7):
        got = {r.k: r.split for r in split_dataset(df.repartition(parts), "k").collect()}
        assert got == want
    sample = {r.k for r in sample_fraction(df, 0.6, "k").collect()}
    assert sample == {k for k, s in want.items() if s == "train"}

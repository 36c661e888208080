"""Physical-plan checks: pruned scans, no Python in the hot path, no single-task row windows."""

from __future__ import annotations

import hashlib
import re

import pytest

from pitwise.operators.encoding import Predictor, level_table
from pitwise.operators.sampling import split_dataset
from pitwise.plans import call_features as cf
from pitwise.plans.call_history import call_versions
from pitwise.plans.retraining import versioned_features
from pitwise.sources import load_support_calls


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_build_prunes_columns_and_stays_in_the_jvm(spark, sf001):
    plan = _plan(cf.build_call_features(load_support_calls(spark, sf001)))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scan, plan
    for dropped in ("hotel_id", "reservation_id", "touches_to_resolve", "cancel_complete"):
        assert all(dropped not in line for line in scan), scan


def test_split_windows_are_partitioned_by_bucket(spark):
    df = spark.range(1, 5000).withColumnRenamed("id", "k")
    plan = _plan(split_dataset(df, "k"))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    # the only unpartitioned window runs over the bucket totals, never over rows
    row_windows = [w for w in windows if "_hb" in w and "partitionBy" not in w.replace("windowspecdefinition(_hb", "partitionBy")]
    assert not row_windows, windows


def test_a_split_puts_only_rows_near_its_cuts_in_order(spark):
    rows = split_dataset(spark.range(20_000).withColumnRenamed("id", "k"), "k")
    expected = sorted(range(20_000), key=lambda k: (hashlib.md5(f"42:{k}".encode()).hexdigest(), k))
    assert {r.k for r in rows.where("split = 'train'").collect()} == set(expected[:12_000])
    assert {r.k for r in rows.where("split = 'test'").collect()} == set(expected[12_000:18_000])
    plan = _plan(rows)
    whole, ranked = plan.split("Window [row_number", 1)
    assert "Exchange hashpartitioning(_hb" in ranked
    # the other rows are joined where they are
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in whole


def test_levels_are_found_without_sorting_rows(spark):
    rows = spark.createDataFrame([(10, "b", "Mon"), (9, "a", "Sun"), (-1, None, "Mon"), (9, "B", None)], "n int, t string, d string")
    levels = level_table(rows, [Predictor("n", "int"), Predictor("t", "text"), Predictor("d", "weekday")])
    plan = _plan(levels)
    assert "HashAggregate" in plan and "SortAggregate" not in plan, plan
    found = {name: [r.level for r in sorted(levels.collect(), key=lambda r: r.position) if r.predictor == name] for name in "ntd"}
    assert found == {"n": ["-1", "9", "10"], "t": ["B", "a", "b"], "d": ["Sun", "Mon"]}


@pytest.mark.parametrize("build", [cf.build_call_features, versioned_features])
def test_time_texts_are_not_shuffled_for_the_features(spark, sf0001, capsys, build):
    build(load_support_calls(spark, sf0001)).explain("formatted")
    shuffled = [part for part in capsys.readouterr().out.split("\n\n") if re.search(r"\) Exchange\n", part)]
    assert shuffled and not any(re.search(r"\b(checkin|reservation_created)#", part) for part in shuffled)


def test_versions_and_questions_of_the_histories_take_one_shuffle(spark, sf0001):
    plan = _plan(call_versions(load_support_calls(spark, sf0001)))
    assert plan.count("Exchange ") == 1, plan

"""The threshold choice and the leakage check against brute force."""

from __future__ import annotations

import random

import pytest

from pitwise.plans import modelling
from pitwise.plans.heldout_checks import cheapest_thresholds, check_disjoint, choose_flag_threshold, split_leakage_check


def test_cheapest_thresholds_against_brute_force(spark):
    rnd = random.Random(5)
    rows = [(s, y, rnd.choice([0.0, 0.6, 1.0, rnd.random(), round(rnd.random(), 2)])) for s in ("test", "validate") for y in (0, 1) for _ in range(150)]
    got = {r.miss_cost: r for r in cheapest_thresholds(spark.createDataFrame(rows, "split string, core_topic int, score double")).collect()}

    def errors(split, t):
        mine = [(y, s) for sp, y, s in rows if sp == split]
        return sum(y == 0 and s > t for y, s in mine), sum(y == 1 and s <= t for y, s in mine)

    assert set(got) == {0.5, 1.0, 2.0}
    for cost, r in got.items():
        costs = {k / 100: errors("test", k / 100)[0] + cost * errors("test", k / 100)[1] for k in range(101)}
        want = max(t for t, c in costs.items() if c == min(costs.values()))
        assert r.threshold == want
        assert (r.test_false_alarms, r.test_misses) == errors("test", want)
        assert (r.validate_false_alarms, r.validate_misses) == errors("validate", want)
        assert (r.default_false_alarms, r.default_misses) == errors("validate", 0.6)


def test_shared_key_fails(spark):
    check_disjoint(spark.createDataFrame([(1, "train"), (2, "test"), (2, "test")], "k int, split string"), "k")
    with pytest.raises(ValueError):
        check_disjoint(spark.createDataFrame([(1, "train"), (1, "test")], "k int, split string"), "k")


def test_leakage_groups_cover_the_held_out_calls(spark, sf0001):
    rows = split_leakage_check(spark, sf0001).collect()
    sizes = {r.split: (r.rows, r.positives) for r in modelling.split_summary(spark, sf0001).collect()}
    for split in ("test", "validate"):
        assert (sum(r.n for r in rows if r.split == split), sum(r.positives for r in rows if r.split == split)) == sizes[split]
    assert {r.reservation_in_train for r in rows} == {0, 1}
    assert choose_flag_threshold(spark, sf0001).count() == 3

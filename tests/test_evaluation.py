"""Confusion counts, ROC curves, AUC and the comparison table."""

from __future__ import annotations

import random

import pytest

from pitwise.operators.evaluation import (
    binned_auc,
    compare_models,
    counts_at_cutoffs,
    cutoff_counts,
    exact_auc,
    quantile_cutoff_counts,
    roc_curve,
)

TIED = [(0.9, 1), (0.8, 1), (0.8, 0), (0.6, 1), (0.4, 0), (0.1, 0)]


def test_cutoff_counts_with_tie(spark):
    df = spark.createDataFrame(TIED, "s double, y int")
    got = {r.cutoff: (r.tp, r.fp, r.tn, r.fn) for r in cutoff_counts(df, "s", "y").collect()}
    assert got == {
        float("inf"): (0, 0, 3, 3),
        0.9: (1, 0, 3, 2),
        0.8: (2, 1, 2, 1),
        0.6: (3, 1, 2, 0),
        0.4: (3, 2, 1, 0),
        0.1: (3, 3, 0, 0),
    }
    auc = exact_auc(df, "s", "y").first()
    assert (auc.positives, auc.negatives) == (3, 3)
    assert auc.auc == pytest.approx(5 / 6, abs=1e-12)


def test_one_class_fails_or_is_left_out(spark):
    df = spark.createDataFrame([(0.2, 1), (0.3, 1)], "s double, y int")
    with pytest.raises(ValueError):
        cutoff_counts(df, "s", "y").collect()
    grouped = spark.createDataFrame([("a", 0.2, 1), ("a", 0.3, 1), ("b", 0.1, 0), ("b", 0.4, 1)], "g string, s double, y int")
    assert {r.g for r in cutoff_counts(grouped, "s", "y", ["g"], fail_on_one_class=False).collect()} == {"b"}


def _random_scores(seed: int, n: int, ties: bool):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        y = rnd.random() < 0.4
        s = rnd.random() * 0.6 + (0.3 if y else 0.0)
        if ties:
            s = round(s * 20) / 20
        rows.append((("m1" if i % 3 else "m2"), s, int(y)))
    return rows


def _brute(rows, group):
    pos = [s for g, s, y in rows if g == group and y == 1]
    neg = [s for g, s, y in rows if g == group and y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg)), pos, neg


@pytest.mark.parametrize("ties", [False, True])
def test_curves_and_auc_against_brute_force(spark, ties):
    rows = _random_scores(7, 1500, ties)
    df = spark.createDataFrame(rows, "g string, s double, y int")
    aucs = {r.g: r.auc for r in exact_auc(df, "s", "y", ["g"]).collect()}
    approx = {r.g: r.auc for r in binned_auc(df, "s", "y", ["g"], num_bins=64).collect()}
    curve = roc_curve(df, "s", "y", ["g"]).collect()
    for g in ("m1", "m2"):
        want, pos, neg = _brute(rows, g)
        assert aucs[g] == pytest.approx(want, abs=1e-12)
        assert abs(approx[g] - want) <= 0.002
        pts = sorted(((r.cutoff, r.tp, r.fp, r.tpr, r.fpr) for r in curve if r.g == g), reverse=True)
        for cutoff, tp, fp, _, _ in pts[1:]:
            assert tp == sum(p >= cutoff for p in pos) and fp == sum(q >= cutoff for q in neg)
        tprs = [p[3] for p in pts]
        fprs = [p[4] for p in pts]
        assert tprs == sorted(tprs) and fprs == sorted(fprs)
        assert (tprs[0], fprs[0], tprs[-1], fprs[-1]) == (0.0, 0.0, 1.0, 1.0)


def test_counts_at_fixed_cutoffs(spark):
    rows = _random_scores(3, 800, True)
    df = spark.createDataFrame(rows, "g string, s double, y int")
    cuts = [k / 10 for k in range(11)]
    got = {(r.g, r.cutoff): (r.tp, r.fp, r.tn, r.fn) for r in counts_at_cutoffs(df, "s", "y", cuts, ["g"]).collect()}
    for g in ("m1", "m2"):
        _, pos, neg = _brute(rows, g)
        for c in cuts:
            tp, fp = sum(p >= c for p in pos), sum(q >= c for q in neg)
            assert got[(g, c)] == (tp, fp, len(neg) - fp, len(pos) - tp)


def test_quantile_cutoffs_have_small_rank_error(spark):
    rows = _random_scores(11, 3000, False)
    df = spark.createDataFrame(rows, "g string, s double, y int")
    out = quantile_cutoff_counts(df, "s", "y", ["g"]).collect()
    for g in ("m1", "m2"):
        scores = sorted(s for gg, s, _ in rows if gg == g)
        n = len(scores)
        _, pos, neg = _brute(rows, g)
        mine = [r for r in out if r.g == g]
        assert len(mine) == 100
        for r in mine:
            below = sum(s < r.cutoff for s in scores)
            at_most = sum(s <= r.cutoff for s in scores)
            assert below < (r.q + 0.01) * n and at_most >= (r.q - 0.01) * n
            assert r.tp == sum(p >= r.cutoff for p in pos) and r.fp == sum(q >= r.cutoff for q in neg)


def test_comparison_table_null_rule(spark):
    rows = [(0, 1, 0), (0, 0, 0), (1, 1, None), (1, 1, 1)]
    df = spark.createDataFrame(rows, "a int, p int, q int")
    out = [tuple(r) for r in compare_models(df, "a", ["p", "q"]).collect()]
    assert out == [(0, 2, 1, 0), (1, 2, 2, None)]


def test_perfect_models_table(spark):
    rows = [(0, 0, 0)] * 7233 + [(1, 1, 1)] * 7767
    df = spark.createDataFrame(rows, "actual_results int, glm_predictions int, rf_predictions int")
    out = [tuple(r) for r in compare_models(df, "actual_results", ["glm_predictions", "rf_predictions"]).collect()]
    assert out == [(0, 7233, 0, 0), (1, 7767, 7767, 7767)]


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString() + df._jdf.queryExecution().executedPlan().toString()


def test_ungrouped_curve_joins_on_keys(spark):
    df = spark.range(5000).selectExpr("rand(3) s", "cast(id % 3 = 0 as int) y")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(cutoff_counts(df, "s", "y"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "Join" in plan and "CartesianProduct" not in plan and "NestedLoopJoin" not in plan

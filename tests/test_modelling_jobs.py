"""Laws of the modelling jobs on the smallest test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwise.plans import feature_jobs, modelling


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    return sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def forest_votes(spark, sf0001):
    return modelling.forest_test_votes(spark, sf0001).collect()


def test_every_call_is_quarantined_or_featured(spark, sf0001):
    feats = {r.call_id for r in feature_jobs.build_call_features(spark, sf0001).collect()}
    bad = {r.call_id for r in feature_jobs.quarantine_bad_calls(spark, sf0001).collect()}
    calls = {r.call_id for r in feature_jobs.current_call_versions(spark, sf0001).collect()}
    assert not feats & bad and feats | bad == calls
    profile = feature_jobs.feature_profile(spark, sf0001).first()
    assert profile.calls == profile.bad_calls + profile.feature_rows == len(calls)


def test_split_and_scores_are_consistent(spark, sf0001):
    split = {r.call_id: r.split for r in modelling.split_model_rows(spark, sf0001).collect()}
    scores = modelling.logistic_test_scores(spark, sf0001).collect()
    assert {r.call_id for r in scores} == {k for k, s in split.items() if s == "test"}
    flags = {r.actual_results: r for r in modelling.heldout_flag_counts(spark, sf0001).collect()}
    for cls, row in flags.items():
        mine = [r.score for r in scores if r.core_topic == cls]
        assert row.n == len(mine) and row.glm_predictions == sum(s > 0.6 for s in mine)
    auc = modelling.logistic_heldout_auc(spark, sf0001).first().auc
    assert auc == pytest.approx(_auc([(r.score, r.core_topic) for r in scores]), abs=1e-12)


def test_forest_votes_laws(spark, sf0001, forest_votes):
    test_ids = {r.call_id for r in modelling.split_model_rows(spark, sf0001).collect() if r.split == "test"}
    assert sorted(r.call_id for r in forest_votes) == sorted(test_ids)
    assert all(0 <= r.votes <= 500 and r.predicted == int(r.votes > 250) for r in forest_votes)
    logistic = modelling.logistic_test_scores(spark, sf0001).collect()
    forest_auc = _auc([(r.votes, r.core_topic) for r in forest_votes])
    assert forest_auc >= _auc([(r.score, r.core_topic) for r in logistic]) - 0.05


def test_forest_roc_and_cutoff_counts(spark, sf0001, forest_votes):
    roc = modelling.forest_heldout_roc(spark, sf0001).collect()
    pos = sum(r.core_topic == 1 for r in forest_votes)
    neg = sum(r.core_topic == 0 for r in forest_votes)
    for r in roc:
        assert r.tp + r.fn == pos and r.fp + r.tn == neg
        if r.cutoff != float("inf"):
            assert abs(r.cutoff * 500 - round(r.cutoff * 500)) < 1e-9
    counts = modelling.forest_heldout_cutoff_counts(spark, sf0001).collect()
    for r in counts:
        assert r.majority_predictions <= r.cutoff_predictions <= r.n


def test_comparison_table_agrees_with_aligned_rows(spark, sf0001, forest_votes):
    aligned = modelling.heldout_aligned_predictions(spark, sf0001).collect()
    table = {r.actual_results: r for r in modelling.train_and_compare(spark, sf0001).collect()}
    for cls, row in table.items():
        mine = [r for r in aligned if r.actual_results == cls]
        assert row.n == len(mine)
        assert row.glm_predictions == sum(r.glm_predictions for r in mine)
        assert row.rf_predictions == sum(r.rf_predictions for r in mine)


def test_label_derived_flag_separates_in_the_parity_run(spark, sf0001):
    rows = modelling.split_rows(spark, sf0001, reference=True)
    scored = modelling.logistic_scores(spark, sf0001, reference=True).join(
        rows.select("call_id", "core_ticket_already_open"), "call_id"
    )
    flagged = scored.where(F.col("core_ticket_already_open") == 1).collect()
    assert flagged and all(r.score > 0.999999 for r in flagged)
    table = modelling.train_and_compare_reference(spark, sf0001).collect()
    assert sum(r.n for r in table) == len(scored.collect())


def test_added_forest_auc_and_calibration(spark, sf0001, forest_votes):
    auc = modelling.forest_heldout_auc(spark, sf0001).first()
    assert auc.auc == pytest.approx(_auc([(r.votes, r.core_topic) for r in forest_votes]), abs=1e-12)
    cal = modelling.logistic_heldout_calibration(spark, sf0001).collect()
    scores = modelling.logistic_test_scores(spark, sf0001).collect()
    assert sum(r.calls for r in cal) == len(scores)
    ordered = sorted(cal, key=lambda r: r.score_bin)
    assert all(a.max_score <= b.min_score for a, b in zip(ordered, ordered[1:]))

"""Calibration is the best rising fit, and rolling summaries stay within their error."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from pitwise.operators.score_summaries import daily_summaries, rolling_shift
from pitwise.plans import score_health
from pitwise.plans.logged_scores import dated_scores, labelled_scores
from pitwise.sources import load_model_scores, load_support_calls


def rising_fit(scores: list[float], labels: list[int]) -> dict[float, float]:
    """Mean labels by score after merging neighbours until none falls."""
    groups = defaultdict(list)
    for score, label in zip(scores, labels):
        groups[score].append(label)
    blocks = []
    for score in sorted(groups):
        blocks.append([[score], sum(groups[score]), len(groups[score])])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [old + new for old, new in zip(blocks[-1], last)]
    return {score: ones / size for found, ones, size in blocks for score in found}


def test_calibrated_scores_are_the_best_rising_fit(spark, sf0001):
    learned = defaultdict(lambda: ([], []))
    for row in labelled_scores(load_model_scores(spark, sf0001), load_support_calls(spark, sf0001)).collect():
        learned[row.model_name, row.model_version][0].append(row.score)
        learned[row.model_name, row.model_version][1].append(row.label)
    want = {model: rising_fit(*rows) for model, rows in learned.items()}
    got = score_health.calibrated_logged_scores(spark, sf0001).collect()
    assert len(got) == load_model_scores(spark, sf0001).dropDuplicates(["call_id", "model_name", "model_version"]).count()
    for row in got:
        fit = want[row.model_name, row.model_version]
        if row.score is None:
            assert row.calibrated is None
        else:
            lower = max((score for score in fit if score <= row.score), default=min(fit))
            assert row.calibrated == pytest.approx(fit[lower], abs=1e-12)


def check_windows(rows: list[tuple], found: list, days: int) -> None:
    """``rows`` are (day, score); every window's median and shift must be as close as promised."""
    first = min(day for day, _ in rows)
    values = lambda low, high: np.sort([score for day, score in rows if low <= day <= high])
    base = values(first, first + dt.timedelta(days - 1))
    assert sorted(row.call_date for row in found) == sorted({day for day, _ in rows})
    for row in found:
        own = values(row.call_date - dt.timedelta(days - 1), row.call_date)
        assert row.scored == len(own) and row.median in own
        assert (own < row.median).mean() < 0.51 and (own <= row.median).mean() >= 0.49
        at = np.concatenate([own, base])
        exact = np.abs(np.searchsorted(own, at, "right") / len(own) - np.searchsorted(base, at, "right") / len(base)).max()
        assert row.shift == pytest.approx(exact, abs=0.02)


def test_rolling_shift_is_close_for_ties_and_uneven_days(spark):
    random, rows = np.random.default_rng(6), []
    for day in [0, 1, 2, 5, 9, 10, 11, 30, 31]:
        size = int(random.choice([1, 7, 3000]))
        scores = random.beta(2, 5 + day / 4, size).round(int(random.choice([1, 2, 9])))
        rows += [(dt.date(2024, 1, 1) + dt.timedelta(day), float(score)) for score in scores]
    summaries = daily_summaries(spark.createDataFrame([("m", *row) for row in rows], "model string, call_date date, score double"), ["model"], "call_date", "score")
    check_windows(rows, rolling_shift(summaries, ["model"], "call_date", 7).collect(), 7)


def test_logged_scores_shift(spark, sf0001):
    rows = dated_scores(load_model_scores(spark, sf0001), load_support_calls(spark, sf0001))
    own = [(row.call_date, row.score) for row in rows.where("model_name = 'forest'").collect()]
    found = score_health.rolling_score_shift(spark, sf0001).where("model_name = 'forest'").collect()
    check_windows(own, found, 28)

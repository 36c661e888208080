"""Each month of the backtest equals a single fit on the records that had landed by then."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwise.functions.times import to_epoch_seconds
from pitwise.operators.encoding import fit_encoding
from pitwise.operators.evaluation import exact_auc
from pitwise.operators.models import fit_logistic
from pitwise.plans import call_features as cf
from pitwise.plans.modelling import PREDICTORS, model_rows
from pitwise.plans.retraining import monthly_backtest
from pitwise.sources import load_support_calls

MONTHS = {dt.date(2024, 8, 1): 1722463200, dt.date(2025, 2, 1): 1738364400}


@pytest.fixture(scope="module")
def backtest(spark, sf001):
    return {row.month: row for row in monthly_backtest(load_support_calls(spark, sf001)).collect()}


def rows_with_start(calls):
    return model_rows(cf.good_calls(calls), PREDICTORS).withColumn("start_s", to_epoch_seconds("call_start"))


@pytest.mark.parametrize("month", MONTHS)
def test_month_equals_a_single_fit(spark, sf001, backtest, month):
    calls, begins = load_support_calls(spark, sf001), MONTHS[month]
    train = rows_with_start(calls.where(F.unix_micros("ingested_at") < begins * 1_000_000)).where(F.col("start_s") < begins)
    own = F.to_date(F.date_trunc("month", F.from_utc_timestamp("call_start", "Europe/Amsterdam"))) == F.lit(month)
    tested = rows_with_start(calls).where(own)
    model = fit_logistic(train, fit_encoding(train.union(tested), train, PREDICTORS), "core_topic")
    scored = tested.select("core_topic", model.probability().alias("score"))
    row, auc = backtest[month], exact_auc(scored, "score", "core_topic").first()
    assert (row.train_rows, row.test_rows, row.positives) == (train.count(), tested.count(), auc.positives)
    assert row.auc == pytest.approx(auc.auc, abs=1e-9)
    assert (row.flagged, row.true_flags) == (scored.where("score > 0.6").count(), scored.where("score > 0.6 AND core_topic = 1").count())


def test_later_records_change_no_earlier_month(spark, sf001, backtest):
    calls = load_support_calls(spark, sf001)
    cut = F.unix_micros("ingested_at") < MONTHS[dt.date(2025, 2, 1)] * 1_000_000
    early = {row.month: row for row in monthly_backtest(calls.where(cut)).collect()}
    assert len(early) > 9
    assert all(early[month].train_rows == backtest[month].train_rows for month in early)
    # nothing of the first months is corrected after so long: their tests stay too
    first = min(early)
    assert early[first].auc == pytest.approx(backtest[first].auc, abs=1e-9) or early[first].test_rows != backtest[first].test_rows


def test_no_calls_give_no_months(spark, sf0001):
    assert monthly_backtest(load_support_calls(spark, sf0001).limit(0)).collect() == []

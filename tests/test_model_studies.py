"""The studies of the logistic model agree with reference SQL and with single fits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwise.operators.encoding import fit_encoding
from pitwise.operators.evaluation import exact_auc
from pitwise.operators.models import fit_logistic
from pitwise.plans import model_studies as studies
from pitwise.plans.modelling import PREDICTORS, logistic_model, split_rows
from pitwise.plans.modelling_sql import WHOLE_RESERVATION_SPLIT_SQL
from tests.helpers import same_rows


def log_likelihood(rows, model) -> float:
    given = F.when(F.col("core_topic") == 1, model.probability()).otherwise(1 - model.probability())
    return rows.agg(F.sum(F.log(given))).first()[0]


def test_no_reservation_is_in_two_splits(spark, sf001, duck001):
    rows = studies.train_on_whole_reservations(spark, sf001)
    got = rows.select("call_id", "reservation_id", "split").collect()
    ok, only_spark, only_sql = same_rows(got, duck001.sql(WHOLE_RESERVATION_SPLIT_SQL).fetchall())
    assert ok, (only_spark, only_sql)
    splits = {}
    for row in got:
        if row.reservation_id is not None:
            assert splits.setdefault(row.reservation_id, row.split) == row.split
    assert rows.where("(score IS NULL) != (split = 'train')").isEmpty()


def test_each_predictor_is_weighed_as_by_a_fit_of_its_own(spark, sf001):
    found = {row.predictor: row for row in studies.predictor_contributions(spark, sf001).collect()}
    assert set(found) == {"(none)", *(p.name for p in PREDICTORS)}
    assert (found["(none)"].degrees_of_freedom, found["(none)"].deviance_increase) == (0, 0.0)
    assert found["call_start_day"].degrees_of_freedom == 6 and found["age_of_reservation"].degrees_of_freedom == 1
    rows = split_rows(spark, sf001)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    full = log_likelihood(train, logistic_model(spark, sf001))
    for name in ("call_source", "distance_to_checkin"):
        model = fit_logistic(train, fit_encoding(rows, train, [p for p in PREDICTORS if p.name != name]), "core_topic")
        auc = exact_auc(test.withColumn("score", model.probability()), "score", "core_topic").first().auc
        assert found[name].deviance_increase == pytest.approx(2 * (full - log_likelihood(train, model)), rel=1e-5, abs=1e-5)
        assert found[name].test_auc == pytest.approx(auc, abs=1e-9)


def test_history_adds_to_the_same_test_calls(spark, sf001):
    known, past = sorted(studies.train_with_history(spark, sf001).collect(), key=lambda row: row.model)
    assert (known.model, past.model) == ("known", "with_history")
    assert (known.test_rows, known.positives) == (past.test_rows, past.positives)
    assert known.auc > 0.6 and past.auc > 0.6 and 0 < known.log_loss < 0.7

"""Level lists, design rows, the logistic fit and a forest on a simple table."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwise.operators.encoding import Encoding, Predictor, collect_levels, design_array, fit_encoding, level_rates
from pitwise.operators.models import fit_logistic


def test_level_order(spark):
    rows = [(10, "b", "Tue"), (2, "B", "Sun"), (None, " a", "Sat"), (2, "b", None)]
    df = spark.createDataFrame(rows, "n int, t string, d string")
    levels = collect_levels(df, [Predictor("n", "int"), Predictor("t", "text"), Predictor("d", "weekday")])
    assert levels == {"n": ["2", "10"], "t": [" a", "B", "b"], "d": ["Sun", "Tue", "Sat"]}


def _synthetic(spark, n=3000, seed=5):
    rnd = np.random.default_rng(seed)
    a = rnd.integers(0, 2, n)
    src = rnd.choice(["phone", "Phone", "chat", "email"], n)
    x = rnd.normal(0, 1e6, n)
    eta = -0.4 + 1.1 * a + np.select([src == "chat", src == "email"], [0.6, -0.5], 0.0) + 4e-7 * x
    y = (rnd.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    rows = [(int(i), int(y[i]), int(a[i]), str(src[i]), float(x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "id long, y int, a int, src string, x double")


PREDS = [Predictor("a", "int"), Predictor("src", "text"), Predictor("x", "numeric")]


def _newton(X, y):
    X1 = np.column_stack([np.ones(len(X)), X])
    b = np.zeros(X1.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X1 @ b))
        step = np.linalg.solve(X1.T @ (X1 * (p * (1 - p))[:, None]), X1.T @ (y - p))
        b += step
        if np.max(np.abs(step)) < 1e-13:
            break
    return b


def test_logistic_matches_newton(spark):
    df = _synthetic(spark)
    enc = fit_encoding(df, df, PREDS)
    model = fit_logistic(df, enc, "y")
    pdf = df.select("y", design_array(enc).alias("f")).toPandas()
    b = _newton(np.array(pdf.f.tolist()), pdf.y.values.astype(float))
    got = np.array([v for _, v in model.terms()])
    assert np.allclose(got, b, rtol=1e-6, atol=1e-12)
    # code-point order puts "Phone" first, so it is the baseline
    assert [t for t, _ in model.terms()] == ["(Intercept)", "a=1", "src=chat", "src=email", "src=phone", "x"]
    fitted = df.select(model.probability().alias("p")).agg(F.sum("p")).first()[0]
    assert fitted == pytest.approx(pdf.y.sum(), rel=1e-9)


def test_single_predictor_fit_equals_level_rates(spark):
    df = _synthetic(spark)
    enc = fit_encoding(df, df, [Predictor("src", "text")])
    model = fit_logistic(df, enc, "y")
    rates = {r.level: r.rate for r in level_rates(df, [Predictor("src", "text")], "y").collect()}
    scored = df.select("src", model.probability().alias("p")).groupBy("src").agg(F.first("p").alias("p")).collect()
    for r in scored:
        assert r.p == pytest.approx(rates[r.src], rel=1e-9)


def test_unseen_level_scores_as_baseline_and_null_gives_null(spark):
    df = _synthetic(spark)
    enc = fit_encoding(df, df, PREDS)
    model = fit_logistic(df, enc, "y")
    new = spark.createDataFrame([(1, "fax", 0.0), (1, "Phone", 0.0), (1, None, 0.0), (None, "chat", 0.0)],
                                "a int, src string, x double")
    got = [r[0] for r in new.select(model.probability()).collect()]
    base = 1 / (1 + np.exp(-(model.intercept + dict(model.terms())["a=1"])))
    assert got[0] == pytest.approx(base, rel=1e-12)
    assert got[2] is None and got[3] is None


def test_encoding_round_trip():
    enc = Encoding(PREDS, {"a": ["0", "1"], "src": ["a", "b"]}, {"a": ["0", "1"], "src": ["b"]})
    again = Encoding.from_json(enc.to_json())
    assert again.term_names() == enc.term_names() == ["a=1", "x"]


def test_unseen_level_takes_the_limit_of_a_separated_baseline(spark):
    # "a" comes first in training and never has label 1; "new" occurs only outside training
    rows = [("a", float(k), 0) for k in range(10)] + [("b", float(k), k % 2) for k in range(20)] + [("c", float(k), k % 3 % 2) for k in range(20)]
    train = spark.createDataFrame(rows, "channel string, x double, y int")
    every = train.union(spark.createDataFrame([("new", 3.0, 1)], train.schema))
    encoding = fit_encoding(every, train, [Predictor("channel", "text"), Predictor("x", "numeric")])
    model = fit_logistic(train, encoding, "y")
    assert every.where("channel = 'new'").select(model.probability()).first()[0] == 0.0

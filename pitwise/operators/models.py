"""Logistic regression with ``pyspark.ml``: unpenalised maximum likelihood with an intercept, fitted
by iteratively reweighted least squares (``GeneralizedLinearRegression``,
binomial family, logit link).  Each iteration is one distributed pass that sums
the small normal-equation matrix, so the cost grows with rows, not with the
number of tasks.  Scores are computed from the fitted coefficients as a plain
column expression, which keeps scoring inside whole-stage code generation.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwise.operators.encoding import (
    Encoding,
    complete_rows,
    design_array,
    fit_encoding,
    indicator_columns,
    level_rates,
)


def spread(df: DataFrame) -> DataFrame:
    """Repartition to at least the cluster's default parallelism.

    Iterative learners make many passes over their input; a small stored
    table read back as one file would otherwise run every pass as one task.
    Inputs that already have enough partitions are left alone.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


@dataclass
class LogisticModel:
    """A fitted logistic model with the encoding it was fitted on.

    ``separated`` lists (predictor, level, class) for category levels whose
    training rows all have one class.  The likelihood then has no finite
    maximum: along the fit, those rows' probabilities tend to 0 or 1 and the
    other coefficients tend to the fit on the remaining rows, which is what
    ``glm`` holds.  Scores are those limits.
    """

    encoding: Encoding
    glm: GeneralizedLinearRegressionModel | None
    separated: list[tuple[str, str, int]] = field(default_factory=list)
    fallback_rate: float | None = None

    @property
    def intercept(self) -> float:
        return float(self.glm.intercept) if self.glm is not None else float("nan")

    @property
    def coefficients(self) -> list[float]:
        return [float(c) for c in self.glm.coefficients] if self.glm is not None else []

    def terms(self) -> list[tuple[str, float]]:
        """('(Intercept)', b0), one (term, estimate) per design column, then
        separated levels with an infinite estimate of their class's sign."""
        out = [("(Intercept)", self.intercept), *zip(self.encoding.term_names(), self.coefficients)]
        out += [(f"{p}={lvl}", math.inf if cls == 1 else -math.inf) for p, lvl, cls in self.separated]
        return out

    def linear_predictor(self) -> Column:
        """Log-odds of class 1 under the fitted part, as a column expression."""
        eta = F.lit(self.intercept)
        design = indicator_columns(self.encoding) + [F.col(p.name).cast("double") for p in self.encoding.numeric]
        for x, b in zip(design, self.coefficients):
            if b != 0.0:
                eta = eta + x * F.lit(b)
        return eta

    def probability(self) -> Column:
        """P(class 1); null when any predictor is null.

        The logistic function is evaluated in the form that cannot overflow,
        so very large log-odds give 1 and very small ones a tiny value.
        Rows with a separated level take that level's limit, 0 or 1.
        """
        if self.glm is not None:
            eta = self.linear_predictor()
            score = F.when(eta >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))).otherwise(F.exp(eta) / (F.lit(1.0) + F.exp(eta)))
        else:
            score = F.lit(self.fallback_rate)
        for name, level, cls in reversed(self.separated):
            score = F.when(F.col(name).cast("string") == F.lit(level), F.lit(float(cls))).otherwise(score)
        return F.when(complete_rows(self.encoding), score)

    def save(self, spark: SparkSession, path: str) -> None:
        if self.glm is not None:
            self.glm.write().overwrite().save(f"{path}/glm")
        self.encoding.save(spark, f"{path}/encoding")
        extra = json.dumps({"separated": self.separated, "fallback_rate": self.fallback_rate, "fitted": self.glm is not None})
        spark.createDataFrame([(extra,)], "separation string").coalesce(1).write.mode("overwrite").json(f"{path}/separation")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LogisticModel":
        extra = json.loads(spark.read.json(f"{path}/separation").first()["separation"])
        glm = GeneralizedLinearRegressionModel.load(f"{path}/glm") if extra["fitted"] else None
        separated = [tuple(x) for x in extra["separated"]]
        return LogisticModel(Encoding.load(spark, f"{path}/encoding"), glm, separated, extra["fallback_rate"])


def separated_levels(rows: DataFrame, encoding: Encoding, label: str) -> tuple[list[tuple[str, str, int]], DataFrame]:
    """Category levels whose rows all share one class, found repeatedly.

    Each round aggregates the remaining rows to one row per level (a small
    result), removes the rows of pure levels, and repeats, since removing rows
    can leave another level pure.  Returns the levels in the order found and
    the remaining rows.
    """
    separated: list[tuple[str, str, int]] = []
    remaining = rows
    while encoding.categorical:
        stats = level_rates(remaining, encoding.categorical, label)
        pure = stats.where((F.col("positives") == 0) | (F.col("positives") == F.col("rows"))).collect()
        if not pure:
            break
        # larger groups first: a row with two pure levels of opposite classes
        # takes the class of the level with more training rows
        ranked = sorted(pure, key=lambda r: (-r.rows, r.predictor, r.level))
        found = [(r.predictor, r.level, int(r.positives == r.rows)) for r in ranked]
        separated += found
        hit = F.lit(False)
        for name, level, _ in found:
            hit = hit | F.coalesce(level_text_of(name) == F.lit(level), F.lit(False))
        remaining = remaining.where(~hit)
    return separated, remaining


def with_unseen_levels(separated: list[tuple[str, str, int]], encoding: Encoding) -> list[tuple[str, str, int]]:
    """``separated`` with the levels that training never saw, where they stand for a separated baseline.

    A level without training rows is scored as the first level present there; if
    that one is separated, both take the same limit.
    """
    out = []
    for name, level, cls in separated:
        present = encoding.present[name]
        unseen = [other for other in encoding.levels[name] if other not in present] if level == present[0] else []
        out += [(name, each, cls) for each in [level, *unseen]]
    return out


def level_text_of(name: str) -> Column:
    return F.col(name).cast("string")


def fit_logistic(train: DataFrame, encoding: Encoding, label: str, max_iter: int = 25, tol: float = 1e-8) -> LogisticModel:
    """Unpenalised logistic regression of ``label`` (0/1) on the encoded predictors.

    Incomplete rows are skipped.  Levels that separate the classes are taken
    out first (see :class:`LogisticModel`); the rest is fitted by IRLS with at
    most ``max_iter`` iterations and tolerance ``tol``.
    """
    rows = spread(train.where(complete_rows(encoding) & F.col(label).isNotNull())).persist()
    try:
        separated, remaining = separated_levels(rows, encoding, label)
        separated = with_unseen_levels(separated, encoding)
        fit_enc = encoding
        if separated:
            fit_enc = fit_encoding(remaining, remaining, encoding.predictors)
            fit_enc.levels = encoding.levels
        if separated and remaining.limit(1).count() == 0:
            rate = rows.agg(F.avg(F.col(label).cast("double"))).first()[0]
            return LogisticModel(fit_enc, None, separated, rate)
        data = remaining.select(F.col(label).cast("double").alias("_label"), array_to_vector(design_array(fit_enc)).alias("_features"))
        glr = GeneralizedLinearRegression(
            family="binomial",
            link="logit",
            fitIntercept=True,
            regParam=0.0,
            maxIter=max_iter,
            tol=tol,
            featuresCol="_features",
            labelCol="_label",
            predictionCol="_prediction",
        )
        return LogisticModel(fit_enc, glr.fit(data), separated)
    finally:
        rows.unpersist()

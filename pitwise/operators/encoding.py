"""Categorical predictors: level lists, indicator design rows, index vectors.

Level lists are found once, over all model rows before the split, and are
stored with every model that uses them.  They reach the driver because they
are small by nature (one entry per distinct category value); row data never
does.

Level order: integers ascending, text by Unicode code point (case and spaces
kept), and the weekday in calendar order from Sunday with absent days left out.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwise.functions.times import WEEKDAY_LABELS


@dataclass(frozen=True)
class Predictor:
    """A model input: ``kind`` is ``int``, ``text``, ``weekday`` or ``numeric``."""

    name: str
    kind: str

    @property
    def categorical(self) -> bool:
        return self.kind != "numeric"


@dataclass
class Encoding:
    """Predictors with their level lists, as fitted before the split.

    ``levels`` maps every categorical predictor to its full level list (as
    text).  ``present`` maps it to the levels present in the training rows;
    the first of those is the baseline of the indicator design.
    """

    predictors: list[Predictor]
    levels: dict[str, list[str]]
    present: dict[str, list[str]] = field(default_factory=dict)

    @property
    def categorical(self) -> list[Predictor]:
        return [p for p in self.predictors if p.categorical]

    @property
    def numeric(self) -> list[Predictor]:
        return [p for p in self.predictors if not p.categorical]

    def indicator_terms(self) -> list[tuple[str, str]]:
        """(predictor, level) of every indicator column, in design order."""
        terms = []
        for p in self.categorical:
            for level in self.present.get(p.name, [])[1:]:
                terms.append((p.name, level))
        return terms

    def term_names(self) -> list[str]:
        """Names of the design columns: ``predictor=level`` then numeric names."""
        return [f"{p}={lvl}" for p, lvl in self.indicator_terms()] + [p.name for p in self.numeric]

    def to_json(self) -> str:
        return json.dumps(
            {
                "predictors": [[p.name, p.kind] for p in self.predictors],
                "levels": self.levels,
                "present": self.present,
            }
        )

    @staticmethod
    def from_json(text: str) -> "Encoding":
        d = json.loads(text)
        return Encoding([Predictor(n, k) for n, k in d["predictors"]], d["levels"], d.get("present", {}))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoding as a one-row JSON dataset beside a model."""
        spark.createDataFrame([(self.to_json(),)], "encoding string").coalesce(1).write.mode("overwrite").json(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Encoding":
        return Encoding.from_json(spark.read.json(path).first()["encoding"])


def level_text(p: Predictor) -> Column:
    """The value of a categorical predictor as level text."""
    return F.col(p.name).cast("string")


def level_table(df: DataFrame, predictors: Sequence[Predictor]) -> DataFrame:
    """(predictor, position, level): distinct non-null values in level order.

    One aggregation over the unpivoted predictors (map-side combined to the
    distinct values, in memory for those alone); the window runs over distinct levels only.
    """
    cats = [p for p in predictors if p.categorical]
    long = df.select(F.explode(F.array(*[F.struct(F.lit(p.name).alias("predictor"), level_text(p).alias("level")) for p in cats])).alias("u"))
    distinct = long.select("u.*").where(F.col("level").isNotNull()).distinct()
    of_kind = lambda kind: F.col("predictor").isin([p.name for p in cats if p.kind == kind])
    weekday = F.array_position(F.array(*[F.lit(d) for d in WEEKDAY_LABELS]), F.col("level"))
    number = F.when(of_kind("int"), F.col("level").try_cast("bigint")).when(of_kind("weekday"), weekday)
    w = Window.partitionBy("predictor").orderBy(number, "level")
    return distinct.select("predictor", (F.row_number().over(w) - 1).cast("int").alias("position"), "level")


def collect_levels(df: DataFrame, predictors: Sequence[Predictor]) -> dict[str, list[str]]:
    """Level lists of the categorical predictors, brought to the driver (small)."""
    rows = level_table(df, predictors).collect()
    out: dict[str, list[str]] = {p.name: [] for p in predictors if p.categorical}
    for r in sorted(rows, key=lambda r: (r["predictor"], r["position"])):
        out[r["predictor"]].append(r["level"])
    return out


def fit_encoding(all_rows: DataFrame, train_rows: DataFrame, predictors: Sequence[Predictor]) -> Encoding:
    """Levels over all model rows, and the subset present in the training rows."""
    levels = collect_levels(all_rows, predictors)
    seen = collect_levels(train_rows, predictors)
    present = {name: [lvl for lvl in levels[name] if lvl in set(seen.get(name, []))] for name in levels}
    return Encoding(list(predictors), levels, present)


def indicator_columns(enc: Encoding) -> list[Column]:
    """0/1 indicator columns of the design, in design order.

    A level never present in training matches no indicator, so the row is
    treated as having the baseline level.
    """
    return [(level_text(Predictor(name, "")) == F.lit(lvl)).cast("double") for name, lvl in enc.indicator_terms()]


def design_array(enc: Encoding) -> Column:
    """The numeric design row as ``array<double>``: indicators, then numerics."""
    parts = indicator_columns(enc) + [F.col(p.name).cast("double") for p in enc.numeric]
    return F.array(*parts) if parts else F.array().cast(T.ArrayType(T.DoubleType()))


def complete_rows(enc: Encoding) -> Column:
    """True when every predictor of the encoding is non-null."""
    cond = F.lit(True)
    for p in enc.predictors:
        cond = cond & F.col(p.name).isNotNull()
    return cond


def index_columns(enc: Encoding) -> list[Column]:
    """Categorical predictors as 0-based level indices with nominal ML metadata.

    The metadata tells tree learners the number of categories, so a category
    is split as an unordered set rather than as a number.
    """
    out = []
    for p in enc.categorical:
        levels = enc.levels[p.name]
        mapping = F.create_map(*[x for i, lvl in enumerate(levels) for x in (F.lit(lvl), F.lit(float(i)))])
        meta = {"ml_attr": {"type": "nominal", "name": f"{p.name}_idx", "vals": list(levels)}}
        out.append(F.element_at(mapping, level_text(p)).alias(f"{p.name}_idx", metadata=meta))
    return out


def level_rates(train: DataFrame, predictors: Sequence[Predictor], label: str) -> DataFrame:
    """Per predictor and level: rows, positives and positive rate on ``train``."""
    cats = [p for p in predictors if p.categorical]
    long = train.select(
        F.col(label).alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(p.name).alias("predictor"), level_text(p).alias("level")) for p in cats])).alias("u"),
    ).select("u.*", "_y")
    agg = long.where(F.col("level").isNotNull()).groupBy("predictor", "level").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_y") == 1, F.lit(1))).alias("positives")
    )
    return agg.withColumn("rate", F.col("positives") / F.col("rows"))


def parse_levels(levels: Mapping[str, Sequence[str]]) -> dict[str, list[str]]:
    return {k: list(v) for k, v in levels.items()}

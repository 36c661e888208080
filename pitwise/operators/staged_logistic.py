"""Many logistic models at once, each on the rows that hold at its stage.

A model that is refitted every month sees most rows again and again.  Here each row names
the stages at which it is a training row (``first_stage`` up to before ``end_stage``), and one pass over the
rows sums the normal equations of all stages' models.  The equations are small, so that
only they leave the tasks; the next coefficients are solved from them on the driver.

A category level whose training rows all have one class has no finite coefficient.  As in
:mod:`pitwise.operators.models`, such rows score 0 or 1 and the model is fitted on the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwise.operators.encoding import Encoding, index_columns
from pitwise.operators.models import spread

#: Numeric predictors are divided by this, which keeps the equations well conditioned for seconds.
UNIT = 1e7


class StagedLogistic:
    """One model a stage, on a common design: a one, an indicator for every level, the numbers.

    ``left_out`` may name, for each stage, a predictor that its model does without.
    """

    def __init__(self, encoding: Encoding, stages: int, left_out: Sequence[str | None] = ()):
        self.encoding, self.stages = encoding, stages
        sizes = [len(encoding.levels[p.name]) for p in encoding.categorical]
        self.offsets = 1 + np.concatenate([[0], np.cumsum(sizes)]).astype(int)
        self.width = int(self.offsets[-1]) + len(encoding.numeric)
        self.used = np.ones((stages, self.width), bool)
        spans = [*zip(self.offsets, self.offsets[1:]), *((self.offsets[-1] + k, self.offsets[-1] + k + 1) for k in range(len(encoding.numeric)))]
        for stage, name in enumerate(left_out):
            for p, (low, high) in zip([*encoding.categorical, *encoding.numeric], spans):
                self.used[stage, low:high] = p.name != name
        self.coefficients = np.zeros((stages, self.width))
        #: Class that the rows of a level have at a stage: 1, -1 for class 0, or 0 if both occur.
        self.limits = np.zeros((stages, self.width), np.int8)

    def columns(self) -> list:
        """The predictors as numbers, in the order that the design expects."""
        numbers = [F.col(p.name).cast("double").alias(p.name) for p in self.encoding.numeric]
        return [*(c.cast("double").alias(f"level_{k}") for k, c in enumerate(index_columns(self.encoding))), *numbers]

    def design(self, batch: pa.RecordBatch, first: int) -> np.ndarray:
        """The design matrix of a batch whose predictors begin at column ``first``."""
        values = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(first, batch.num_columns)]
        out = np.zeros((batch.num_rows, self.width))
        out[:, 0] = 1
        for offset, level in zip(self.offsets, values[: len(self.offsets) - 1]):
            out[np.arange(len(out)), offset + level.astype(int)] = 1
        for k, number in enumerate(values[len(self.offsets) - 1 :]):
            out[:, self.offsets[-1] + k] = number / UNIT
        return out

    def _sums(self, rows: DataFrame, of_stage: Callable[[int, np.ndarray, np.ndarray], np.ndarray], length: int) -> np.ndarray:
        """For each stage, the sum over its training rows of what ``of_stage`` gives for a batch."""
        stages, design, limits = self.stages, self.design, self.limits

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((stages, length))
            for batch in batches:
                since, until, label = (batch.column(k).to_numpy() for k in range(3))
                matrix = design(batch, 3)
                for stage in range(stages):
                    own = (since <= stage) & (stage < until)
                    own[own] = ~(matrix[own] @ (limits[stage] != 0)).astype(bool)
                    if own.any():
                        totals[stage] += of_stage(stage, matrix[own], label[own])
            stage, cell = np.nonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(stage), pa.array(cell), pa.array(totals[stage, cell])], ["stage", "cell", "value"])

        parts = rows.mapInArrow(run, "stage long, cell long, value double")
        out = np.zeros((stages, length))
        for stage, cell, value in parts.groupBy("stage", "cell").agg(F.sum("value")).collect():
            out[stage, cell] = value
        return out

    def fit(self, rows: DataFrame, label: str, max_iter: int = 25, tol: float = 1e-9) -> np.ndarray:
        """Fit all stages' models; returns training rows and positives of each stage."""
        rows = spread(rows.select("first_stage", "end_stage", F.col(label).cast("double").alias("label"), *self.columns())).persist()
        try:
            return self._fit(rows, max_iter, tol)
        finally:
            rows.unpersist()

    def _fit(self, rows: DataFrame, max_iter: int, tol: float) -> np.ndarray:
        width, levels = self.width, slice(1, int(self.offsets[-1]))
        spans = list(zip(self.offsets, self.offsets[1:]))

        def counts(stage: int, matrix: np.ndarray, label: np.ndarray) -> np.ndarray:
            return np.concatenate([matrix.sum(0), matrix.T @ label])

        first = None
        while True:
            held, ones = np.split(self._sums(rows, counts, 2 * width), 2, axis=1)
            first = (held, ones) if first is None else first
            pure = np.where((held > 0) & (ones == 0), -1, np.where((held > 0) & (ones == held), 1, 0))[:, levels]
            # a stage with one class has no model
            pure[(first[1][:, 0] == 0) | (first[1][:, 0] == first[0][:, 0])] = 0
            pure[~self.used[:, levels]] = 0
            if not pure.any():
                break
            self.limits[:, levels] += pure.astype(np.int8)
        for stage in range(self.stages):
            for low, high in spans:
                # a level without training rows is scored as the first one that has some
                seen = np.flatnonzero(first[0][stage, low:high] > 0)
                if len(seen):
                    unseen = first[0][stage, low:high] == 0
                    self.limits[stage, low:high][unseen] = self.limits[stage, low + seen[0]]
        active = held > 0
        for low, high in spans:
            # the first level that is left is the baseline
            active[np.arange(self.stages), low + active[:, low:high].argmax(axis=1)] = False
        active[:, self.offsets[-1] :] = held[:, :1] > 0
        active &= self.used

        coefficients = self.coefficients

        def equations(stage: int, matrix: np.ndarray, label: np.ndarray) -> np.ndarray:
            chance = _chance(matrix @ coefficients[stage])
            return np.concatenate([(matrix.T * (chance * (1 - chance))) @ matrix, (matrix.T @ (label - chance))[None]]).ravel()

        for _ in range(max_iter):
            sums = self._sums(rows, equations, (width + 1) * width).reshape(self.stages, width + 1, width)
            change = 0.0
            for stage, total in enumerate(sums):
                own = np.flatnonzero(active[stage])
                step = np.linalg.lstsq(total[np.ix_(own, own)], total[-1, own], rcond=1e-13)[0] if len(own) else np.zeros(0)
                coefficients[stage, own] += step
                change = max([change, *np.abs(step) / (1 + np.abs(coefficients[stage, own]))])
            if change < tol:
                break
        return np.column_stack([first[0][:, 0], first[1][:, 0]]).astype(int)

    def likelihoods(self, rows: DataFrame, label: str) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each stage's model on its training rows, and the rank of its design.

        Rows whose level has one class add nothing, as in the limit.
        """
        rows = rows.select("first_stage", "end_stage", F.col(label).cast("double").alias("label"), *self.columns())
        coefficients, limits, width = self.coefficients, self.limits, self.width

        def likelihood(stage: int, matrix: np.ndarray, label: np.ndarray) -> np.ndarray:
            odds = np.where(label == 1, 1, -1) * (matrix @ coefficients[stage])
            return np.array([(np.minimum(odds, 0) - np.log1p(np.exp(-np.abs(odds)))).sum()])

        found = self._sums(rows, likelihood, 1)[:, 0]
        # the rank counts all training rows
        self.limits = np.zeros_like(limits)
        squares = self._sums(rows, lambda stage, matrix, label: (matrix.T @ matrix).ravel(), width * width).reshape(-1, width, width)
        self.limits = limits
        ranks = []
        for total, used in zip(squares, self.used):
            total = total[np.ix_(used, used)]
            scale = np.sqrt(np.maximum(np.diag(total), 1e-300))
            ranks.append(int(np.linalg.matrix_rank(total / np.outer(scale, scale), tol=1e-9, hermitian=True)))
        return found, np.array(ranks)

    def score(self, rows: DataFrame, stage: str, keep: list[str]) -> DataFrame:
        """``keep`` columns and ``score``, the chance of class 1 by the model of each row's ``stage``."""
        design, limits, coefficients = self.design, self.limits, self.coefficients

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own, matrix = batch.column(0).to_numpy(), design(batch, 1 + len(keep))
                score = _chance((matrix * coefficients[own]).sum(axis=1))
                # of several levels with one class each, the first decides
                hits = np.where(matrix != 0, limits[own], 0)
                limit = hits[np.arange(len(own)), (hits != 0).argmax(axis=1)]
                score = np.where(limit == 0, score, (limit + 1) / 2)
                yield pa.RecordBatch.from_arrays([*batch.columns[1 : 1 + len(keep)], pa.array(score)], [*keep, "score"])

        rows = rows.select(F.col(stage).cast("long").alias("_stage"), *keep, *self.columns())
        kept = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema.fields[1 : 1 + len(keep)])
        return rows.mapInArrow(run, f"{kept}, score double")


def _chance(log_odds: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    small = np.exp(-np.abs(log_odds))
    return np.where(log_odds >= 0, 1, small) / (1 + small)

"""Joins: key exclusion, size-checked broadcast, key-aligned predictions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count of a dimension table that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def exclude_keys(df: DataFrame, key: str, *others: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key appears in none of ``others`` (anti join).

    Duplicates of ``df`` are kept, and a null key matches a null key.
    """
    for other in others:
        right = other.select(F.col(key).alias("_excl_key")).distinct()
        df = df.join(right, df[key].eqNullSafe(right["_excl_key"]), "left_anti")
    return df


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a dimension table, broadcasting it only when its size is checked.

    The dimension's row count is read first (a cheap action on a small table);
    under ``max_rows`` it is broadcast, which also spreads hot keys of the fact
    side over all tasks.  Above it the join is a plain shuffle join, left to
    AQE's skew-join rule for hot keys.
    """
    if dim.count() <= max_rows:
        dim = F.broadcast(dim)
    return facts.join(dim, on=on, how=how)


def align_predictions(actuals: DataFrame, key: str, predictions: Mapping[str, DataFrame]) -> DataFrame:
    """Put each model's output beside the actual class by key, not by position.

    ``predictions`` maps an output column name to a DataFrame of (key, that
    column).  Left joins on a unique key keep every actual row once.
    """
    out = actuals
    for name, pred in predictions.items():
        out = out.join(pred.select(key, name), on=key, how="left")
    return out


def when_model(model_name: str, model_version: str, value: Column) -> Column:
    """``value`` on rows of one logged model, null elsewhere (for pivots)."""
    return F.when((F.col("model_name") == model_name) & (F.col("model_version") == model_version), value)

"""Column-level table operators: derive, drop by name, drop by suffix."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame


def derive_columns(df: DataFrame, *steps: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns; each step may read the columns of earlier steps.

    Catalyst collapses the steps into one projection, so the chain costs no
    more than a single ``select``.
    """
    for step in steps:
        df = df.withColumns(dict(step))
    return df


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove the named columns; an unknown name is an error."""
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"cannot drop unknown columns: {', '.join(missing)}")
    return df.drop(*names)


def columns_with_suffix(columns: Sequence[str], suffix: str) -> list[str]:
    """Names ending in ``suffix``, ignoring letter case."""
    s = suffix.lower()
    return [c for c in columns if c.lower().endswith(s)]


def drop_by_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Remove every column whose name ends in ``suffix`` in any case; none is fine."""
    return df.drop(*columns_with_suffix(df.columns, suffix))


def drop_outcomes(df: DataFrame, outcome: str = "touches_to_resolve", suffix: str = "complete") -> DataFrame:
    """Remove facts known only after the event: ``outcome`` and ``*complete`` columns.

    A missing ``outcome`` column is an error; no suffixed column is fine.
    """
    return drop_by_suffix(drop_columns(df, [outcome]), suffix)

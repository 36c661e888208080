"""Point-in-time masks, presence flags and score thresholds.

Null handling is explicit: casts keep a null input null where the meaning is
"unknown", and a flag that answers "was this known" is never null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_future(event: Column | str, as_of: Column | str) -> Column:
    """The event time if it is not later than the as-of time, else null.

    An event at exactly the as-of time is kept; a null event or as-of time gives
    null.  Moving a masked event further into the future changes nothing.
    """
    e = _col(event)
    return F.when(e <= _col(as_of), e)


def presence_flag(value: Column | str) -> Column:
    """1 if the value is present, else 0; never null."""
    return _col(value).isNotNull().cast("int")


def conditional_flag(condition: Column, value: Column | str) -> Column:
    """1 if the condition holds and the value is present, 0 if either fails.

    Null when the value is present and the condition is unknown (three-valued
    AND), as a label-derived flag on an unlabelled row.
    """
    return (condition & _col(value).isNotNull()).cast("int")


def nan_to_null(score: Column | str) -> Column:
    """NaN becomes null; every other value is kept."""
    s = _col(score)
    return F.when(~F.isnan(s), s)


def apply_threshold(score: Column | str, cutoff: float = 0.6) -> Column:
    """1 if the score is strictly above the cutoff, 0 if not; null or NaN gives null."""
    s = nan_to_null(score)
    return (s > F.lit(cutoff)).cast("int")


def class_indicator(value: Column | str, positive: object = 1) -> Column:
    """1 if the class value equals ``positive``, 0 if not, null if unknown."""
    return (_col(value) == F.lit(positive)).cast("int")


def share_above_cutoffs(share: Column | str, cutoffs: Sequence[float] = (0.7, 0.3)) -> Column:
    """Class pick of a two-class vote share under per-class cutoffs.

    ``share`` is the share of trees voting class 1.  The class whose share
    divided by its cutoff is largest wins; a tie gives class 0.  With cutoffs
    (0.7, 0.3) that is ``share / 0.3 > (1 - share) / 0.7``, i.e. ``share > 0.3``.
    The comparison is done by cross-multiplication, which is exact whenever the
    products are, and for (0.7, 0.3) reduces to ``share > 0.3``: no double lies
    strictly between the double nearest 0.3 and 3/10.
    """
    c0, c1 = cutoffs
    s = nan_to_null(share)
    if abs(c0 + c1 - 1.0) < 1e-12:
        # s/c1 > (1-s)/c0  <=>  s*c0 > (1-s)*c1  <=>  s > c1 when c0 + c1 = 1
        return (s > F.lit(c1)).cast("int")
    return ((s * F.lit(c0)) > ((F.lit(1.0) - s) * F.lit(c1))).cast("int")

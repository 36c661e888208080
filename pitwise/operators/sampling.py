"""Exact-size, repeatable sampling and train/test/validate splits.

``df.sample(0.6)`` returns about 60% of the rows, a different number on each
run.  Here rows are ordered by a seeded MD5 of a unique key (then the key),
and cut at exact counts rounded half to even, so the same rows and seed give
the same sample on any partitioning.  Only rows near a cut are put in order
(see :func:`pitwise.operators.ordering.hash_shares`); the rows
are counted first, so that the cuts are plain numbers in the plan.
"""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwise.operators.ordering import HASH_BUCKET_DIGITS, hash_shares, running_totals, seeded_hash


def exact_count(n: int, fraction: float) -> int:
    """``round_half_even(fraction * n)`` in exact decimal arithmetic."""
    return int((n * Decimal(str(fraction))).to_integral_value(ROUND_HALF_EVEN))


def sample_fraction(df: DataFrame, fraction: float, key: str, seed: int = 42) -> DataFrame:
    """Exactly ``round_half_even(fraction * n)`` rows without replacement.

    ``key`` must be unique and non-null.
    """
    size = exact_count(df.count(), fraction)
    return hash_shares(df, key, seed, [size]).where("_share = 0").drop("_share")


def split_dataset(
    df: DataFrame,
    key: str,
    train: float = 0.6,
    test_of_rest: float = 0.75,
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Add a ``split`` column: ``train``, ``test`` or ``validate``.

    Train takes ``round_half_even(train * n)`` rows of the seeded order, test
    takes ``round_half_even(test_of_rest * rest)`` of the following rows, and
    validation the remainder: 60/30/10 with the defaults.  Not stratified.
    ``key`` must be unique and non-null.
    """
    n = df.count()
    n_train = exact_count(n, train)
    n_test = exact_count(n - n_train, test_of_rest)
    label = F.when(F.col("_share") == 0, "train").when(F.col("_share") == 1, "test").otherwise("validate")
    return hash_shares(df, key, seed, [n_train, n_train + n_test]).withColumn(split_col, label).drop("_share")


def split_groups(df: DataFrame, group: Column, train: float = 0.6, test_of_rest: float = 0.75, seed: int = 42) -> DataFrame:
    """Add a ``split`` column that keeps all rows with the same ``group`` text together.

    Groups are taken in the order of a seeded hash.  A group is ``train`` if those before it
    hold fewer rows than the training share, else ``test`` if they hold fewer than both shares,
    else ``validate``.  Only one row for each group is put in order.
    """
    rows = df.withColumn("_group", group)
    n = rows.count()
    n_train = exact_count(n, train)
    n_test = exact_count(n - n_train, test_of_rest)
    groups = rows.groupBy("_group").agg(F.count(F.lit(1)).alias("_size")).withColumn("_h", seeded_hash("_group", seed))
    groups = groups.withColumn("_hb", F.substring("_h", 1, HASH_BUCKET_DIGITS))
    before = F.col("cum__size") - F.col("_size")
    split = F.when(before < n_train, "train").when(before < n_train + n_test, "test").otherwise("validate")
    ranked = running_totals(groups, [], "_hb", [F.col("_h"), F.col("_group")], ["_size"])
    return rows.join(ranked.select("_group", split.alias("split")), "_group").drop("_group")

"""Global order without a single-task window.

A window with no ``partitionBy`` moves every row into one task.  Ranks and
running totals over a global order are computed here in two levels instead:

1. every row gets an order-preserving *bucket* (a hash prefix, or a quantile
   range of the ordering value), so that all rows of bucket ``b`` come before
   all rows of bucket ``b + 1``;
2. bucket totals are aggregated (map-side combined; one row per bucket), and
   their exclusive running sums become per-bucket offsets;
3. the offsets are joined back (the table has at most groups x buckets rows),
   and a window partitioned by bucket adds the in-bucket running sum.

Work and memory per task are bounded by the bucket size, so the cost is one
shuffle plus a sort of each bucket, however large the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwise.operators.joins import join_dimension
from pitwise.session import written

# Hex digits of the MD5 digest used as a bucket: 16**4 = 65,536 buckets.
HASH_BUCKET_DIGITS = 4

# Most groups whose quantile boundaries (some hundred numbers each) are broadcast.
BOUNDS_MAX_GROUPS = 10_000


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: str,
    order: Sequence[Column],
    sums: Sequence[str],
    prefix: str = "cum_",
    descending_buckets: bool = False,
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Inclusive running sums of ``sums``, and greatest values of ``maxima``, in ``order`` within each group.

    ``bucket`` must be order-preserving: ascending bucket values (descending
    with ``descending_buckets``) cover consecutive ranges of ``order``.  Adds
    ``<prefix><col>`` per summed column; the running sums are exact.
    """
    group_cols = list(group_cols)
    totals = df.groupBy(*group_cols, bucket).agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sums], *[F.max(c).alias(f"_tot_{c}") for c in maxima]
    )
    bucket_order = F.col(bucket).desc() if descending_buckets else F.col(bucket).asc()
    before = Window.partitionBy(*group_cols).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        bucket,
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
        *[F.max(f"_tot_{c}").over(before).alias(f"_off_{c}") for c in maxima],
    )
    within = Window.partitionBy(*group_cols, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = df.join(offsets, on=[*group_cols, bucket], how="inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.sum(c).over(within)).alias(f"{prefix}{c}") for c in sums],
        *[F.greatest(f"_off_{c}", F.max(c).over(within)).alias(f"{prefix}{c}") for c in maxima],
    )


def seeded_hash(key: Column | str, seed: int) -> Column:
    """Lower-case hex MD5 of the UTF-8 text ``"<seed>:<key>"``."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def hash_shares(df: DataFrame, key: str, seed: int, ends: Sequence[int], digits: int = HASH_BUCKET_DIGITS) -> DataFrame:
    """Add ``_share``: how many of the ranks ``ends`` a row comes after, in the order of the seeded hash, then the key.

    The order is total for a unique key, so the shares do not depend on row
    order or partitioning.  Buckets are hash prefixes, and a bucket that no end falls
    into has one share.  So only the few other buckets are put in order, and all other rows
    stay where they are.
    """
    hashed = df.withColumn("_h", seeded_hash(key, seed)).withColumn("_hb", F.substring("_h", 1, digits))
    sizes = hashed.groupBy("_hb").agg(F.count("*").alias("_size"))
    upto = F.sum("_size").over(Window.orderBy("_hb").rowsBetween(Window.unboundedPreceding, 0))
    passed = lambda rank: sum((F.when(rank > end, 1).otherwise(0) for end in ends), F.lit(0))
    buckets = sizes.select("_hb", "_size", upto.alias("_upto"))
    before = F.col("_upto") - F.col("_size")
    buckets = buckets.select("_hb", before.alias("_before"), passed(before + 1).alias("_share"), passed(F.col("_upto")).alias("_last"))
    # one row for each hash prefix at most
    whole = hashed.join(F.broadcast(buckets.where("_share = _last")), "_hb")
    cut = hashed.join(F.broadcast(buckets.where("_share != _last").drop("_share")), "_hb")
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("_hb").orderBy("_h", key))
    ranked = cut.withColumn("_share", passed(rank))
    return whole.select(*df.columns, "_share").union(ranked.select(*df.columns, "_share"))


def quantile_buckets(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    num_buckets: int = 256,
    accuracy: int = 10_000,
) -> DataFrame:
    """Add ``_qb``: the number of approximate ``value`` quantiles at or below the row's value.

    Boundaries come from ``percentile_approx`` per group and are written before
    use: the sketch depends on the order in which partial sketches meet, and
    every use of the buckets must see the same boundaries.  The bucket index is
    order-preserving in ``value``.  Buckets of heavily tied values stay whole,
    which keeps ties together.
    """
    group_cols = list(group_cols)
    if not group_cols:
        raise ValueError("quantile_buckets needs at least one group column")
    probs = [i / num_buckets for i in range(1, num_buckets)]
    bounds = df.groupBy(*group_cols).agg(F.percentile_approx(value, probs, accuracy).alias("_bounds"))
    joined = join_dimension(df, written(bounds, "quantile-bounds"), group_cols, "inner", BOUNDS_MAX_GROUPS)
    return count_at_or_below(joined, "_bounds", value, "_qb", len(probs)).drop("_bounds")


def exact_percentiles(counts: DataFrame, group_cols: Sequence[str], value: str, rows: str, percents: Sequence[int]) -> DataFrame:
    """Per group, columns ``p05``, ``p50``, ...: exact percentiles, never interpolated.

    ``counts`` has one row per group and distinct ``value`` with its number of
    ``rows``; it is read several times, so it should be a stored table.  A
    percentile is the smallest value that at least that share of the rows doesn't
    exceed.  No task holds a whole group, however many values that has.
    """
    g = list(group_cols)
    totals = counts.groupBy(*g).agg(F.sum(rows).alias("_total"))
    ranked = running_totals(quantile_buckets(counts, g, value), g, "_qb", [F.col(value)], [rows], prefix="_cum_")
    ranked = join_dimension(ranked, totals, g, "inner")
    reached = F.col(f"_cum_{rows}") * 100
    return ranked.groupBy(*g).agg(
        *[F.min(F.when(reached >= F.col("_total") * p, F.col(value))).alias(f"p{p:02d}") for p in percents]
    )


def count_at_or_below(df: DataFrame, bounds: str, value: str, out: str, max_len: int) -> DataFrame:
    """Add ``out``: how many entries of the ascending array ``bounds`` are <= ``value``.

    A binary search: an ``aggregate`` over the ``log2(max_len)`` halving steps,
    so each row costs a dozen comparisons where a higher-order ``filter``
    would scan the whole array.  A null value gives 0.
    """
    step = 1
    while step * 2 <= max(max_len, 1):
        step *= 2
    steps = []
    while step >= 1:
        steps.append(step)
        step //= 2
    b = F.col(bounds)
    v = F.col(value)
    n = F.size(b)

    def advance(acc: Column, st: Column) -> Column:
        probe = acc + st
        return F.when((probe <= n) & (F.element_at(b, probe) <= v), probe).otherwise(acc)

    found = F.aggregate(F.array(*[F.lit(x) for x in steps]), F.lit(0), advance)
    return df.withColumn(out, found)

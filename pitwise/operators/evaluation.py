"""Binary-classifier evaluation: confusion counts, ROC curves, AUC, comparisons.

All functions take a DataFrame with a score column and a 0/1 label column and
optional group columns (one curve per group, e.g. per model).  Nothing is
binned unless the name says so: counts are exact at every distinct score.

Scaling: rows are first aggregated to one row per (group, distinct score)
with map-side combining.  Running totals over the descending score order use
the two-level bucketed scheme of :mod:`pitwise.operators.ordering`, so no
task ever holds a whole group; class totals are small per-group rows.  The
per-score counts and everything that rests on a sketch are written once, under
the shared working folder, before they are used more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwise.operators.joins import join_dimension
from pitwise.operators.ordering import BOUNDS_MAX_GROUPS, count_at_or_below, quantile_buckets, running_totals
from pitwise.session import written

_ONE_GROUP = "_all"


def _groups(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(_ONE_GROUP, F.lit(0)), [_ONE_GROUP]


def _label_counts(label: Column) -> list[Column]:
    return [
        F.count(F.when(label == 1, F.lit(1))).alias("pos"),
        F.count(F.when(label == 0, F.lit(1))).alias("neg"),
    ]


def score_counts(df: DataFrame, score: str, label: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """(groups, score, pos, neg): label counts per distinct non-null score."""
    rows = df.where(F.col(score).isNotNull() & F.col(label).isin(0, 1))
    return rows.groupBy(*group_cols, F.col(score).alias("score")).agg(*_label_counts(F.col(label)))


def cumulative_counts(counts: DataFrame, group_cols: Sequence[str], num_buckets: int = 256) -> DataFrame:
    """Add ``tp`` and ``fp``: the group's positives and negatives with at least this score.

    ``counts`` is read several times and should be a stored table.  Buckets are
    approximate quantiles of the distinct scores of each group.
    """
    g = list(group_cols)
    bucketed = quantile_buckets(counts, g, "score", num_buckets)
    cum = running_totals(bucketed, g, "_qb", [F.col("score").desc()], ["pos", "neg"], descending_buckets=True)
    return cum.withColumnsRenamed({"cum_pos": "tp", "cum_neg": "fp"}).drop("_qb")


def _class_totals(counts: DataFrame, group_cols: Sequence[str], fail: bool) -> DataFrame:
    """Positives ``P`` and negatives ``N`` of the groups that have both.

    With ``fail``, a group with one class only, or no group at all, raises.
    """
    totals = written(counts.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")), "class-totals")
    both = (F.col("P") > 0) & (F.col("N") > 0)
    if fail and (totals.isEmpty() or not totals.where(~both).isEmpty()):
        raise ValueError("ROC analysis needs both classes among the scored rows")
    return totals.where(both)


def _ranked_scores(df: DataFrame, score: str, label: str, g: list[str], fail: bool) -> tuple[DataFrame, DataFrame]:
    """Cumulative counts at every distinct score with ``P`` and ``N``, and the class totals.

    The counts are written once.  All joins use columns of that stored table, so
    that the group column of ungrouped data is a real join key and not a constant,
    which Spark would drop from the condition.
    """
    counts = written(score_counts(df, score, label, g), "score-counts")
    totals = _class_totals(counts, g, fail)
    return join_dimension(cumulative_counts(counts, g), totals, g, "inner"), totals


def cutoff_counts(
    df: DataFrame,
    score: str,
    label: str,
    group_cols: Sequence[str] = (),
    fail_on_one_class: bool = True,
) -> DataFrame:
    """TP, FP, TN, FN at every distinct score, plus a leading +Infinity cutoff.

    A row is predicted positive when its score is at least the cutoff, so tied
    scores share a row.  Groups with a single class fail the job, or with
    ``fail_on_one_class=False`` are left out.
    """
    df, g = _groups(df, group_cols)
    ranked, totals = _ranked_scores(df, score, label, g, fail_on_one_class)
    none = F.lit(0).cast("bigint")
    top = totals.select(*g, F.lit(float("inf")).alias("score"), none.alias("tp"), none.alias("fp"), "P", "N")
    out = ranked.select(*top.columns).unionByName(top).select(
        *g, F.col("score").alias("cutoff"), "tp", "fp", (F.col("N") - F.col("fp")).alias("tn"), (F.col("P") - F.col("tp")).alias("fn")
    )
    return out.drop(_ONE_GROUP) if not group_cols else out


def with_rates(counts: DataFrame) -> DataFrame:
    """Add ``tpr = tp / (tp + fn)`` and ``fpr = fp / (fp + tn)``."""
    return counts.withColumns(
        {"tpr": F.col("tp") / (F.col("tp") + F.col("fn")), "fpr": F.col("fp") / (F.col("fp") + F.col("tn"))}
    )


def roc_curve(df: DataFrame, score: str, label: str, group_cols: Sequence[str] = (), fail_on_one_class: bool = True) -> DataFrame:
    """True- and false-positive rates at every distinct score, from (0,0) to (1,1)."""
    return with_rates(cutoff_counts(df, score, label, group_cols, fail_on_one_class))


def counts_at_cutoffs(
    df: DataFrame,
    score: str,
    label: str,
    cutoffs: Sequence[float],
    group_cols: Sequence[str] = (),
    fail_on_one_class: bool = True,
) -> DataFrame:
    """Exact TP/FP/TN/FN at given cutoffs (score >= cutoff is positive).

    Each row is counted once, at the number of cutoffs its score reaches;
    the per-(group, count) table has at most ``len(cutoffs) + 1`` rows per
    group, and is expanded to cumulative counts per cutoff.
    """
    df, g = _groups(df, group_cols)
    cuts = sorted(float(c) for c in cutoffs)
    cut_arr = F.array(*[F.lit(c) for c in cuts])
    rows = df.where(F.col(score).isNotNull() & F.col(label).isin(0, 1)).select(*g, label, score, cut_arr.alias("_cuts"))
    reached = count_at_or_below(rows, "_cuts", score, "_j", len(cuts)).select(*g, F.col(label).alias("_y"), "_j")
    per_j = written(reached.groupBy(*g, "_j").agg(*_label_counts(F.col("_y"))), "cutoff-counts")
    ok = _class_totals(per_j, g, fail_on_one_class)
    # a row reaching j cutoffs is positive at cutoffs 1..j
    spread = per_j.select(*g, "pos", "neg", F.explode(F.sequence(F.lit(1), F.greatest(F.col("_j"), F.lit(1)))).alias("_k"), "_j")
    spread = spread.where(F.col("_k") <= F.col("_j"))
    at_k = spread.groupBy(*g, "_k").agg(F.sum("pos").alias("tp"), F.sum("neg").alias("fp"))
    grid = ok.select(*g, "P", "N", F.posexplode(cut_arr).alias("_i", "cutoff")).withColumn("_k", F.col("_i") + 1)
    out = grid.join(at_k, on=[*g, "_k"], how="left").select(
        *g,
        "cutoff",
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
        F.coalesce("fp", F.lit(0)).cast("bigint").alias("fp"),
        (F.col("N") - F.coalesce("fp", F.lit(0))).cast("bigint").alias("tn"),
        (F.col("P") - F.coalesce("tp", F.lit(0))).cast("bigint").alias("fn"),
    )
    return out.drop(_ONE_GROUP) if not group_cols else out


DECILE_CUTOFFS = tuple(k / 10 for k in range(11))


def roc_at_cutoffs(df: DataFrame, score: str, label: str, cutoffs: Sequence[float] = DECILE_CUTOFFS,
                   group_cols: Sequence[str] = (), fail_on_one_class: bool = True) -> DataFrame:
    """Rates at fixed cutoffs and ``tpr - fpr``, the height above the chance line."""
    rated = with_rates(counts_at_cutoffs(df, score, label, cutoffs, group_cols, fail_on_one_class))
    return rated.withColumn("tpr_minus_fpr", F.col("tpr") - F.col("fpr"))


def exact_auc(df: DataFrame, score: str, label: str, group_cols: Sequence[str] = (), fail_on_one_class: bool = True) -> DataFrame:
    """(groups, positives, negatives, auc): exact area under the ROC curve.

    The share of (positive, negative) pairs where the positive scores higher,
    a tie counting one half: sum over distinct scores s of
    ``pos(s) * (2 * negatives_below(s) + neg(s)) / (2 P N)``, in exact
    decimal arithmetic.
    """
    df, g = _groups(df, group_cols)
    ranked, _ = _ranked_scores(df, score, label, g, fail_on_one_class)
    below = F.col("N") - F.col("fp")
    term = F.col("pos").cast("decimal(38,0)") * (F.lit(2) * below + F.col("neg")).cast("decimal(38,0)")
    ok = ranked.groupBy(*g, "P", "N").agg(F.sum(term).alias("_twice"))
    out = ok.select(
        *g,
        F.col("P").cast("bigint").alias("positives"),
        F.col("N").cast("bigint").alias("negatives"),
        (F.col("_twice").cast("double") / (F.lit(2.0) * F.col("P").cast("double") * F.col("N").cast("double"))).alias("auc"),
    )
    return out.drop(_ONE_GROUP) if not group_cols else out


def auc_differences(pairs: DataFrame, score_a: str, score_b: str, label: str, group_cols: Sequence[str], normal: float = 1.959964) -> DataFrame:
    """Per group: AUC of two scores on the same rows, their difference and its 95% confidence interval.

    A row's placement is the share of rows of the other class that a score puts on the right
    side of it, ties counting one half.  The AUC is their mean, and since both scores see the
    same rows, the spread of the placements' differences gives the standard error (DeLong).
    Placements come from one cumulative count over the distinct scores, not from pairs of rows.
    """
    g = [*group_cols, "_side"]
    sides = F.explode(F.array(*[F.struct(F.lit(side).alias("_side"), F.col(c).alias("_score")) for side, c in (("a", score_a), ("b", score_b))]))
    rows = pairs.select(*group_cols, label, sides.alias("_s")).select(*group_cols, label, "_s.*")
    ranked, _ = _ranked_scores(rows, "_score", label, g, fail=False)
    of_positive = (F.col("N") - F.col("fp") + F.col("neg") / 2) / F.col("N")
    of_negative = (F.col("tp") - F.col("pos") / 2) / F.col("P")
    placed = written(ranked.select(*g, "score", "P", "N", of_positive.alias("_1"), of_negative.alias("_0")), "placements")
    for side, c in (("a", score_a), ("b", score_b)):
        own = placed.where(F.col("_side") == side).select(*group_cols, F.col("score").alias(c), F.struct("P", "N", "_1", "_0").alias(f"_{side}"))
        pairs = pairs.join(own, [*group_cols, c])
    place = lambda side: F.when(F.col(label) == 1, F.col(f"_{side}._1")).otherwise(F.col(f"_{side}._0"))
    pairs = pairs.select(*group_cols, label, F.col("_a.P").alias("positives"), F.col("_a.N").alias("negatives"), place("a").alias("_pa"), place("b").alias("_pb"))
    of_class = lambda value, cls: F.when(F.col(label) == cls, value)
    difference = F.col("_pa") - F.col("_pb")
    found = pairs.groupBy(*group_cols, "positives", "negatives").agg(
        F.avg(of_class(F.col("_pa"), 1)).alias("auc_a"), F.avg(of_class(F.col("_pb"), 1)).alias("auc_b"),
        F.sqrt(F.var_samp(of_class(difference, 1)) / F.col("positives") + F.var_samp(of_class(difference, 0)) / F.col("negatives")).alias("standard_error"),
    )
    difference = F.col("auc_a") - F.col("auc_b")
    reach = F.col("standard_error") * normal
    return found.select(
        *group_cols, "positives", "negatives", "auc_a", "auc_b", difference.alias("difference"), "standard_error",
        (difference - reach).alias("low"), (difference + reach).alias("high"),
    )


def binned_auc(df: DataFrame, score: str, label: str, group_cols: Sequence[str] = (), num_bins: int = 1000,
               accuracy: int = 10_000, fail_on_one_class: bool = False) -> DataFrame:
    """Approximate AUC from score quantile bins, for very large score logs.

    Pairs in different bins are ordered exactly; pairs inside one bin count
    one half, which is exact for tied scores.  The error is at most the sum
    over bins with distinct scores of ``pos_b * neg_b / (2 P N)``, small when
    each bin holds a small share of the rows.  Costs one sketch pass and one
    aggregation to at most ``num_bins`` rows per group.
    """
    df, g = _groups(df, group_cols)
    rows = df.where(F.col(score).isNotNull() & F.col(label).isin(0, 1)).select(*g, score, label)
    binned = quantile_buckets(rows, g, score, num_bins, accuracy)
    per_bin = written(binned.groupBy(*g, "_qb").agg(*_label_counts(F.col(label))), "bin-counts")
    cum = running_totals(per_bin, g, "_qb", [F.col("_qb").asc()], ["neg"])
    totals = _class_totals(per_bin, g, fail_on_one_class)
    below = F.col("cum_neg") - F.col("neg")
    term = F.col("pos").cast("decimal(38,0)") * (F.lit(2) * below + F.col("neg")).cast("decimal(38,0)")
    ok = cum.groupBy(*g).agg(F.sum(term).alias("_twice")).join(totals, on=g)
    out = ok.select(
        *g,
        F.col("P").cast("bigint").alias("positives"),
        F.col("N").cast("bigint").alias("negatives"),
        (F.col("_twice").cast("double") / (F.lit(2.0) * F.col("P").cast("double") * F.col("N").cast("double"))).alias("auc"),
    )
    return out.drop(_ONE_GROUP) if not group_cols else out


def quantile_cutoff_counts(df: DataFrame, score: str, label: str, group_cols: Sequence[str], num_quantiles: int = 100,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate ROC: exact counts at ``num_quantiles`` approximate score quantiles.

    Per group, cutoff ``q = k / num_quantiles`` is a sketch quantile of the
    scores (rank error ``1 / accuracy``); counts at those cutoffs are exact.
    """
    g = list(group_cols)
    rows = df.where(F.col(score).isNotNull() & F.col(label).isin(0, 1))
    probs = [k / num_quantiles for k in range(1, num_quantiles + 1)]
    sketch = rows.groupBy(*g).agg(F.percentile_approx(score, probs, accuracy).alias("_cuts"))
    sketch = written(sketch, "quantile-cutoffs")
    joined = join_dimension(rows.select(*g, label, score), sketch, g, "inner", BOUNDS_MAX_GROUPS)
    reached = count_at_or_below(joined, "_cuts", score, "_j", num_quantiles).select(*g, F.col(label).alias("_y"), "_j")
    per_j = written(reached.groupBy(*g, "_j").agg(*_label_counts(F.col("_y"))), "cutoff-counts")
    ok = _class_totals(per_j, g, fail=False).join(sketch, on=g)
    spread = per_j.select(*g, "pos", "neg", "_j", F.explode(F.sequence(F.lit(1), F.greatest(F.col("_j"), F.lit(1)))).alias("_k"))
    at_k = spread.where(F.col("_k") <= F.col("_j")).groupBy(*g, "_k").agg(F.sum("pos").alias("tp"), F.sum("neg").alias("fp"))
    grid = ok.select(*g, "P", "N", F.posexplode("_cuts").alias("_i", "cutoff")).withColumn("_k", F.col("_i") + 1)
    # the k-th cutoff is reached by rows whose count of cutoffs <= score is at
    # least the number of cutoffs <= that cutoff, which for sorted cutoffs
    # with ties is the last index holding the same value
    last_same = grid.groupBy(*g, "cutoff").agg(F.max("_k").alias("_kk"))
    grid = grid.join(last_same, on=[*g, "cutoff"])
    out = grid.join(at_k.withColumnRenamed("_k", "_kk"), on=[*g, "_kk"], how="left").select(
        *g,
        (F.col("_k") / F.lit(float(num_quantiles))).alias("q"),
        "cutoff",
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
        F.coalesce("fp", F.lit(0)).cast("bigint").alias("fp"),
        (F.col("N") - F.coalesce("fp", F.lit(0))).cast("bigint").alias("tn"),
        (F.col("P") - F.coalesce("tp", F.lit(0))).cast("bigint").alias("fn"),
    )
    return out


def compare_models(df: DataFrame, actual: str, predictions: Sequence[str], count_name: str = "n") -> DataFrame:
    """Per actual class: row count and each model's predicted positives.

    Class 0 shows false positives, class 1 true positives.  A null prediction
    makes that class's sum null, as an unknown count is not a count.
    """
    aggs = [F.count(F.lit(1)).alias(count_name)]
    for p in predictions:
        total = F.sum(F.col(p)).cast("bigint")
        aggs.append(F.when(F.count(F.col(p)) == F.count(F.lit(1)), total).alias(p))
    return df.groupBy(actual).agg(*aggs).orderBy(actual)

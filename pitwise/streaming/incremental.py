"""Incremental maintenance of the feature table from landed batches of records.

Records arrive in batches of consecutive ``ingested_at`` ranges.  Each batch
is reduced to the latest record per call within it, turned into feature rows
(or deletions for bad records, which also go to a per-batch quarantine), and
upserted under its batch id into a :class:`KeyedTable`.  A commit record
with the batch's bounds is written last; on a restart, committed batches are
skipped, and a half-written batch is simply written again.  The table after
all batches equals a full rebuild, whatever the bounds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwise.operators.columns import drop_outcomes
from pitwise.operators.records import latest_per_key
from pitwise.plans import call_features as cf
from pitwise.session import path_exists
from pitwise.streaming.call_streams import FEATURE_PAYLOAD, feature_changes
from pitwise.streaming.keyed_table import KeyedTable

# Batch bounds are kept as Unix microseconds, so no time zone is involved.
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("low_us", T.LongType()),
        T.StructField("high_us", T.LongType()),
    ]
)
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _to_us(t: dt.datetime | None) -> int | None:
    if t is None:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return (t - _EPOCH) // dt.timedelta(microseconds=1)


def _from_us(us: int | None) -> dt.datetime | None:
    return None if us is None else _EPOCH + dt.timedelta(microseconds=us)


class IncrementalFeatureTable:
    """Feature table under ``path`` merged batch by batch, with a commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table = KeyedTable(spark, f"{self.path}/features", cf.KEY, FEATURE_PAYLOAD, T.TimestampType())

    def commits(self) -> list[tuple[int, dt.datetime | None, dt.datetime]]:
        """Committed (batch id, low, high) in batch order; small, one row per batch."""
        folder = f"{self.path}/_commits"
        if not path_exists(self.spark, folder):
            return []
        rows = self.spark.read.schema(COMMIT_SCHEMA).json(folder).collect()
        return sorted((r.batch_id, _from_us(r.low_us), _from_us(r.high_us)) for r in rows)

    def last_committed(self) -> dt.datetime | None:
        """The ``ingested_at`` up to which every record has been merged."""
        done = self.commits()
        return done[-1][2] if done else None

    def merge_batch(self, records: DataFrame, batch_id: int, low: dt.datetime | None, high: dt.datetime) -> bool:
        """Merge records with ``low < ingested_at <= high``; False if already committed."""
        if any(b == batch_id for b, _, _ in self.commits()):
            return False
        # plain column-to-literal comparisons reach the Parquet scan as pushed filters
        in_range = F.col(cf.VERSION) <= F.lit(_from_us(_to_us(high)))
        if low is not None:
            in_range = in_range & (F.col(cf.VERSION) > F.lit(_from_us(_to_us(low))))
        batch = drop_outcomes(records).select(*cf.FEATURE_INPUTS).where(in_range)
        rows, quarantine = feature_changes(latest_per_key(batch, cf.KEY, cf.VERSION))
        self.table.maybe_compact(batch_id)
        self.table.write_batch(rows, batch_id)
        quarantine.write.mode("overwrite").parquet(f"{self.path}/quarantine/batch={batch_id:012d}")
        commit = self.spark.createDataFrame([(batch_id, _to_us(low), _to_us(high))], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("overwrite").json(f"{self.path}/_commits/batch={batch_id:012d}")
        return True

    def run(self, records: DataFrame, bounds: Sequence[dt.datetime], stop_after: int | None = None) -> int:
        """Merge the ranges between ``bounds`` in order, resuming after the last commit.

        The first range starts where the last commit ended (open below if there is
        none), whatever bounds earlier runs had; bounds up to there are skipped.
        Returns the number of batches merged in this call; ``stop_after`` stops
        early, as an interrupted run would.
        """
        done = self.commits()
        next_id, low = (done[-1][0] + 1, done[-1][2]) if done else (0, None)
        merged = 0
        for high in sorted(bounds):
            if low is not None and _to_us(high) <= _to_us(low):
                continue
            if stop_after is not None and merged >= stop_after:
                break
            self.merge_batch(records, next_id, low, high)
            next_id, low, merged = next_id + 1, high, merged + 1
        return merged

    def current(self) -> DataFrame:
        return self.table.current()


def landing_bounds(records: DataFrame, batches: int) -> list[dt.datetime]:
    """Upper ``ingested_at`` bounds of ``batches`` consecutive ranges covering all records.

    Approximate quantiles of the landing times (a few values reach the
    driver); the last bound is the latest landing time, so nothing is left out.
    """
    secs = F.unix_micros(F.col(cf.VERSION))
    probs = [k / batches for k in range(1, batches)]
    row = records.agg(F.percentile_approx(secs, probs, 10_000).alias("q"), F.max(secs).alias("m")).first()
    if row is None or row["m"] is None:
        return []
    edges = sorted(set([*(row["q"] or []), row["m"]]))
    return [_from_us(int(e)) for e in edges]

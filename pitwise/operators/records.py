"""Record versions: pick the current record of a key, compare first and current.

Exports deliver a key more than once (exact re-deliveries and corrected
versions with a later landing time).  The current record is the one with the
latest version column.  Each operator is one shuffle on the key with a
map-side reduction before it (a partial top-1 for the latest record, partial
aggregation for the first/latest pair); a key holds only a few versions, so no
task ever sees a large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``, columns unchanged.

    Rows equal in key and version must be identical (exact repeats), so which
    of them is kept does not matter.  Output column order equals the input's.
    """
    keys = [key] if isinstance(key, str) else list(key)
    # A row_number filter of 1 is planned as a partial top-1 per key before the
    # shuffle and a final one after it, so repeats never cross the network.
    order = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(order)).where(F.col("_version_rank") == 1).drop("_version_rank")


def distinct_on(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key where rows equal in ``key`` are identical copies."""
    return df.dropDuplicates(list(key))


def first_and_latest(df: DataFrame, key: str, version: str, value: str) -> DataFrame:
    """Per key with two or more distinct versions: value at the first and latest.

    Columns: key, ``first_<value>``, ``current_<value>``, ``first_<version>``,
    ``current_<version>``.
    """
    return (
        df.groupBy(key)
        .agg(
            F.min_by(F.col(value), F.col(version)).alias(f"first_{value}"),
            F.max_by(F.col(value), F.col(version)).alias(f"current_{value}"),
            F.min(version).alias(f"first_{version}"),
            F.max(version).alias(f"current_{version}"),
        )
        .where(F.col(f"first_{version}") < F.col(f"current_{version}"))
    )

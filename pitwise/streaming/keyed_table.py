"""A keyed table maintained by upserts, stored as one Parquet folder per batch.

Each batch writes rows ``(key, _version, _deleted, payload...)`` to its own
folder ``batch=<id>``; writing a batch again overwrites exactly that folder,
so a retried or re-run batch changes nothing.  Reading resolves every key to
its row with the greatest version, and drops keys whose winning row is a
deletion.  Because the winner is decided by version and not by arrival, rows
may land in any order: an older row arriving late never replaces a newer one.

Reads are one aggregation on the key (combined map-side).  :meth:`compact`
folds all batches up to a given id into a snapshot of winning rows; readers
then take the latest snapshot plus only the batch folders after it (pruned on
the ``batch`` partition column), so read cost follows the live keys and the
recent batches, not the whole history.  Compaction must lag the batch being
written, so a replayed batch still sees the rows before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwise.session import path_exists


class KeyedTable:
    """Upsert-by-key table under ``path`` with a version column of any ordered type."""

    def __init__(self, spark: SparkSession, path: str, key: str, payload: T.StructType, version_type: T.DataType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.payload = payload
        self.version_type = version_type

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField(self.key, T.LongType()), T.StructField("_version", self.version_type),
                  T.StructField("_deleted", T.BooleanType())]
        return T.StructType(fields + [f for f in self.payload.fields if f.name != self.key])

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Store one batch of versioned rows; rewriting a batch id replaces it."""
        self._conform(rows).write.mode("overwrite").parquet(f"{self.path}/parts/batch={batch_id:012d}")

    def has_batches(self) -> bool:
        """True once any batch has been written."""
        return path_exists(self.spark, f"{self.path}/parts")

    def latest_snapshot(self) -> int | None:
        """Id of the last batch folded into a complete snapshot, if any."""
        folder = f"{self.path}/snapshots"
        if not path_exists(self.spark, folder):
            return None
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(folder)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        done = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(int(name.split("=", 1)[1]))
        return max(done) if done else None

    def _all_rows(self) -> DataFrame:
        parts = f"{self.path}/parts"
        names = self.schema.fieldNames()
        snap = self.latest_snapshot()
        rows = self.spark.createDataFrame([], self.schema)
        if snap is not None:
            rows = self.spark.read.schema(self.schema).parquet(f"{self.path}/snapshots/upto={snap:012d}").select(*names)
        if path_exists(self.spark, parts):
            recent = self.spark.read.parquet(parts)
            if snap is not None:
                recent = recent.where(F.col("batch") > F.lit(snap))
            rows = rows.unionByName(recent.select(*names))
        return rows

    def current(self, before_version=None, keys: DataFrame | None = None) -> DataFrame:
        """One row per live key: the payload of its greatest-version row.

        With ``before_version`` only rows of smaller versions count: the table
        as it stood before that version was written.  With ``keys`` (a
        one-column DataFrame of keys) only those keys are resolved; the
        semi-join runs before the aggregation, so only their rows shuffle.
        """
        rows = self._all_rows()
        if before_version is not None:
            rows = rows.where(F.col("_version") < F.lit(before_version))
        if keys is not None:
            rows = rows.join(keys.select(F.col(keys.columns[0]).alias(self.key)).distinct(), on=self.key, how="left_semi")
        others = [c for c in self.schema.fieldNames() if c not in (self.key, "_version")]
        latest = rows.groupBy(self.key).agg(F.max_by(F.struct(*others), F.col("_version")).alias("_r"))
        live = latest.where(~F.col("_r._deleted"))
        return live.select(self.key, *[F.col(f"_r.{f.name}").alias(f.name) for f in self.payload.fields if f.name != self.key])

    def compact(self, upto: int) -> None:
        """Fold every batch with id <= ``upto`` into one snapshot of winning rows.

        Deleted keys stay in the snapshot as deletions, so a later reader
        still resolves them correctly; batch folders are left in place.
        """
        snap = self.latest_snapshot()
        if snap is not None and snap >= upto:
            return
        rows = self._all_rows_upto(upto)
        others = [c for c in self.schema.fieldNames() if c not in (self.key, "_version")]
        latest = rows.groupBy(self.key).agg(F.max_by(F.struct("_version", *others), F.col("_version")).alias("_r"))
        flat = latest.select(self.key, *[F.col(f"_r.{c}").alias(c) for c in ["_version", *others]])
        self._conform(flat).write.mode("overwrite").parquet(f"{self.path}/snapshots/upto={upto:012d}")

    def _all_rows_upto(self, upto: int) -> DataFrame:
        names = self.schema.fieldNames()
        snap = self.latest_snapshot()
        rows = self.spark.createDataFrame([], self.schema)
        if snap is not None:
            rows = self.spark.read.schema(self.schema).parquet(f"{self.path}/snapshots/upto={snap:012d}").select(*names)
        recent = self.spark.read.parquet(f"{self.path}/parts").where(F.col("batch") <= F.lit(upto))
        if snap is not None:
            recent = recent.where(F.col("batch") > F.lit(snap))
        return rows.unionByName(recent.select(*names))

    def maybe_compact(self, batch_id: int, every: int = 50) -> None:
        """Compact up to the previous batch once every ``every`` batches."""
        if batch_id > 0 and batch_id % every == 0:
            self.compact(batch_id - 1)

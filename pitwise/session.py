"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library expects; applied by ``build_session`` and
# suggested for cluster deployments (AQE re-plans joins and coalesces small
# shuffles at run time; the skew-join rule splits hot keys of a shuffle join).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs write their tables, models and stream state.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder set
    on the running context).  Only a session whose tasks all run in this process
    gets a scratch folder of its own where neither is set; on a cluster that is an
    error, since executors do not see the driver's folders.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="pitwise-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on the file system that holds it."""
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Short digest of the files under ``paths`` (name, size, modification time).

    Artifacts derived from an input are stored under this digest, so a changed
    input never reuses a stale model or table.
    """
    parts = []
    for path in paths:
        fs, jpath = _hadoop_fs(spark, path)
        if not fs.exists(jpath):
            parts.append(f"{path}:missing")
            continue
        it = fs.listFiles(jpath, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:16]


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the working root for one run of ``job``."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the working root and read it back.

    Every later use sees the same rows, also when they rest on a sketch that a
    second computation would give differently, and lost executors cost no
    recomputation of what came before.
    """
    path = run_folder(df.sparkSession, f"steps/{step}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

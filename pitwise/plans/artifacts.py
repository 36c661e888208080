"""Stored intermediate tables and models under the shared working folder.

Jobs write what later jobs reuse (the feature table, the split, fitted models)
under ``<spark.checkpoint.dir>/<kind>/<name>/<key>``, where the key digests the
input files and the parameters.  Writing cuts the lineage, so a lost executor
recomputes only from the stored table, and a scoring job loads the fitted model
instead of refitting it.  A changed input gets a new key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pitwise import __version__
from pitwise.session import input_fingerprint, path_exists, work_root

# Layout version of stored tables and models; bumped whenever what a job
# stores changes, so artifacts written by other code are never read back.
ARTIFACT_LAYOUT = 4


def artifact_path(spark: SparkSession, kind: str, name: str, inputs: Sequence[str], params: str = "") -> str:
    """Folder of one artifact, keyed by its input files and parameters."""
    key = f"{__version__}|{ARTIFACT_LAYOUT}|{input_fingerprint(spark, *inputs)}|{params}"
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{work_root(spark)}/{kind}/{name}/{digest}"


def stored_table(
    spark: SparkSession,
    name: str,
    inputs: Sequence[str],
    build: Callable[[], DataFrame],
    params: str = "",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read the stored table ``name`` for these inputs, building and writing it once."""
    path = artifact_path(spark, "tables", name, inputs, params)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.parquet(path)


def stored_model(spark: SparkSession, name: str, inputs: Sequence[str], fit: Callable[[], object], load: Callable[[str], object], params: str = ""):
    """Load the saved model ``name`` for these inputs, fitting and saving it once.

    ``fit`` returns an object with ``write().overwrite().save(path)``; ``load``
    reads it back from a path.
    """
    path = artifact_path(spark, "models", name, inputs, params)
    if not path_exists(spark, f"{path}/_COMPLETE"):
        model = fit()
        model.write().overwrite().save(path)
        spark.createDataFrame([(name,)], "model string").write.mode("overwrite").json(f"{path}/_COMPLETE")
    return load(path)

"""Streaming and incremental jobs: each takes a session and the tables' folder.

Each job has one folder for each source and its settings, under the shared working folder.
A job that runs again goes on where it stopped, reads only what has landed since, and
returns the resulting table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pitwise import __version__
from pitwise.plans.modelling import logistic_model, logistic_path
from pitwise.session import work_root
from pitwise.sources import MODEL_SCORES_SCHEMA, SUPPORT_CALLS_SCHEMA, load_support_calls, stream_table
from pitwise.streaming.call_streams import StreamingFeatureTable, StreamingScores
from pitwise.streaming.incremental import IncrementalFeatureTable, landing_bounds
from pitwise.streaming.monitor import ModelMonitor
from pitwise.streaming.outcomes import ScoreOutcomes


def job_folder(spark: SparkSession, job: str, base: str, settings: str = "") -> str:
    """Where ``job`` keeps its progress and results for the tables in ``base``."""
    digest = hashlib.sha1(f"{__version__}|{base.rstrip('/')}|{settings}".encode()).hexdigest()[:16]
    return f"{work_root(spark)}/{job}/{digest}"


def _landing(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table as a stream of its files; it may be a single file or a folder to which files are added."""
    schema = {"support_calls": SUPPORT_CALLS_SCHEMA, "model_scores": MODEL_SCORES_SCHEMA}[name]
    return stream_table(spark, f"{base.rstrip('/')}/{name}.parquet*", schema)


def stream_call_features(spark: SparkSession, base: str) -> DataFrame:
    """Feature table built by streaming the call records."""
    table = StreamingFeatureTable(spark, job_folder(spark, "stream_call_features", base))
    table.run(_landing(spark, base, "support_calls"))
    return table.current()


def stream_score_calls(spark: SparkSession, base: str) -> DataFrame:
    """Current logistic score per call, kept by streaming the call records; a new model scores all calls anew."""
    model = logistic_model(spark, base)
    scores = StreamingScores(spark, job_folder(spark, "stream_score_calls", base, logistic_path(spark, base)), model)
    scores.run(_landing(spark, base, "support_calls"))
    return scores.current()


def upsert_call_features(spark: SparkSession, base: str, batches: int = 4) -> DataFrame:
    """Feature table merged from consecutive landing-time batches of the records that are new."""
    table = IncrementalFeatureTable(spark, job_folder(spark, "upsert_call_features", base))
    records, done = load_support_calls(spark, base), table.last_committed()
    new = records if done is None else records.where(records.ingested_at > done)
    table.run(records, landing_bounds(new, batches))
    return table.current()


def stream_logged_model_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Comparison table of the logged models, kept current from both streams."""
    monitor = ModelMonitor(spark, job_folder(spark, "stream_logged_model_monitor", base))
    monitor.run(_landing(spark, base, "support_calls"), _landing(spark, base, "model_scores"))
    return monitor.comparison()


def stream_score_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Each logged score with the label that landed within 30 days of it, from both streams."""
    outcomes = ScoreOutcomes(spark, job_folder(spark, "stream_score_outcomes", base))
    outcomes.run(_landing(spark, base, "model_scores"), _landing(spark, base, "support_calls"))
    return outcomes.current()

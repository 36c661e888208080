"""Streaming and incremental builds end equal to the batch build, across restarts."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from pitwise.plans import call_features as cf
from pitwise.plans import logged_scores as ls
from pitwise.sources import load_model_scores, load_support_calls
from pitwise.streaming.call_streams import StreamingFeatureTable, StreamingScores, stream_support_calls
from pitwise.streaming.incremental import IncrementalFeatureTable, landing_bounds
from pitwise.streaming.monitor import ModelMonitor, stream_calls, stream_scores
from tests.helpers import same_rows


def _land(df, folder: str, name: str, part: int) -> None:
    """Write one landed file of ``name`` records into ``folder``."""
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    import glob
    import shutil

    src = glob.glob(f"{tmp}/part-*.parquet")[0]
    shutil.copy(src, f"{folder}/{name}_{part:03d}.parquet")


def _landing_slices(records, parts: int):
    bounds = landing_bounds(records, parts)
    low = None
    for high in bounds:
        landed = F.unix_micros("ingested_at")
        cond = landed <= F.lit(int(high.timestamp() * 1_000_000))
        if low is not None:
            cond = cond & (landed > F.lit(int(low.timestamp() * 1_000_000)))
        yield records.where(cond)
        low = high


def test_stream_features_survive_a_restart(spark, sf0001):
    records = load_support_calls(spark, sf0001)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    slices = list(_landing_slices(records, 3))
    # late-landing records are delivered in landing order; the last slice arrives after a stop
    for i, part in enumerate(slices[:2]):
        _land(part, landing, "support_calls", i)
    table = StreamingFeatureTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    table.run(stream_support_calls(spark, landing, max_files_per_trigger=1))
    _land(slices[2], landing, "support_calls", 2)
    _land(slices[0], landing, "support_calls", 3)  # a repeated delivery changes nothing
    table.run(stream_support_calls(spark, landing, max_files_per_trigger=1))
    want = cf.build_call_features(records).collect()
    ok, a, b = same_rows(table.current().collect(), want)
    assert ok, (a, b)


def test_stream_scores_match_batch_scores(spark, sf0001):
    from pitwise.plans.modelling import logistic_model

    model = logistic_model(spark, sf0001)
    records = load_support_calls(spark, sf0001)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, part in enumerate(_landing_slices(records, 2)):
        _land(part, landing, "support_calls", i)
    scores = StreamingScores(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), model)
    scores.run(stream_support_calls(spark, landing, max_files_per_trigger=1))
    want = cf.build_call_features(records).select("call_id", model.probability().alias("score")).collect()
    ok, a, b = same_rows(scores.current().collect(), want)
    assert ok, (a, b)


def test_incremental_upsert_resumes_and_ignores_reruns(spark, sf0001):
    records = load_support_calls(spark, sf0001)
    bounds = landing_bounds(records, 5)
    table = IncrementalFeatureTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert table.run(records, bounds, stop_after=2) == 2
    assert table.last_committed() == bounds[1]
    assert table.run(records, bounds) == len(bounds) - 2
    assert table.merge_batch(records, 0, None, bounds[0]) is False
    want = cf.build_call_features(records).collect()
    ok, a, b = same_rows(table.current().collect(), want)
    assert ok, (a, b)


def test_incremental_upsert_resumes_with_other_bounds(spark, sf0001):
    records = load_support_calls(spark, sf0001)
    bounds = landing_bounds(records, 4)
    table = IncrementalFeatureTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    table.run(records.where(F.col("ingested_at") <= F.lit(bounds[1])), bounds[:2])
    # new records, cut otherwise: one bound before the last commit, and a range across it
    assert table.run(records, [bounds[0], bounds[3]]) == 1
    ok, a, b = same_rows(table.current().collect(), cf.build_call_features(records).collect())
    assert ok, (a, b)


def test_monitor_streams_end_at_the_batch_comparison(spark, sf0001):
    records = load_support_calls(spark, sf0001)
    scores = load_model_scores(spark, sf0001)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, part in enumerate(_landing_slices(records, 2)):
        _land(part, landing, "support_calls", i)
    _land(scores.where(F.col("call_id") % 2 == 0), landing, "model_scores", 0)
    monitor = ModelMonitor(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    monitor.run(stream_calls(spark, landing), stream_scores(spark, landing))
    _land(scores.where(F.col("call_id") % 2 == 1), landing, "model_scores", 1)
    _land(scores.where(F.col("call_id") % 3 == 0), landing, "model_scores", 2)  # repeated rows
    monitor.run(stream_calls(spark, landing), stream_scores(spark, landing))
    want = ls.model_comparison(scores, records).collect()
    assert [tuple(r) for r in monitor.comparison().collect()] == [tuple(r) for r in want]


def test_keyed_table_compaction_keeps_the_table(spark):
    from pyspark.sql import types as T

    from pitwise.streaming.keyed_table import KeyedTable

    payload = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "k", payload, T.LongType())
    batches = [
        [(1, 10, False, "a"), (2, 10, False, "b")],
        [(1, 20, False, "a2"), (3, 5, False, "c")],
        [(2, 30, True, None), (1, 15, False, "old")],  # a late, older row for key 1 must not win
        [(4, 1, False, "d")],
        [(3, 40, False, "c2"), (2, 35, False, "b3")],
    ]
    schema = "k long, _version long, _deleted boolean, v string"
    for i, rows in enumerate(batches[:4]):
        table.write_batch(spark.createDataFrame(rows, schema), i)
    before = sorted(tuple(r) for r in table.current().collect())
    table.compact(2)
    assert table.latest_snapshot() == 2
    assert sorted(tuple(r) for r in table.current().collect()) == before == [(1, "a2"), (3, "c"), (4, "d")]
    table.write_batch(spark.createDataFrame(batches[4], schema), 4)
    assert sorted(tuple(r) for r in table.current().collect()) == [(1, "a2"), (2, "b3"), (3, "c2"), (4, "d")]


def test_jobs_go_on_with_what_has_landed_since(spark, sf0001, tmp_path):
    from pitwise.streaming import jobs

    base = str(tmp_path)
    records, scores = load_support_calls(spark, sf0001), load_model_scores(spark, sf0001)
    scores.write.parquet(f"{base}/model_scores.parquet")
    first, second = _landing_slices(records, 2)
    first.write.parquet(f"{base}/support_calls.parquet")
    names = ["stream_call_features", "upsert_call_features"]
    early = {name: getattr(jobs, name)(spark, base).count() for name in names}
    monitored = jobs.stream_logged_model_monitor(spark, base).collect()
    second.write.mode("append").parquet(f"{base}/support_calls.parquet")
    want = cf.build_call_features(records).collect()
    for name in names:
        ok, a, b = same_rows(getattr(jobs, name)(spark, base).collect(), want)
        assert ok and early[name] < len(want), (name, a, b)
    comparison = jobs.stream_logged_model_monitor(spark, base).collect()
    assert comparison == ls.model_comparison(scores, records).collect() != monitored
    # the second run merged the new records only
    table = IncrementalFeatureTable(spark, jobs.job_folder(spark, "upsert_call_features", base))
    batches = len(table.commits())
    assert batches == 8
    jobs.upsert_call_features(spark, base)
    assert len(table.commits()) == batches


def test_outcomes_of_scores_across_a_restart(spark, sf0001, duck0001):
    from pitwise.plans.logged_scores_sql import SCORE_OUTCOMES_SQL
    from pitwise.streaming.outcomes import ScoreOutcomes

    records, scores = load_support_calls(spark, sf0001), load_model_scores(spark, sf0001)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    outcomes = ScoreOutcomes(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))

    def read():
        outcomes.run(stream_scores(spark, landing), stream_calls(spark, landing))

    def logged(low: str, high: str):
        return scores.where(f"scored_at >= '{low}' AND scored_at < '{high}'")

    # scores run half a year ahead of the records, then the other way round
    _land(logged("2000-01-01", "2024-09-01"), landing, "model_scores", 0)
    _land(records.where("ingested_at < '2024-03-01'"), landing, "support_calls", 0)
    read()
    _land(records.where("ingested_at >= '2024-03-01'"), landing, "support_calls", 1)
    read()
    _land(logged("2024-09-01", "2100-01-01"), landing, "model_scores", 1)
    read()
    _land(records.limit(50), landing, "support_calls", 2)  # repeated records change nothing
    read()
    ok, a, b = same_rows(outcomes.current().collect(), duck0001.sql(SCORE_OUTCOMES_SQL).fetchall())
    assert ok, (a, b)


def test_outcomes_forget_old_rows_and_keep_none_in_memory(spark):
    from pitwise.streaming.outcomes import ScoreOutcomes

    # made-up calls, one a day, each scored a day before its record landed
    days = spark.range(200).selectExpr("id AS call_id", "timestamp'2024-01-01' + make_dt_interval(CAST(id AS INT)) AS scored_at")
    scores = days.selectExpr("call_id", "'m' AS model_name", "'1' AS model_version", "0.5D AS score", "scored_at")
    landing, path = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    _land(scores, landing, "model_scores", 0)
    _land(days.selectExpr("call_id", "1 AS core_topic", "scored_at + INTERVAL '1' DAY AS ingested_at"), landing, "support_calls", 0)
    outcomes = ScoreOutcomes(spark, path)
    outcomes.run(stream_scores(spark, landing), stream_calls(spark, landing))
    assert outcomes.current().where("core_topic = 1").count() == 200
    assert not list(Path(path).glob("checkpoints/*/state"))
    still_open = spark.read.parquet(f"{path}/open")
    assert 60 <= still_open.count() <= 64 and still_open.agg({"call_id": "min"}).first()[0] >= 168

"""Histories equal reference SQL, also with corrections that move a call and a very busy reservation."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from pitwise.functions.times import from_epoch_seconds, to_epoch_seconds
from pitwise.operators.asof import totals_known
from pitwise.plans import call_history
from pitwise.plans import call_history_sql as hsql
from pitwise.sources import SUPPORT_CALLS_SCHEMA, load_support_calls
from tests.conftest import duck_connection
from tests.helpers import same_rows

JOBS = [(call_history.prior_call_features, hsql.PRIOR_CALL_FEATURES_SQL), (call_history.hotel_history_features, hsql.HOTEL_HISTORY_FEATURES_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=["reservation", "hotel"])
def test_history_equals_reference_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    ok, only_spark, only_sql = same_rows(job(spark, path).collect(), duck_connection(path).sql(sql).fetchall())
    assert ok, (only_spark, only_sql)


def busy_calls(count: int) -> list[tuple]:
    """Made-up records: half are of one reservation, many land early or late and change what they said."""
    rng, rows = random.Random(9), []
    zero = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    for call_id in range(count):
        start = zero + dt.timedelta(minutes=rng.randrange(3000))
        landed = start + dt.timedelta(minutes=rng.choice([-30, 0, 5, 60, 4000]))
        for _ in range(rng.choice([1, 1, 2, 3])):
            text = (start + dt.timedelta(hours=1)).strftime("%Y-%m-%d %H:%M:%S") if rng.random() < 0.9 else "soon"
            row = {
                "call_id": call_id, "hotel_id": rng.choice([1, 1, 2, 3]), "reservation_id": rng.choice([7, 7, 7, 8, 9, None]), "call_start_time": text,
                "checkin": "2024-04-01 12:00:00", "timezone_hotel": "Asia/Tokyo", "cancel_start": 0, "status_request_start": 0,
                "core_topic": rng.choice([0, 1, None]), "ingested_at": landed,
            }
            rows += [tuple(row.get(name) for name in SUPPORT_CALLS_SCHEMA.fieldNames())] * rng.choice([1, 1, 2])
            landed += dt.timedelta(minutes=rng.choice([1, 30, 600]), milliseconds=rng.choice([0, 400]))
            start += dt.timedelta(minutes=rng.choice([0, 0, -90, 45]))
    return rows


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("busy"))
    spark.createDataFrame(busy_calls(600), SUPPORT_CALLS_SCHEMA).write.parquet(f"{folder}/support_calls.parquet")
    return folder


@pytest.mark.parametrize("job,sql", JOBS, ids=["reservation", "hotel"])
def test_corrected_records_count_as_known_then(spark, busy, job, sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW support_calls AS SELECT * FROM '{busy}/support_calls.parquet/*.parquet'")
    got = job(spark, busy).collect()
    ok, only_spark, only_sql = same_rows(got, con.sql(sql).fetchall())
    assert len(got) > 400 and ok, (only_spark, only_sql)


def test_busy_groups_are_counted_like_small_ones(spark, busy):
    versions = call_history.call_versions(load_support_calls(spark, busy)).localCheckpoint()
    asked = call_history.asking_calls(versions).select("call_id", "reservation_id", "start")
    # no group is shared by tasks, only the busiest are, or all are
    known = [totals_known(versions, asked, ["reservation_id"], ["core_topics"], "start", "version_start", most) for most in (10**6, 500, 0)]
    whole, mixed, shared = [sorted(df.collect(), key=lambda r: r.call_id) for df in known]
    assert len(whole) > 400 and whole == mixed == shared


def test_seconds_and_instants_are_inverse(spark):
    rows = spark.createDataFrame([(0,), (1_700_000_000,), (-5,), (None,)], "s long")
    assert all(row.s == row.again for row in rows.select("s", to_epoch_seconds(from_epoch_seconds("s")).alias("again")).collect())

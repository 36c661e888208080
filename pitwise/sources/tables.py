"""Loaders of the call-centre export, the hotel master and the model-score log.

Every table is read with a declared schema, so a drifted file fails at read
time instead of silently changing types, and each loader checks the columns
that later jobs need before any of them runs.  Reads are plain Parquet scans:
Catalyst prunes columns and pushes filters of the calling job into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUPPORT_CALLS_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("hotel_id", T.LongType()),
        T.StructField("reservation_id", T.LongType()),
        T.StructField("call_start_time", T.StringType()),
        T.StructField("reservation_created", T.StringType()),
        T.StructField("reservation_cancelled", T.StringType()),
        T.StructField("ticket_created", T.StringType()),
        T.StructField("checkin", T.StringType()),
        T.StructField("timezone_hotel", T.StringType()),
        T.StructField("call_source", T.StringType()),
        T.StructField("cancel_start", T.IntegerType()),
        T.StructField("status_request_start", T.IntegerType()),
        T.StructField("cancel_complete", T.IntegerType()),
        T.StructField("status_request_complete", T.IntegerType()),
        T.StructField("touches_to_resolve", T.IntegerType()),
        T.StructField("core_topic", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Columns every later job reads; outcome columns ending in "complete" are optional.
SUPPORT_CALLS_REQUIRED = (
    "call_id",
    "call_start_time",
    "reservation_created",
    "reservation_cancelled",
    "ticket_created",
    "checkin",
    "timezone_hotel",
    "call_source",
    "cancel_start",
    "status_request_start",
    "core_topic",
    "touches_to_resolve",
    "ingested_at",
)

HOTELS_SCHEMA = T.StructType(
    [
        T.StructField("hotel_id", T.LongType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("timezone_hotel", T.StringType()),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("chain", T.StringType()),
    ]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)


def _table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _declared_subset(spark: SparkSession, path: str, schema: T.StructType) -> T.StructType:
    """The declared fields that the stored file actually has, in declared order.

    Reading only the footer schema is a metadata operation; it lets a loader
    report a missing column by name instead of returning a column of nulls.
    """
    stored = set(spark.read.parquet(path).columns)
    return T.StructType([f for f in schema.fields if f.name in stored])


def load_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: Iterable[str] = (),
) -> DataFrame:
    """Read a Parquet table with a declared schema and fail on a missing column.

    Columns of ``schema`` that the file lacks are left out of the result unless
    they are ``required``, which raises ``ValueError``.
    """
    present = _declared_subset(spark, path, schema)
    missing = [c for c in required if c not in present.fieldNames()]
    if missing:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
    return spark.read.schema(present).parquet(path)


def load_support_calls(spark: SparkSession, base: str) -> DataFrame:
    """The raw call export, every stored row unchanged, with the declared types."""
    return load_table(spark, _table_path(base, "support_calls"), SUPPORT_CALLS_SCHEMA, SUPPORT_CALLS_REQUIRED)


def load_hotels(spark: SparkSession, base: str) -> DataFrame:
    """The hotel master: one row per hotel with its clean zone name."""
    return load_table(spark, _table_path(base, "hotels"), HOTELS_SCHEMA, ("hotel_id", "timezone_hotel"))


def load_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """The log of scores that deployed models wrote when calls started."""
    return load_table(
        spark,
        _table_path(base, "model_scores"),
        MODEL_SCORES_SCHEMA,
        ("call_id", "model_name", "model_version", "score"),
    )


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream with a declared schema.

    New files landing in ``path`` become new micro-batches; the file source
    records which files it has read in the query's checkpoint.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)

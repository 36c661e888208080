"""Declared schemas and checked loaders of the raw tables."""

from pitwise.sources.tables import (
    HOTELS_SCHEMA,
    MODEL_SCORES_SCHEMA,
    SUPPORT_CALLS_REQUIRED,
    SUPPORT_CALLS_SCHEMA,
    load_hotels,
    load_model_scores,
    load_support_calls,
    load_table,
    stream_table,
)

__all__ = [
    "HOTELS_SCHEMA",
    "MODEL_SCORES_SCHEMA",
    "SUPPORT_CALLS_REQUIRED",
    "SUPPORT_CALLS_SCHEMA",
    "load_hotels",
    "load_model_scores",
    "load_support_calls",
    "load_table",
    "stream_table",
]

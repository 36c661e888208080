"""Streaming and incremental versions of the feature, scoring and monitoring jobs."""

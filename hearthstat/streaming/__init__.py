"""Incremental forms of ingestion and scoring jobs."""

"""Structured Streaming jobs: file ingestion, status upserts and daily delay aggregates."""

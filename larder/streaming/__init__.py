"""Structured Streaming jobs: topic ingestion, the live silver path, incremental
file loads, change-feed apply, stream deduplication and incremental refresh."""

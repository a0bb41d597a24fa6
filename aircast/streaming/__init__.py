"""Structured Streaming jobs: observation board, payload ingest, incremental refresh."""

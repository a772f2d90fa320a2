"""Streaming jobs: incremental ingestion, scoring and refresh from landing files."""

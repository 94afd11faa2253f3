"""Structured Streaming jobs: file ingest, incremental history and the streaming fact."""

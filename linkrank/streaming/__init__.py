"""Structured Streaming jobs: ingest text lines, keep link degrees and log traces current."""

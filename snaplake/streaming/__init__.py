"""Structured Streaming jobs: incremental ingestion and continuously maintained quote tables."""

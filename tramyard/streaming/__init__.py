"""Structured Streaming jobs: continuous ingestion and live monitors."""

"""Structured Streaming jobs: topic ingest, fan-out, linking and stateful views."""

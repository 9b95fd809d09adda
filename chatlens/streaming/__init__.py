"""Structured Streaming jobs: ingest, scoring, running aggregates and retraining."""

"""Structured Streaming jobs: CSV landing ingest, test scoring and hourly card activity."""

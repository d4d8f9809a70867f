"""Structured Streaming ingest of game logs."""

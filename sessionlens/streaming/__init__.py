"""Structured Streaming: exactly-once log ingest, sessionizer and duration report."""

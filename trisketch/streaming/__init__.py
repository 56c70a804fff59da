"""Structured Streaming jobs: ingest item lines, keep a Count Sketch current, monitor frequencies."""

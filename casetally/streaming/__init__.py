"""Structured Streaming jobs: wide counter rows and feed records processed as they land."""

"""Structured Streaming jobs: capture logs and landed-report loads."""

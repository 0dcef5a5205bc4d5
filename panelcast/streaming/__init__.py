"""Structured Streaming jobs that load landed files and API answers as they arrive."""

"""Composed jobs: preprocessing, refreshes, ingest and history maintenance."""

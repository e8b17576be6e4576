"""Structured Streaming jobs: continuous ingest and continuously maintained
window reports."""

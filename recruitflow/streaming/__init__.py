"""Structured Streaming jobs: running metrics, intake and overview snapshots."""

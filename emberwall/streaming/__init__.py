"""Structured Streaming jobs: continuous ingest and rollups with checkpointed state."""

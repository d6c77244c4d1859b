"""Incremental jobs: Structured Streaming layers with checkpoints, stored tables and running KPIs."""

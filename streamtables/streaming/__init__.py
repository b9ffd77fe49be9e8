"""Structured Streaming jobs: incremental runs with checkpoints, state carried into a
changed job, live windowed revenue, and keyed merges of change feeds."""

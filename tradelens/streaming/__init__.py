"""Structured Streaming jobs with idempotent per-batch writes and restartable checkpoints."""

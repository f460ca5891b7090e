"""Structured Streaming jobs. Each checkpoints its progress and handles replayed micro-batches idempotently."""

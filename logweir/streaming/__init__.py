"""Streaming jobs. Each checkpoints its progress and produces the same result after a restart."""

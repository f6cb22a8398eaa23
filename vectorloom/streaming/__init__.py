"""Structured Streaming jobs. Each is idempotent, so a micro-batch can be safely replayed after a crash."""

"""Structured Streaming utilities: triggers, retry-safe micro-batches and incrementally updated tables."""

"""Structured Streaming jobs and the batch-keyed sinks they write to."""

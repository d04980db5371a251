"""Structured Streaming jobs that consume the topic, and helpers to replay a table through them."""

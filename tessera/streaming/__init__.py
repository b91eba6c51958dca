"""Structured Streaming jobs over the item feed and the request log."""

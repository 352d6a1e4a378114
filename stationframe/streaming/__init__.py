"""Structured Streaming jobs that maintain the feed tables as delivered lines arrive."""

"""Structured Streaming jobs. Each takes a stream and a directory for its checkpoint and results."""

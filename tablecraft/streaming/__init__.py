"""Structured Streaming counterparts of the batch table loads."""

"""Incremental processing of the JSON order feed with Structured Streaming."""

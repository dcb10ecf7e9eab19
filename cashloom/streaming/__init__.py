"""Structured Streaming jobs that incrementally update a store as files and rows arrive."""

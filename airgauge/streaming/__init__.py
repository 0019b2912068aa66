"""Structured Streaming jobs that incrementally update their tables as data arrives."""

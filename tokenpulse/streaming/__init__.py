"""Structured Streaming jobs that keep the lake and its derived tables current."""

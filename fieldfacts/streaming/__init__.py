"""Structured Streaming jobs driven by submission notifications."""

"""Structured Streaming versions of the loaders and the event study."""

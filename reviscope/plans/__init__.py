"""Composite jobs: the event-study run, the stored flat table and the query entry points."""

"""Reading, conforming and writing the event-study tables."""

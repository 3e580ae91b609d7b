"""DataFrame -> DataFrame operators of the event study."""

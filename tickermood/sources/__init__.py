"""Data sources and sinks: the feed, listings, dictionaries, topics and output tables."""

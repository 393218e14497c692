"""Data sources and sinks: the feed, input datasets, the bronze lake and published tables."""

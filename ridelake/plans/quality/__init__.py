"""Data quality reports for the feed, the lake and the tables."""

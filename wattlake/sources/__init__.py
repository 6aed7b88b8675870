"""Data sources and sinks: datasets, tables, topics, document directories and scratch storage."""

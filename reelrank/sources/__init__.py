"""Data sources and sinks: files, tables, streams and scratch storage."""

"""Data sources and sinks: table schemas, text and CSV files, stored tables and scratch storage."""

"""I/O for input tables, CSV and JSON files, persisted tables and scratch storage."""

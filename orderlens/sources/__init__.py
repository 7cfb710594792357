"""I/O for CSV exports, raw tables, persisted models and scratch storage."""

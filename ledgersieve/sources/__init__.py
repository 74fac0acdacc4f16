"""I/O for tables, CSV exports, JSON documents and shared scratch space."""

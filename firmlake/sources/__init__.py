"""Data sources: landing tables, JSON dumps, the two search indexes and the report server."""

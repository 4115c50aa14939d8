"""Storage layer: named Parquet tables, atomic multi-table commits, and the shared scratch directory."""

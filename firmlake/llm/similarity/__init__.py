"""Similarity self-join on word shingles: Chosen Path candidate generation followed by exact verification."""

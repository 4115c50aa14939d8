"""Merkle tree manifests for datasets: one root hash over all rows, and a compact inclusion proof for each row."""

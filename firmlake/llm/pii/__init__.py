"""Replace PII and secrets with realistic surrogate values."""

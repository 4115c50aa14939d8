"""Restartable jobs that read their inputs and write tables to an output folder."""

"""Track a job's finished steps alongside its output so that a restart can skip them."""

from __future__ import annotations

from pyspark.sql import SparkSession

from firmlake.storage import files


class ProgressTracker:
    """Tracks progress with one marker file per step: non-empty if the step has finished, otherwise empty or absent."""

    def __init__(self, spark: SparkSession, output: str, job: str):
        self._spark = spark
        self._folder = f"{output}/_progress/{job}"

    def finished(self) -> set[str]:
        """Return the steps whose output is complete."""
        return {
            step
            for step, size in files.list_file_sizes(self._spark, self._folder).items()
            if size
        }

    def mark(self, *steps: str) -> None:
        """Mark ``steps`` as finished."""
        for step in steps:
            files.write_text_file(self._spark, f"{self._folder}/{step}", "finished\n")

    def forget(self, *steps: str) -> None:
        """Reset ``steps`` to unfinished."""
        for step in self.finished().intersection(steps):
            files.write_text_file(self._spark, f"{self._folder}/{step}")

"""Track download versions for tables that are refreshed repeatedly."""

from __future__ import annotations

from itertools import count

from pyspark.sql import SparkSession

from firmlake.storage.progress import ProgressTracker

_FINISHED_MARKER = "finished"


class DownloadVersions:
    """Assigns version numbers to a job's downloads. A run resumes an unfinished version, or else starts a new one."""

    def __init__(self, spark: SparkSession, output: str, job: str):
        self._progress = ProgressTracker(spark, output, job)

    @property
    def is_finished(self) -> bool:
        """Whether the last run finished with every scroll complete."""
        return _FINISHED_MARKER in self._progress.finished()

    def begin(self) -> str:
        """Start a run and return its version number."""
        completion_markers = self._progress.finished()
        self._progress.forget(_FINISHED_MARKER)
        return next(
            version
            for version in map(str, count(1))
            if version not in completion_markers
        )

    def finish(self, version: str) -> None:
        """Mark the version as fully downloaded and saved."""
        self._progress.mark(_FINISHED_MARKER, version)

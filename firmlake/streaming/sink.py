"""Exactly-once streaming writes to a set of tables. Micro-batch N is written as commit N."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firmlake.storage.commits import Indexed, TableSet
from firmlake.storage.scratch import temporary_stages


class StreamingTableSink(ABC):
    """Base sink that stores its tables and checkpoint in ``{output}/{NAME}``. Restarts resume from the checkpoint."""

    NAME: ClassVar[str]
    DECLARED: ClassVar[Mapping[str, Indexed]] = {}

    def __init__(self, spark: SparkSession, output: str):
        self.tables = TableSet(spark, f"{output}/{self.NAME}", self.DECLARED)

    @abstractmethod
    def write(self, batch_df: DataFrame) -> None:
        """Write one micro-batch's changes to the open commit."""

    def deliver(self, batch_df: DataFrame, batch_no: int) -> None:
        """Commit a micro-batch idempotently, skipping a replay of the last committed batch after a restart."""
        tables = self.tables
        if batch_no == tables.commits - 1:
            return
        if batch_no != tables.commits:
            raise RuntimeError(
                f"The stream is at batch {batch_no}, but {tables.folder} has {tables.commits} commits."
            )
        with temporary_stages(tables.spark), tables.commit():
            self.write(batch_df)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or with ``availableNow`` if none is given."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(self.deliver).trigger(**trigger)
        return writer.option(
            "checkpointLocation", f"{self.tables.folder}/_stream"
        ).start()

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all available data, then stop."""
        self.start(stream_df).awaitTermination()
        return self

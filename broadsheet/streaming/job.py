"""Base class for streaming jobs: working directory, checkpointing and trigger modes."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from broadsheet.session import overriding
from broadsheet.sources.folders import HadoopFolder
from broadsheet.sources.tables import BatchId, listing_settings


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `path` and resumes from them."""

    output_mode = "append"
    # Session config overrides that apply only to this stream.
    settings: Mapping[str, object] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Apply streaming transformations to the sources before batches reach `store`."""
        return source_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Write one micro-batch durably. After a failure, it is replayed with the same ID."""

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` ("5 seconds"), or `availableNow` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with overriding(self.spark, self.settings):
            return (
                self.transform(*sources)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.path}/progress")
                .trigger(**trigger)
                .foreachBatch(self._store_batch)
                .start()
            )

    def run(
        self,
        *sources: DataFrame,
        every: str | None = None,
        feed: Callable[[], None] | None = None,
    ) -> None:
        """Start the query and block until it terminates, propagating any failure.

        `feed` refreshes a source. It is called before the query starts, then at interval `every`.
        """
        with overriding(self.spark, listing_settings(self.spark)):
            if feed:
                feed()
            query = self.start(*sources, every=every)
            try:
                while (
                    feed and every and not query.awaitTermination(self._seconds(every))
                ):
                    feed()
                query.awaitTermination()
            finally:
                query.stop()

    def _store_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        query_id = json.loads(
            HadoopFolder(self.spark, f"{self.path}/progress").read("metadata")
        )["id"]
        self.store(batch_df, BatchId(query_id, batch_number))

    def _seconds(self, interval: str) -> float:
        return self.spark.sql(f"SELECT INTERVAL {interval}").first()[0].total_seconds()

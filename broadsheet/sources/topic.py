"""The statistics topic, backed by Kafka (requires Spark's Kafka connector) or recorded files."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from broadsheet.operators.ranking import number_in_order
from broadsheet.session import materialize, materialize_as_parquet
from broadsheet.sources.folders import HadoopFolder
from broadsheet.sources.inputs import SCHEMAS, stream_files
from broadsheet.sources.tables import BatchId

DEFAULT_TOPIC = "info-news"
RECORDS_PER_POLL = 10
# Deduplication key: identifies a record across redeliveries.
RECORD_KEY_COLUMNS = ["partition_no", "msg_offset"]


@dataclass(frozen=True)
class Topic:
    """The Kafka topic `name` on the bootstrap `servers` ("host:port,host:port")."""

    servers: str
    name: str = DEFAULT_TOPIC

    def stream(
        self, spark: SparkSession, records_per_batch: int | None = None
    ) -> DataFrame:
        """Stream records from the earliest offset, using the `topic_messages` schema."""
        options = self.source_options(records_per_batch)
        return normalize_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages_df: DataFrame, batch_id: BatchId) -> None:
        """Publish `key` and `value`. Retried batches are resent, which is safe for running totals."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        messages_df.select("key", "value").write.format("kafka").options(
            **options
        ).save()

    def source_options(self, records_per_batch: int | None = None) -> dict[str, str]:
        """Return the Kafka connector's read options."""
        rate_limit = (
            {"maxOffsetsPerTrigger": str(records_per_batch)}
            if records_per_batch
            else {}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **rate_limit,
        }


class PolledTopic:
    """Replays the Parquet records at `path` to a stream in fixed-size polls.

    A file source reads whole files regardless of record count, so each poll's records are copied to
    `inbox_dir`. The stream reads that directory, which also tracks the consumer position.
    """

    def __init__(self, spark: SparkSession, path: str, inbox_dir: str):
        self.spark = spark
        self.path = path
        self.inbox = inbox_dir
        HadoopFolder(spark, inbox_dir).create()

    def stream(self) -> DataFrame:
        """Stream records as they are polled."""
        return stream_records(self.spark, self.inbox)

    def polls(self, max_records: int = RECORDS_PER_POLL) -> Iterator[int]:
        """Deliver all pending records in polls of up to `max_records`, yielding each poll's size.

        Each record is delivered once, ordered by offset and then partition. Records are sorted and
        materialized up front so that each poll reads only the row groups it needs.
        """
        if max_records < 1:
            raise ValueError("A poll must take at least one record.")
        recorded_df, delivered_df = (
            read_records(self.spark, path) for path in (self.path, self.inbox)
        )
        pending_df = materialize(
            recorded_df.join(delivered_df, RECORD_KEY_COLUMNS, "anti").dropDuplicates(
                RECORD_KEY_COLUMNS
            )
        )
        if not (total := pending_df.count()):
            return
        numbered_df = materialize_as_parquet(
            number_in_order(pending_df, "place", ["msg_offset", "partition_no"])
        )
        for start in range(0, total, max_records):
            poll_df = numbered_df.filter(
                col("place").between(start + 1, start + max_records)
            )
            poll_df.drop("place").write.mode("append").parquet(self.inbox)
            yield min(max_records, total - start)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records currently in the Parquet files at `path`."""
    return spark.read.schema(SCHEMAS["topic_messages"]).parquet(
        path, recursiveFileLookup=True
    )


def stream_records(
    spark: SparkSession, path: str, records_per_batch: int | None = None
) -> DataFrame:
    """Stream records from the Parquet files at `path`, oldest file first.

    Each batch takes as many whole files as fit in `records_per_batch`, estimated from the largest
    existing file. A file that exceeds the limit gets its own batch.
    """
    schema = SCHEMAS["topic_messages"]
    files_per_batch = None
    if records_per_batch:
        records_df = read_records(spark, path)
        max_file_records = (
            records_df.groupBy("_metadata.file_path")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        files_per_batch = max(1, records_per_batch // (max_file_records or 1))
    return stream_files(spark, path, schema, files_per_batch, recursiveFileLookup=True)


def normalize_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the `topic_messages` schema."""
    return kafka_df.selectExpr(
        "offset AS msg_offset",
        "partition AS partition_no",
        "unix_millis(timestamp) AS timestamp_ms",
        "key AS msg_key",
        "value AS msg_value",
    )

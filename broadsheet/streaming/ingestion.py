"""Streaming counts of the files and lines ingested into the bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    length,
    lit,
    max_by,
    size,
    struct,
    to_json,
)

from broadsheet.functions.keys import ARCHIVE_PREFIX, PENDING_PREFIX, is_visible_file
from broadsheet.functions.text import split_lines
from broadsheet.functions.times import hour_start
from broadsheet.plans.landing.inventory import (
    VISIBLE_FILES_SQL,
    create_bucket_from_snapshot,
)
from broadsheet.plans.monitor.messages import TOTALS_COLUMNS, serialize_totals
from broadsheet.session import new_work_dir
from broadsheet.sources.arrivals import FileArrivalLog
from broadsheet.sources.bucket import Bucket
from broadsheet.sources.folders import HadoopFolder
from broadsheet.sources.inputs import SCHEMAS, stream_input
from broadsheet.sources.tables import BatchId, KeyedTable, Table
from broadsheet.sources.topic import DEFAULT_TOPIC, Topic, stream_records
from broadsheet.streaming.job import StreamJob

TOTALS_SCHEMA = ", ".join(f"{name} bigint" for name in TOTALS_COLUMNS)


class MessageLog(Table):
    """A table that emulates a single-partition topic when no broker is available."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SCHEMAS["topic_messages"])

    def publish(self, messages_df: DataFrame, batch_id: BatchId) -> None:
        """Append the batch's single message idempotently."""
        position_exprs = (f"{self.version()} AS msg_offset", "0 AS partition_no")
        content_exprs = (
            "unix_millis(now()) AS timestamp_ms",
            "key AS msg_key",
            "value AS msg_value",
        )
        self.append(messages_df.selectExpr(*position_exprs, *content_exprs), batch_id)

    def stream(
        self, spark: SparkSession, records_per_batch: int | None = None
    ) -> DataFrame:
        """Stream records from the beginning. As with a broker, delivery is at-least-once."""
        HadoopFolder(spark, self.path).create()
        return stream_records(spark, self.path, records_per_batch)

    def last_totals(self) -> DataFrame:
        """Return the latest message with its file and line totals, or zeros if there is none."""
        default_json = to_json(struct(*(lit(0).alias(name) for name in TOTALS_COLUMNS)))
        key = max_by("msg_key", "msg_offset").cast("string")
        value = max_by("msg_value", "msg_offset").cast("string")
        latest_df = self.read().agg(
            key.alias("msg_key"), coalesce(value, default_json).alias("msg_value")
        )
        return latest_df.select(
            "*", inline(array(from_json("msg_value", TOTALS_SCHEMA)))
        )


class CountingJob(StreamJob):
    """A streaming job that publishes running totals of files and lines to `destination`.

    Each path is counted in exactly one batch, even if it is later rewritten or archived. Batch
    counts are therefore additive, and both totals are exact without a cardinality sketch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        destination: Topic | MessageLog | None = None,
    ):
        super().__init__(spark, path)
        self.destination = destination or MessageLog(spark, f"{path}/{DEFAULT_TOPIC}")

    def count(self, files_df: DataFrame, batch_id: BatchId) -> None:
        """Update and publish the running totals. `files_df` has one `line_count` per file."""
        totals_table = Table(
            self.spark, f"{self.path}/totals/{batch_id.stream}", TOTALS_SCHEMA
        )
        counts_df = files_df.selectExpr(
            "least(line_count, 1) AS files_read", "line_count AS lines_read"
        )
        sum_exprs = (f"zeroifnull(sum({name})) AS {name}" for name in TOTALS_COLUMNS)
        totals_table.replace(
            counts_df.unionByName(totals_table.read()).selectExpr(*sum_exprs), batch_id
        )
        self.destination.publish(serialize_totals(totals_table.read()), batch_id)


class IngestionStats(CountingJob):
    """Counts the lines and files in a stream of `object_key` and `body`."""

    def follow(self, bucket: Bucket, every: str | None = None) -> None:
        """Run the job on files arriving under the bucket's landing prefix."""
        arrival_log = FileArrivalLog(bucket, f"{self.path}/arrivals")
        self.run(arrival_log.files(), every=every, feed=arrival_log.poll)

    def transform(self, source_df: DataFrame) -> DataFrame:
        non_null_df = source_df.filter("body IS NOT NULL")
        return non_null_df.select("object_key", split_lines(col("body")).alias("lines"))

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.count(batch_df.select(size("lines").alias("line_count")), batch_id)


class HourlyIngestion(StreamJob):
    """Maintains exact hourly counts of landed files, lines and bytes, including late arrivals."""

    output_mode = "update"
    # State is only one row per hour, and each state partition writes a file in every batch.
    settings = {"spark.sql.shuffle.partitions": 4}

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "hour_start timestamp_ntz, file_count bigint, line_count bigint, byte_count bigint"
        self.hours = KeyedTable(spark, f"{path}/hours", schema, key=["hour_start"])

    def transform(self, source_df: DataFrame) -> DataFrame:
        return (
            source_df.filter(is_visible_file(PENDING_PREFIX, ARCHIVE_PREFIX))
            .groupBy(hour_start("modified_at").alias("hour_start"))
            .agg(
                F.count("*").alias("file_count"),
                F.sum(size(split_lines(col("body")))).alias("line_count"),
                F.sum(length("body")).alias("byte_count"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.hours.upsert(batch_df)


def ingestion_stats_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count files and lines in a copy of the landing prefix and return the last published message."""
    job = IngestionStats(spark, out or new_work_dir(spark, "ingestion-stats"))
    job.follow(create_bucket_from_snapshot(spark, data_dir, PENDING_PREFIX))
    return job.destination.last_totals()


def stream_hourly_ingestion(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Process all available landed files and return the hourly counts."""
    job = HourlyIngestion(spark, out or new_work_dir(spark, "hourly-ingestion"))
    job.run(stream_input(spark, data_dir, "bucket_objects"))
    return job.hours.read()


HOURLY_INGESTION_SQL = f"""
SELECT date_trunc('hour', modified_at) AS hour_start, count(*) AS file_count,
       CAST(sum(line_count) AS BIGINT) AS line_count,
       CAST(sum(octet_length(body)) AS BIGINT) AS byte_count
FROM ({VISIBLE_FILES_SQL}) GROUP BY hour_start
"""

"""Read the raw input tables at `<data_dir>/<name>.parquet`, each a file or a directory of files.

Batch reads fall back to a table written by another job at `<data_dir>/<name>`.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    spark_partition_id,
    to_date,
    unix_date,
)

from broadsheet.session import parallelism
from broadsheet.sources.tables import Table

# The four required text fields of an article.
TEXT_FIELDS = ("title", "origin", "resume", "transcription")
TEXT_FIELDS_SCHEMA = ", ".join(f"{name} string" for name in TEXT_FIELDS)

SCHEMAS = {
    "crawl_starts": "start_id bigint, url string, max_depth int",
    "page_fetches": (
        "fetch_id bigint, url string, host string, fetched_at timestamp_ntz, http_status int,"
        " fetch_error string, content_type string, html string"
    ),
    "pages": "page_id bigint, url string, html string",
    "bucket_objects": "object_key string, modified_at timestamp_ntz, body binary",
    "model_calls": "call_id bigint, file_name string, called_at timestamp_ntz, call_error string",
    "reply_chunks": "call_id bigint, chunk_no int, chunk_text string, received_at timestamp_ntz",
    "news": f"id bigint, {TEXT_FIELDS_SCHEMA}, collected_at timestamp_ntz",
    "news_images": "id bigint, url string, news_id bigint",
    "news_labels": "news_id bigint, picked int, labeled_at timestamp_ntz",
    "newsletter_requests": (
        "request_id bigint, requested_at timestamp_ntz, start_date date, end_date date"
    ),
    "newsletter_issues": (
        "issue_id bigint, request_id bigint, written_at timestamp_ntz, markdown string"
    ),
    "topic_messages": (
        "msg_offset bigint, partition_no int, timestamp_ms bigint, msg_key binary, msg_value binary"
    ),
}

# Limits the data reprocessed after a stream failure and the shuffle size of each micro-batch.
BYTES_PER_BATCH = 256 << 30


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    try:
        return spark.read.schema(SCHEMAS[table_name]).parquet(
            f"{data_dir}/{table_name}.parquet"
        )
    except AnalysisException:
        if (
            fallback_table := Table(
                spark, f"{data_dir}/{table_name}", SCHEMAS[table_name]
            )
        ).exists():
            return fallback_table.read()
        raise


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table for expensive per-row processing; see `repartition_if_skewed`."""
    return repartition_if_skewed(read_input(spark, data_dir, table_name))


def repartition_if_skewed(df: DataFrame) -> DataFrame:
    """Repartition a scan if any partition holds more than twice the average rows per core.

    This happens with small inputs, or when many duplicates compress into a single split.
    Row counts come from the Parquet footers, and balanced inputs are returned without a shuffle.
    """
    num_cores = parallelism(df.sparkSession)
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions >= num_cores / 2:
        partition_counts = df.groupBy(spark_partition_id()).count()
        max_partition_fraction = (
            partition_counts.selectExpr("max(count) / sum(count)").first()[0] or 0
        )
        if max_partition_fraction <= 2 / num_cores:
            return df
    return df.repartition(max(num_cores, num_partitions))


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    return stream_files(
        spark, f"{data_dir}/{table_name}.parquet", SCHEMAS[table_name], files_per_batch
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    **options: bool,
) -> DataFrame:
    """Stream the Parquet file or directory at `path`, passing `options` to Spark's reader."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = spark.readStream.options(
        **rate_limit or {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    # The file source rejects a plain path to a single file, but accepts a glob that matches one.
    path = path.rstrip("/")
    return reader.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]", **options)


def split_by_date_range(
    df: DataFrame, time_col: str, num_ranges: int
) -> Iterator[DataFrame]:
    """Split `df` into up to `num_ranges` consecutive date ranges to backfill in bounded batches.

    The range filters can be pushed down to the scan, so each batch skips files outside its range.
    """

    def start_of_day(epoch_day: int) -> Column:
        return date_from_unix_date(lit(epoch_day)).cast("timestamp_ntz")

    first_day, last_day = df.agg(
        *(unix_date(to_date(agg_fn(time_col))) for agg_fn in (F.min, F.max))
    ).first()
    if first_day is not None:
        step_days = -(-(last_day - first_day + 1) // num_ranges)
        for start in range(first_day, last_day + 1, step_days):
            yield df.filter(
                (df[time_col] >= start_of_day(start))
                & (df[time_col] < start_of_day(start + step_days))
            )

"""Throughput metrics and offset audits, computed per topic partition in offset order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from broadsheet.functions.times import hour_start
from broadsheet.operators.sequences import with_previous
from broadsheet.plans.monitor.messages import (
    MESSAGE_DECODE_SQL,
    TOTALS_COLUMNS,
    decode,
    deduplicate_messages,
)
from broadsheet.sources.inputs import read_input


def _with_previous_record(records: DataFrame, *columns: str) -> DataFrame:
    return with_previous(records, ["partition_no"], ["msg_offset"], columns)


def compute_hourly_throughput(records: DataFrame) -> DataFrame:
    """Compute files and lines added per partition and hour from deltas of the running totals.

    A decrease in the line total indicates a counter reset to zero. The file total is approximate,
    so its negative deltas are kept as is. An hourly sum that overflows 64 bits is null.
    """
    metrics = decode(deduplicate_messages(records)).filter("kind = 'metric'")
    totals = metrics.select("partition_no", "msg_offset", "sent_at", *TOTALS_COLUMNS)
    lagged_totals = _with_previous_record(totals, *TOTALS_COLUMNS)

    def sum_deltas(total_col: str) -> Column:
        previous_total = when(~col("restart"), col("previous")[total_col]).otherwise(0)
        return F.sum(col(total_col).cast("decimal(19,0)") - previous_total).try_cast(
            "bigint"
        )

    return (
        lagged_totals.withColumn("restart", expr("lines_read < previous.lines_read"))
        .groupBy("partition_no", hour_start("sent_at").alias("hour_start"))
        .agg(
            count("*").alias("metrics"),
            count_if("restart").alias("restarts"),
            sum_deltas("files_read").alias("files_added"),
            sum_deltas("lines_read").alias("lines_added"),
        )
    )


def audit_offsets(records: DataFrame) -> DataFrame:
    """Count missing, redelivered, out-of-order (by timestamp) and empty records per partition."""
    is_empty = expr("coalesce(length(msg_value), 0) = 0 AS is_empty")
    delivery_counts = records.groupBy(
        "partition_no", "msg_offset", "timestamp_ms", is_empty
    ).count()
    return (
        _with_previous_record(delivery_counts, "msg_offset", "timestamp_ms")
        .groupBy("partition_no")
        .agg(
            expr("count(*) AS records"),
            expr("sum(count - 1) AS redelivered"),
            expr("min(msg_offset) AS first_offset"),
            expr("max(msg_offset) AS last_offset"),
            expr("count_if(msg_offset - 1 > previous.msg_offset) AS gaps"),
            expr("max(msg_offset) - min(msg_offset) - count(*) + 1 AS missing"),
            expr("count_if(timestamp_ms < previous.timestamp_ms) AS backward_times"),
            expr("count_if(is_empty) AS empty_values"),
        )
    )


def ingestion_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files and lines ingested per hour by each counting job."""
    return compute_hourly_throughput(read_input(spark, data_dir, "topic_messages"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the statistics topic for missing, redelivered and out-of-order records."""
    return audit_offsets(read_input(spark, data_dir, "topic_messages"))


INGESTION_THROUGHPUT_SQL = f"""
WITH steps AS (
    SELECT *, lag(files_read, 1, 0) OVER by_offset AS files_before,
           lag(lines_read, 1, 0) OVER by_offset AS lines_before,
           coalesce(lines_read < lag(lines_read) OVER by_offset, false) AS restart
    FROM ({MESSAGE_DECODE_SQL}) WHERE kind = 'metric'
    WINDOW by_offset AS (PARTITION BY partition_no ORDER BY msg_offset)
)
SELECT partition_no, date_trunc('hour', sent_at) AS hour_start, count(*) AS metrics,
       count(*) FILTER (restart) AS restarts,
       CAST(sum(if(restart, files_read, files_read - files_before)) AS BIGINT) AS files_added,
       CAST(sum(if(restart, lines_read, lines_read - lines_before)) AS BIGINT) AS lines_added
FROM steps GROUP BY ALL
"""

TOPIC_OFFSET_AUDIT_SQL = """
WITH steps AS (
    SELECT *, msg_offset - lag(msg_offset) OVER by_offset AS step,
           timestamp_ms - lag(timestamp_ms) OVER by_offset AS waited
    FROM (SELECT *, count(*) AS deliveries FROM topic_messages GROUP BY ALL)
    WINDOW by_offset AS (PARTITION BY partition_no ORDER BY msg_offset)
)
SELECT partition_no, count(*) AS records, CAST(sum(deliveries) - count(*) AS BIGINT) AS redelivered,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (step > 1) AS gaps, CAST(coalesce(sum(step - 1), 0) AS BIGINT) AS missing,
       count(*) FILTER (waited < 0) AS backward_times,
       count(*) FILTER (msg_value IS NULL OR octet_length(msg_value) = 0) AS empty_values
FROM steps GROUP BY partition_no
"""

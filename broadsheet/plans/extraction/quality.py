"""Reliability, latency and grounding metrics for the extraction model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, min_by, struct, zeroifnull

from broadsheet.functions.keys import ARCHIVE_PREFIX, PENDING_PREFIX, has_prefix
from broadsheet.functions.text import non_empty_lines, strip
from broadsheet.functions.times import day, micros_between
from broadsheet.operators.ranking import exact_percentiles, latest_per_key
from broadsheet.operators.skew import salted_join
from broadsheet.plans.extraction.page_text import with_model_input
from broadsheet.plans.extraction.replies import (
    CALL_ORDER,
    VALIDATED_CALLS_SQL,
    read_validated_calls,
)
from broadsheet.session import materialize
from broadsheet.sources.inputs import read_for_parsing


def build_daily_call_report(validated_calls: DataFrame) -> DataFrame:
    """Aggregate calls, retries, reply volume and exact latency percentiles by day and verdict."""
    group_cols = ["call_day", "verdict"]
    calls = materialize(
        validated_calls.select(
            day("called_at").alias("call_day"),
            "verdict",
            "file_name",
            *CALL_ORDER,
            length("reply").alias("chars"),
            micros_between(col("called_at"), col("finished_at")).alias("latency"),
        )
    )
    volume = calls.groupBy(*group_cols).agg(
        count("*").alias("calls"), F.sum("chars").alias("chars")
    )
    first_attempts = (
        calls.groupBy("file_name")
        .agg(min_by(struct(*group_cols), struct(*CALL_ORDER)).alias("first"))
        .groupBy("first.call_day", "first.verdict")
        .agg(count("*").alias("first_tries"))
    )
    latencies = exact_percentiles(calls, group_cols, "latency", p50_us=50, p95_us=95)
    return (
        volume.join(first_attempts, group_cols, "left")
        .join(latencies, group_cols, "left")
        .withColumn("retries", col("calls") - zeroifnull("first_tries"))
        .selectExpr(
            *group_cols, "calls", "retries", "chars AS reply_chars", "p50_us", "p95_us"
        )
    )


def check_reply_grounding(validated_calls: DataFrame, objects: DataFrame) -> DataFrame:
    """Check whether each valid call's title and transcription lines occur in its source page text.

    Calls are joined to pages on file name, preferring the pending file over the archived one.
    """
    files = with_model_input(
        objects.filter(has_prefix(PENDING_PREFIX) | has_prefix(ARCHIVE_PREFIX))
    ).select(
        expr("substr(object_key, instr(object_key, '/') + 1) AS file_name"),
        has_prefix(PENDING_PREFIX).alias("waiting"),
        "model_input",
    )
    extractions = materialize(
        validated_calls.filter("verdict = 'valid'").select(
            "call_id",
            "file_name",
            strip("title").alias("title"),
            non_empty_lines("transcription").alias("lines"),
        )
    )
    return (
        salted_join(
            extractions,
            latest_per_key(files, ["file_name"], ["waiting"]),
            ["file_name"],
            ["call_id"],
        )
        .selectExpr(
            "call_id",
            "file_name",
            "title <> '' AND contains(model_input, title) AS title_found",
            "bigint(size(lines)) AS line_count",
            "bigint(size(filter(lines, line -> contains(model_input, line)))) AS lines_found",
        )
        .selectExpr(
            "*",
            "title_found AND line_count > 0 AND lines_found = line_count AS grounded",
        )
    )


def model_call_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the extraction model's daily failures, retries, reply volume and latency."""
    return build_daily_call_report(read_validated_calls(spark, data_dir))


def reply_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check extracted titles and text against their source pages to detect hallucinations."""
    objects = read_for_parsing(spark, data_dir, "bucket_objects")
    return check_reply_grounding(read_validated_calls(spark, data_dir), objects)


MODEL_CALL_REPORT_SQL = f"""
WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY called_at, call_id) AS attempt,
           epoch_us(finished_at) - epoch_us(called_at) AS latency
    FROM ({VALIDATED_CALLS_SQL})
), days AS (
    SELECT CAST(called_at AS DATE) AS call_day, verdict, count(*) AS calls,
           count(*) FILTER (attempt > 1) AS retries,
           CAST(sum(length(reply)) AS BIGINT) AS reply_chars,
           list(latency ORDER BY latency NULLS LAST) AS latencies, count(latency) AS n
    FROM calls GROUP BY ALL
)
SELECT call_day, verdict, calls, retries, reply_chars,
       latencies[(n + 1) // 2] AS p50_us, latencies[(95 * n + 99) // 100] AS p95_us
FROM days
"""

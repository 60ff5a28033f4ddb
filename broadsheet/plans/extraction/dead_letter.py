"""Track files that failed extraction and the retries that resolved them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, max_by, min_by, struct

from broadsheet.operators.skew import salted_join
from broadsheet.plans.extraction.replies import (
    CALL_ORDER,
    VALIDATED_CALLS_SQL,
    read_validated_calls,
    with_failure_details,
)
from broadsheet.session import materialize, new_work_dir
from broadsheet.sources.inputs import split_by_date_range
from broadsheet.sources.tables import KeyedTable, Table


class DeadLetterTable:
    """A dead-letter table stored under `path`, with one entry per file that had a failed call.

    A late-arriving failure can change which call resolved an entry, so the validation result of
    every call is stored too.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._verdicts = Table(
            spark,
            f"{path}/verdicts",
            "file_name string, called_at timestamp_ntz, call_id bigint, reason string,"
            " raw_reply string",
        )
        self.entries = KeyedTable(
            spark,
            f"{path}/entries",
            "file_name string, failures bigint, first_failed_at timestamp_ntz, call_id bigint,"
            " reason string, raw_reply string, resolved_call_id bigint",
            key=["file_name"],
        )

    def merge(self, validated_calls: DataFrame) -> None:
        """Merge calls and upsert their files' entries. Calls may be out of order or replayed."""
        appended_calls = self._verdicts.append(with_failure_details(validated_calls))
        affected_files = appended_calls.select("file_name").distinct()
        affected_calls = salted_join(
            self._verdicts.read(), affected_files, ["file_name"], ["call_id"], "semi"
        )
        calls = materialize(affected_calls)
        failure_details = struct("call_id", "reason", "raw_reply")
        failed_files = (
            calls.filter("reason IS NOT NULL")
            .groupBy("file_name")
            .agg(
                count_distinct("call_id").alias("failures"),
                F.min("called_at").alias("first_failed_at"),
                F.max(struct(*CALL_ORDER)).alias("last_failure"),
                max_by(failure_details, struct(*CALL_ORDER)).alias("last"),
            )
        )
        valid_calls = calls.filter("reason IS NULL")
        resolved_files = (
            salted_join(
                valid_calls,
                failed_files.select("file_name", "last_failure"),
                ["file_name"],
                ["call_id"],
            )
            .filter(struct(*CALL_ORDER) > col("last_failure"))
            .groupBy("file_name")
            .agg(min_by("call_id", struct(*CALL_ORDER)).alias("resolved_call_id"))
        )
        self.entries.upsert(
            failed_files.select("*", "last.*").join(resolved_files, "file_name", "left")
        )


def article_dead_letter(
    spark: SparkSession, data_dir: str, out: str | None = None, steps: int = 2
) -> DataFrame:
    """Merge the recorded calls into the dead-letter table in `steps` incremental batches."""
    dead_letters = DeadLetterTable(spark, out or new_work_dir(spark, "failed-calls"))
    validated_calls = with_failure_details(
        read_validated_calls(spark, data_dir)
    ).selectExpr("file_name", *CALL_ORDER, "verdict", "raw_reply AS reply")
    for batch in split_by_date_range(materialize(validated_calls), "called_at", steps):
        dead_letters.merge(batch)
    return dead_letters.entries.read()


ARTICLE_DEAD_LETTER_SQL = f"""
WITH calls AS ({VALIDATED_CALLS_SQL}),
last_failures AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS failures,
           min(called_at) OVER (PARTITION BY file_name) AS first_failed_at
    FROM calls WHERE verdict <> 'valid'
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT file_name, failures, first_failed_at, call_id, verdict AS reason, reply AS raw_reply,
       (SELECT first(c.call_id ORDER BY c.called_at, c.call_id) FROM calls c
        WHERE c.file_name = f.file_name AND (c.called_at, c.call_id) > (f.called_at, f.call_id))
       AS resolved_call_id
FROM last_failures f
"""

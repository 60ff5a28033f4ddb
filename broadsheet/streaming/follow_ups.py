"""Interval joins between start events in one stream and follow-up events in another."""

from __future__ import annotations

from abc import abstractmethod
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from broadsheet.functions.keys import (
    ARCHIVE_PREFIX,
    PENDING_PREFIX,
    file_name,
    is_page_file,
)
from broadsheet.functions.times import day, micros_between
from broadsheet.operators.skew import salted_join
from broadsheet.plans.extraction.replies import join_chunks
from broadsheet.plans.landing.inventory import VISIBLE_FILES_SQL
from broadsheet.session import materialize, new_work_dir
from broadsheet.sources.inputs import stream_input
from broadsheet.sources.tables import BatchId, KeyedTable, Table
from broadsheet.streaming.job import StreamJob


class EventIntervalJoin(StreamJob):
    """Maintains one result per start event, from follow-ups with the same `key` within `limit`.

    Spark's stream-stream outer join drops rows behind the watermark and delays the latest results.
    Here either side may arrive first or arbitrarily late: events are partitioned by day, and each
    batch recomputes only the affected start events, reading only neighbouring partitions.
    """

    key: str
    limit: timedelta
    event_columns: str
    result_key: str
    result_schema: str

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"{self.event_columns}, opens boolean, event_at timestamp_ntz, event_day date"
        self._events = Table(spark, f"{path}/events", schema, divided_by="event_day")
        self.results = KeyedTable(
            spark, f"{path}/results", self.result_schema, [self.result_key]
        )

    @abstractmethod
    def summarise(self, starts_df: DataFrame, matched_df: DataFrame) -> DataFrame:
        """Return one result per start event. Matched follow-ups carry its result key and `delay`."""

    def as_events(self, starts_df: DataFrame, follow_ups_df: DataFrame) -> DataFrame:
        """Union the two streams. Both must have their event time in `event_at`."""
        events_df = starts_df.withColumn("opens", lit(True)).unionByName(
            follow_ups_df.withColumn("opens", lit(False)), allowMissingColumns=True
        )
        return events_df.withColumn("event_day", day("event_at"))

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if self._events.has_batch(batch_id):
            return
        batch_df = materialize(batch_df.distinct())
        start_days = self._widen(self._events.days_of(batch_df), -1)
        keys_df = batch_df.select(self.key).distinct()
        events_df = batch_df.unionByName(
            self._events.matching(keys_df, self._widen(start_days, +1))
        )
        starts_df = events_df.filter(
            col("opens") & col("event_day").isin(start_days)
        ).distinct()
        results_df = self.summarise(
            starts_df, self._timely(starts_df, events_df.filter("NOT opens"))
        )
        self.results.upsert(results_df, batch_id)
        self._events.append(batch_df, batch_id)

    def _timely(self, starts_df: DataFrame, follow_ups_df: DataFrame) -> DataFrame:
        keyed_starts_df = starts_df.select(
            self.key, struct(self.result_key, "event_at").alias("opening")
        )
        return (
            salted_join(
                follow_ups_df, keyed_starts_df, [self.key], follow_ups_df.columns
            )
            .withColumn(self.result_key, col("opening")[self.result_key])
            .withColumn(
                "delay", micros_between(col("opening.event_at"), col("event_at"))
            )
            .filter(col("delay").between(0, self.limit // timedelta(microseconds=1)))
        )

    def _widen(self, days: list[date], direction: int) -> list[date]:
        offsets = range(self.limit.days + 2)
        return list(
            {
                base_day + timedelta(days=direction * n)
                for base_day in days
                for n in offsets
            }
        )


class ReplyAssembly(EventIntervalJoin):
    """Assembles each model call's reply from the chunks received within a minute of the call."""

    key = result_key = "call_id"
    limit = timedelta(minutes=1)
    event_columns = "call_id bigint, file_name string, chunk_no int, chunk_text string"
    result_schema = (
        "call_id bigint, file_name string, chunk_count bigint, reply string,"
        " finished_at timestamp_ntz"
    )

    def transform(self, calls_df: DataFrame, chunks_df: DataFrame) -> DataFrame:
        return self.as_events(
            calls_df.selectExpr("call_id", "file_name", "called_at AS event_at"),
            chunks_df.withColumnRenamed("received_at", "event_at"),
        )

    def summarise(self, starts_df: DataFrame, matched_df: DataFrame) -> DataFrame:
        calls_df = starts_df.select("call_id", "file_name")
        return join_chunks(
            calls_df, matched_df.withColumnRenamed("event_at", "received_at")
        )


class ExtractionLag(EventIntervalJoin):
    """Tracks each landed page's first model call, flagging pages with none within six hours."""

    key = "file_name"
    limit = timedelta(hours=6)
    event_columns = "file_name string, object_key string, call_id bigint"
    result_key = "object_key"
    result_schema = (
        "object_key string, call_id bigint, lag_seconds bigint, overdue boolean"
    )

    def transform(self, objects_df: DataFrame, calls_df: DataFrame) -> DataFrame:
        pages_df = objects_df.filter(
            is_page_file(PENDING_PREFIX, ARCHIVE_PREFIX)
        ).withColumn("file_name", file_name())
        return self.as_events(
            pages_df.selectExpr("file_name", "object_key", "modified_at AS event_at"),
            calls_df.selectExpr("file_name", "call_id", "called_at AS event_at"),
        )

    def summarise(self, starts_df: DataFrame, matched_df: DataFrame) -> DataFrame:
        first_calls_df = matched_df.groupBy("object_key").agg(
            expr("min(struct(delay, call_id)) AS first")
        )
        return starts_df.join(first_calls_df, "object_key", "left").selectExpr(
            "object_key",
            "first.call_id",
            "first.delay DIV 1000000 AS lag_seconds",
            "first IS NULL AS overdue",
        )


def stream_reply_assembly(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Process all available model calls and chunks, and return the assembled replies."""
    job = ReplyAssembly(spark, out or new_work_dir(spark, "reply-assembly"))
    job.run(
        *(
            stream_input(spark, data_dir, name)
            for name in ("model_calls", "reply_chunks")
        )
    )
    return job.results.read()


def stream_extraction_lag(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Process all available input and return each landed page's extraction lag and overdue flag."""
    job = ExtractionLag(spark, out or new_work_dir(spark, "extraction-lag"))
    job.run(
        *(
            stream_input(spark, data_dir, name)
            for name in ("bucket_objects", "model_calls")
        )
    )
    return job.results.read()


TIMELY_REPLIES_SQL = """
SELECT c.call_id, file_name, count(chunk_no) AS chunk_count,
       coalesce(string_agg(chunk_text, '' ORDER BY chunk_no), '') AS reply,
       max(received_at) AS finished_at
FROM model_calls c LEFT JOIN (SELECT DISTINCT * FROM reply_chunks) r
  ON r.call_id = c.call_id AND received_at BETWEEN called_at AND called_at + INTERVAL 60 SECONDS
GROUP BY c.call_id, file_name
"""

EXTRACTION_LAG_SQL = f"""
SELECT object_key, first(call_id ORDER BY called_at, call_id) AS call_id,
       (epoch_us(min(called_at)) - epoch_us(modified_at)) // 1000000 AS lag_seconds,
       count(call_id) = 0 AS overdue
FROM ({VISIBLE_FILES_SQL}) f LEFT JOIN model_calls c
  ON c.file_name = f.file_name AND called_at BETWEEN modified_at AND modified_at + INTERVAL 6 HOURS
WHERE f.file_name LIKE '%.html' GROUP BY object_key, modified_at
"""

"""Consumers of the statistics topic, which may redeliver a record at any later time."""

from __future__ import annotations

import itertools
import time
import uuid
from abc import abstractmethod
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    desc,
    expr,
    lead,
    lit,
    posexplode_outer,
    struct,
    zeroifnull,
)

from broadsheet.functions.times import HOUR_MS, format_time, from_epoch_ms
from broadsheet.plans.monitor import messages
from broadsheet.plans.monitor.messages import (
    MESSAGE_DECODE_SQL,
    SENDING_ORDER,
    TOTALS_COLUMNS,
)
from broadsheet.session import materialize, new_work_dir
from broadsheet.sources.folders import HadoopFolder
from broadsheet.sources.inputs import stream_input
from broadsheet.sources.tables import BatchId, KeyedTable, Table
from broadsheet.sources.topic import (
    RECORD_KEY_COLUMNS,
    RECORDS_PER_POLL,
    PolledTopic,
    read_records,
)
from broadsheet.streaming.ingestion import TOTALS_SCHEMA
from broadsheet.streaming.job import StreamJob

REFRESH_SECONDS = 5
# Number of polls that a full topic replay is split into when no poll size is given.
POLLS_PER_REPLAY = 5

_POSITION_SCHEMA = "timestamp_ms bigint, partition_no int, msg_offset bigint"
_MESSAGE_SCHEMA = f"{_POSITION_SCHEMA}, msg_value binary"
_BITMAP_KEY_COLUMNS = ["partition_no", "block"]
_POLL_VIEW_SCHEMA = (
    f"poll_no int, poll_records bigint, messages_received bigint, {TOTALS_SCHEMA},"
    " message_no bigint, partition_no int, msg_offset bigint, clock string, raw_text string"
)


class DeduplicatingConsumer(StreamJob):
    """Passes each non-empty record to `consume` exactly once.

    Processed offsets are tracked in a state table of bitmaps, with 64 offsets per row.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "partition_no int, block bigint, bits bigint"
        self._seen = KeyedTable(
            spark, f"{path}/seen", schema, _BITMAP_KEY_COLUMNS, _merge_offset_bitmaps
        )

    @abstractmethod
    def consume(self, records_df: DataFrame, batch_id: BatchId) -> None:
        """Process records not seen in any earlier batch and write the results."""

    def poll(
        self,
        topic_path: str,
        records_per_poll: int = RECORDS_PER_POLL,
        every: str | None = None,
        after_poll: Callable[[int], None] = lambda record_count: None,
    ) -> None:
        """Consume a recorded topic from the beginning, or resume where the last run stopped.

        Calls `after_poll` with the record count once each poll is stored, with the stream running.
        Returns when caught up, unless `every` sets an interval at which to keep polling.
        """
        topic = PolledTopic(self.spark, topic_path, f"{self.path}/polled")
        query = self.start(topic.stream(), every="50 milliseconds")
        try:
            query.processAllAvailable()
            while True:
                for record_count in topic.polls(records_per_poll):
                    query.processAllAvailable()
                    after_poll(record_count)
                if not every or query.awaitTermination(self._seconds(every)):
                    return
        finally:
            query.stop()

    def transform(self, source_df: DataFrame) -> DataFrame:
        return messages.filter_non_empty_records(source_df)

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if self._seen.has_batch(batch_id):
            return
        bitmap_exprs = ("msg_offset >> 6 AS block", "1L << int(msg_offset & 63) AS bit")
        records_df = materialize(
            batch_df.dropDuplicates(RECORD_KEY_COLUMNS).selectExpr("*", *bitmap_exprs)
        )
        seen_df = self._seen.matching(
            records_df.select(*_BITMAP_KEY_COLUMNS).distinct()
        )
        new_df = records_df.join(seen_df, _BITMAP_KEY_COLUMNS, "left").filter(
            "zeroifnull(bits) & bit = 0"
        )
        self.consume(new_df.select(*batch_df.columns), batch_id)
        self._seen.upsert(
            _merge_offset_bitmaps(new_df.withColumn("bits", col("bit"))), batch_id
        )


def _merge_offset_bitmaps(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_BITMAP_KEY_COLUMNS).agg(bit_or("bits").alias("bits"))


class MessageArchive(DeduplicatingConsumer):
    """Appends the topic's messages to a durable history table."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.history = Table(spark, f"{path}/history", _MESSAGE_SCHEMA)

    def consume(self, records_df: DataFrame, batch_id: BatchId) -> None:
        self.history.append(records_df, batch_id)

    def read(self) -> DataFrame:
        """Return the archived messages with their timestamp, size and text."""
        return _describe_messages(self.history.read())


def _describe_messages(history_df: DataFrame) -> DataFrame:
    size_expr = "bigint(length(msg_value)) AS value_bytes"
    return messages.with_decoded_text(history_df).selectExpr(
        *RECORD_KEY_COLUMNS, "sent_at", size_expr, "raw_text"
    )


class Monitor(DeduplicatingConsumer):
    """Maintains a live view of the received messages, their count and the latest totals.

    Any process may read or clear it while it runs. Clearing only writes a marker file: each row
    stores the number of preceding `clears`, and readers skip rows older than the last clear. Totals
    and recent messages share one summary row, so a view is consistent and needs no history scan.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        summary_schema = (
            f"received bigint, last struct<{_POSITION_SCHEMA}, {TOTALS_SCHEMA}>,"
            f" newest array<struct<{_MESSAGE_SCHEMA}>>, clears int"
        )
        self._summary = Table(spark, f"{path}/summary", summary_schema)
        self._history = Table(
            spark, f"{path}/history", f"{_MESSAGE_SCHEMA}, clears int"
        )
        self._marks = HadoopFolder(spark, f"{path}/clears")

    def consume(self, records_df: DataFrame, batch_id: BatchId) -> None:
        if self._summary.has_batch(batch_id):
            # Reuse the stored count so both tables agree if a batch is replayed after a clear.
            clear_count = self._summary.read().first().clears
        else:
            clear_count = self._clears()
            summary_df = self._add_up(
                self._since(clear_count, self._summary).union(self._gains(records_df))
            )
            self._summary.replace(
                summary_df.withColumn("clears", lit(clear_count)), batch_id
            )
        self._history.append(
            records_df.withColumn("clears", lit(clear_count)), batch_id
        )

    def clear(self) -> None:
        """Reset the messages and totals. Offsets are kept, so cleared messages do not reappear."""
        self._marks.publish(f"{uuid.uuid4().hex}.mark", "")

    def read(self) -> DataFrame:
        """Return the messages since the last clear with their timestamp, size and text."""
        return _describe_messages(self._since(self._clears(), self._history))

    def status(self) -> DataFrame:
        """Return one row with the message count and the latest metric's totals and timestamp."""
        updated_at = from_epoch_ms("last.timestamp_ms").alias("updated_at")
        return self._current().select(*self._totals(), updated_at)

    def view(self) -> DataFrame:
        """Return the totals with each of the last ten messages, newest first, or nulls if none.

        Does not read the topic or the stream's progress, and writes nothing.
        """
        exploded_messages = posexplode_outer("newest").alias("age", "message")
        recent_df = (
            self._current()
            .select(*self._totals(), exploded_messages)
            .select("*", "message.*")
        )
        return messages.with_decoded_text(recent_df).select(
            "messages_received",
            *TOTALS_COLUMNS,
            expr("zeroifnull(messages_received - age) AS message_no"),
            *RECORD_KEY_COLUMNS,
            format_time("sent_at").alias("clock"),
            "raw_text",
        )

    def watch(self, refresh_seconds: float = REFRESH_SECONDS) -> Iterator[DataFrame]:
        """Yield the current `view` indefinitely, sleeping `refresh_seconds` between views."""
        while True:
            yield self.view()
            time.sleep(refresh_seconds)

    def recent(self, limit: int = messages.RECENT_MESSAGE_LIMIT) -> DataFrame:
        """Return the most recent messages since the last clear."""
        return messages.get_recent_messages(
            self._since(self._clears(), self._history), limit
        )

    def _current(self) -> DataFrame:
        return self._add_up(self._since(self._clears(), self._summary))

    def _clears(self) -> int:
        return len(self._marks.names("*.mark"))

    @staticmethod
    def _since(clear_count: int, table: Table) -> DataFrame:
        return table.read().filter(col("clears") == clear_count).drop("clears")

    @staticmethod
    def _gains(records_df: DataFrame) -> DataFrame:
        """Convert a batch to partial summary rows: one for its totals, one per recent message."""
        totals_df = messages.decode(records_df).agg(
            count("*"), messages.latest_totals(), lit(None)
        )
        recent_df = records_df.orderBy(*map(desc, SENDING_ORDER)).limit(
            messages.RECENT_MESSAGE_LIMIT
        )
        message_struct = struct(*SENDING_ORDER, "msg_value")
        return totals_df.union(
            recent_df.select(lit(0), lit(None), array(message_struct))
        )

    @staticmethod
    def _add_up(summaries_df: DataFrame) -> DataFrame:
        newest_first_expr = "sort_array(flatten(collect_list(newest)), false)"
        return summaries_df.selectExpr(
            "sum(received) AS received",
            "max(last) AS last",
            f"slice({newest_first_expr}, 1, {messages.RECENT_MESSAGE_LIMIT}) AS newest",
        )

    @staticmethod
    def _totals() -> list[Column]:
        latest_totals = (
            zeroifnull(f"last.{name}").alias(name) for name in TOTALS_COLUMNS
        )
        return [zeroifnull("received").alias("messages_received"), *latest_totals]


class FeedSessions(DeduplicatingConsumer):
    """Sessionizes each partition's records, splitting on inactivity gaps longer than `gap_ms`.

    Records are pre-aggregated into time buckets of `gap_ms`, which cannot contain a session break.
    The rows sorted per partition are therefore bounded by the time range, not the record volume.
    """

    def __init__(self, spark: SparkSession, path: str, gap_ms: int = HOUR_MS):
        super().__init__(spark, path)
        self.gap_ms = gap_ms
        schema = "partition_no int, start_ms bigint, end_ms bigint, records bigint"
        self._sessions = Table(spark, f"{path}/sessions", schema)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df.select(*SENDING_ORDER)

    def consume(self, records_df: DataFrame, batch_id: BatchId) -> None:
        events_df = records_df.selectExpr(
            "partition_no",
            "timestamp_ms AS start_ms",
            "timestamp_ms AS end_ms",
            "1 AS records",
            f"timestamp_ms - pmod(timestamp_ms, {self.gap_ms}) AS period",
        )
        window = Window.partitionBy("partition_no").orderBy("start_ms")
        previous_end = F.max("end_ms").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        periods_df = (
            self._unite(events_df)
            .unionByName(self._sessions.read())
            .withColumn("after_silence", col("start_ms") - previous_end > self.gap_ms)
            .withColumn("period", count_if("after_silence").over(window))
        )
        self._sessions.replace(self._unite(periods_df), batch_id)

    def sessions(self) -> DataFrame:
        """Return the sessions so far, each with the length of the inactivity gap after it."""
        next_start = lead("start_ms").over(
            Window.partitionBy("partition_no").orderBy("start_ms")
        )
        return self._sessions.read().select(
            "partition_no",
            from_epoch_ms("start_ms").alias("started_at"),
            from_epoch_ms("end_ms").alias("ended_at"),
            "records",
            (next_start - col("end_ms")).alias("silent_ms"),
        )

    @staticmethod
    def _unite(periods_df: DataFrame) -> DataFrame:
        agg_funcs = {"start_ms": F.min, "end_ms": F.max, "records": F.sum}
        agg_exprs = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        return (
            periods_df.groupBy("partition_no", "period").agg(*agg_exprs).drop("period")
        )


def realtime_monitor(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Consume the statistics topic from the start; return the message count and latest totals."""
    monitor = Monitor(spark, out or new_work_dir(spark, "monitor"))
    monitor.run(stream_input(spark, data_dir, "topic_messages"))
    return monitor.status()


def monitor_live_view(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    records_per_poll: int | None = None,
) -> DataFrame:
    """Replay the topic and return a snapshot of the running monitor's view after each poll.

    The default poll size is a fifth of the topic, with a minimum of ten records.
    """
    out = out or new_work_dir(spark, "monitor")
    topic_path = f"{data_dir}/topic_messages.parquet"
    if records_per_poll is None:
        total_records = (
            read_records(spark, topic_path)
            .select(*RECORD_KEY_COLUMNS)
            .distinct()
            .count()
        )
        records_per_poll = max(RECORDS_PER_POLL, -(-total_records // POLLS_PER_REPLAY))
    reader = Monitor(spark, out)
    snapshots = Table(spark, f"{out}/views", _POLL_VIEW_SCHEMA)
    poll_numbers = itertools.count(
        snapshots.read().agg(zeroifnull(F.max("poll_no"))).first()[0] + 1
    )

    def save_snapshot(record_count: int) -> None:
        poll_cols = {
            "poll_no": lit(next(poll_numbers)),
            "poll_records": lit(record_count),
        }
        snapshots.append(reader.view().withColumns(poll_cols))

    Monitor(spark, out).poll(topic_path, records_per_poll, after_poll=save_snapshot)
    return snapshots.read()


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sessionize all available records to show when each counting job was inactive."""
    job = FeedSessions(spark, out or new_work_dir(spark, "feed-sessions"))
    job.run(stream_input(spark, data_dir, "topic_messages"))
    return job.sessions()


MONITOR_STATUS_SQL = f"""
SELECT messages_received, coalesce(newest.files_read, 0) AS files_read,
       coalesce(newest.lines_read, 0) AS lines_read, newest.sent_at AS updated_at
FROM (SELECT count(*) AS messages_received,
             last(m ORDER BY sent_at, partition_no, msg_offset) FILTER (kind = 'metric') AS newest
      FROM ({MESSAGE_DECODE_SQL}) m)
"""

POLL_VIEWS_SQL = f"""
WITH records AS (
    SELECT *, CAST((row_number() OVER (ORDER BY msg_offset, partition_no) - 1)
                   // greatest(10, (count(*) OVER () + 4) // 5) + 1 AS INT) AS polled_in
    FROM (SELECT DISTINCT partition_no, msg_offset FROM topic_messages)
), polls AS (
    SELECT polled_in AS poll_no, count(*) AS poll_records FROM records GROUP BY polled_in
), covered AS (
    SELECT *, count(kind) OVER (
               PARTITION BY poll_no ORDER BY sent_at, partition_no, msg_offset) AS message_no
    FROM polls LEFT JOIN (FROM records JOIN ({MESSAGE_DECODE_SQL}) USING (partition_no, msg_offset))
      ON polled_in <= poll_no
)
SELECT poll_no, poll_records, count(kind) OVER poll AS messages_received,
       coalesce(arg_max(files_read, message_no) OVER poll, 0) AS files_read,
       coalesce(arg_max(lines_read, message_no) OVER poll, 0) AS lines_read,
       message_no, partition_no, msg_offset, strftime(sent_at, '%H:%M:%S') AS clock, raw_text
FROM covered WINDOW poll AS (PARTITION BY poll_no) QUALIFY message_no > messages_received - 10
"""

FEED_SESSIONS_SQL = """
WITH gaps AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY partition_no ORDER BY ms) AS gap
    FROM (SELECT DISTINCT partition_no, msg_offset, timestamp_ms AS ms FROM topic_messages)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 3600000) OVER (PARTITION BY partition_no ORDER BY ms) AS n
    FROM gaps
)
SELECT partition_no, epoch_ms(min(ms)) AS started_at, epoch_ms(max(ms)) AS ended_at,
       count(*) AS records,
       lead(min(ms)) OVER (PARTITION BY partition_no ORDER BY n) - max(ms) AS silent_ms
FROM numbered GROUP BY partition_no, n
"""

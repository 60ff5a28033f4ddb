"""Parse the statistics topic, whose message values may be arbitrary bytes."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    exists,
    isnull,
    lit,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    when,
)

from broadsheet.functions import strict_json
from broadsheet.functions.binding import let, evaluate_once
from broadsheet.functions.text import decode_utf8_strict
from broadsheet.functions.times import format_time, day, from_epoch_ms
from broadsheet.sources.inputs import read_input

# The running totals that a counting job publishes, and the order in which messages were sent.
TOTALS_COLUMNS = ("files_read", "lines_read")
SENDING_ORDER = ("timestamp_ms", "partition_no", "msg_offset")
RECENT_MESSAGE_LIMIT = 10

# Fast path: metrics in the exact format written by the counting jobs need no JSON parsing.
_COUNT_PATTERN = "(0|[1-9][0-9]{0,17})"
_PLAIN_METRIC_PATTERN = (
    rf'\A\{{"files_read":{_COUNT_PATTERN},"lines_read":{_COUNT_PATTERN}\}}\z'
)


def totals_json() -> Column:
    """Serialize a row's file and line totals as the JSON object published to the topic."""
    return to_json(struct(*TOTALS_COLUMNS))


def serialize_totals(totals: DataFrame) -> DataFrame:
    """Convert running totals to topic records with a null `key` and a JSON `value`."""
    return totals.select(
        lit(None).cast("string").alias("key"), totals_json().alias("value")
    )


def filter_non_empty_records(records: DataFrame) -> DataFrame:
    """Keep only messages, i.e. records whose value is neither null nor empty."""
    return records.filter("length(msg_value) > 0").select(*SENDING_ORDER, "msg_value")


def deduplicate_messages(records: DataFrame) -> DataFrame:
    """Return non-empty messages with duplicate deliveries removed."""
    return filter_non_empty_records(records).distinct()


def with_decoded_text(records: DataFrame) -> DataFrame:
    """Add `sent_at` (UTC) and `raw_text`, which is null if the value isn't valid UTF-8."""
    return records.withColumns(
        {
            "sent_at": from_epoch_ms("timestamp_ms"),
            "raw_text": decode_utf8_strict(col("msg_value")),
        }
    )


def decode(records: DataFrame) -> DataFrame:
    """Add the decoded text, the message `kind` and, for a 'metric', the file and line totals.

    A metric is a JSON object with both totals as integers. The other kinds are 'undecodable',
    'text' (not JSON) and 'other_json'.
    """
    totals, kind = _parse_totals_and_kind()
    metric_totals = when(col("kind") == "metric", col("_totals"))
    metric_cols = {
        name: metric_totals[index] for index, name in enumerate(TOTALS_COLUMNS)
    }
    classified = (
        with_decoded_text(records)
        .withColumn("_totals", totals)
        .withColumn("kind", evaluate_once(kind))
    )
    return classified.withColumns(metric_cols).drop("_totals")


@cache
def _parse_totals_and_kind() -> tuple[Column, Column]:
    text = col("raw_text")
    is_plain_metric = text.rlike(_PLAIN_METRIC_PATTERN)
    regex_totals = array(
        *(
            regexp_extract(text, _PLAIN_METRIC_PATTERN, n).try_cast("bigint")
            for n in (1, 2)
        )
    )
    parsed_totals = let(
        strict_json.extract_members(text, TOTALS_COLUMNS),
        lambda members: array(
            *(strict_json.as_integer(members[name]) for name in TOTALS_COLUMNS)
        ),
    )
    totals = when(is_plain_metric, regex_totals).otherwise(parsed_totals)
    kind = (
        when(text.isNull(), "undecodable")
        .when(is_plain_metric, "metric")
        .when(~strict_json.is_json(text), "text")
        .when(exists("_totals", isnull), "other_json")
        .otherwise("metric")
    )
    return totals, kind


def latest_totals() -> Column:
    """Aggregate decoded messages to a struct of the latest metric, or null if there is none."""
    is_metric = col("lines_read").isNotNull()
    return F.max(when(is_metric, struct(*SENDING_ORDER, *TOTALS_COLUMNS)))


def compute_daily_totals(records: DataFrame) -> DataFrame:
    """Count messages and metrics per partition and day, and add each day's latest totals."""
    return (
        decode(deduplicate_messages(records))
        .groupBy("partition_no", day("sent_at").alias("sent_day"))
        .agg(
            count("*").alias("messages"),
            count("lines_read").alias("metrics"),
            latest_totals().alias("last"),
        )
        .select("*", "last.msg_offset", "last.files_read", "last.lines_read")
        .drop("last")
    )


def get_recent_messages(
    records: DataFrame, limit: int = RECENT_MESSAGE_LIMIT
) -> DataFrame:
    """Return the latest `limit` messages, with sequence numbers counting down from the total.

    Messages are counted and ranked without their values, which are joined back only for the top N.
    """
    positions = filter_non_empty_records(records).select(*SENDING_ORDER).distinct()
    latest_positions = positions.orderBy(*map(desc, SENDING_ORDER)).limit(limit)
    latest_records = filter_non_empty_records(records).join(
        broadcast(latest_positions), list(SENDING_ORDER)
    )
    sorted_messages = sort_array(
        collect_set(struct(*SENDING_ORDER, "msg_value")), asc=False
    )
    ranked = latest_records.agg(sorted_messages.alias("listed")).selectExpr(
        "posexplode(listed) AS (age, message)"
    )
    total_count = positions.agg(count("*")).scalar()
    return with_decoded_text(ranked.select("age", "message.*")).select(
        (total_count - col("age")).alias("message_no"),
        "partition_no",
        "msg_offset",
        "sent_at",
        format_time("sent_at").alias("clock"),
        "raw_text",
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw topic records into typed messages, keeping the raw text for non-metrics."""
    decoded = decode(
        deduplicate_messages(read_input(spark, data_dir, "topic_messages"))
    )
    return decoded.select(
        "partition_no", "msg_offset", "sent_at", "kind", "raw_text", *TOTALS_COLUMNS
    )


def latest_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counting job's end-of-day file and line totals."""
    return compute_daily_totals(read_input(spark, data_dir, "topic_messages"))


def recent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent messages with their sequence number and time of day."""
    return get_recent_messages(read_input(spark, data_dir, "topic_messages"))


# DuckDB's JSON parser accepts NaN and trailing commas and keeps the first value of a duplicate
# key, so this query only matches the Spark result for messages without those.
MESSAGE_DECODE_SQL = """
WITH texts AS (
    SELECT DISTINCT partition_no, msg_offset, epoch_ms(timestamp_ms) AS sent_at,
           try(decode(msg_value)) AS raw_text
    FROM topic_messages WHERE octet_length(msg_value) > 0
), parsed AS (
    SELECT *, CASE WHEN json_valid(raw_text) THEN raw_text END AS document,
           CASE WHEN json_type(document, 'files_read') LIKE '%BIGINT'
                THEN TRY_CAST(document ->> 'files_read' AS BIGINT) END AS files,
           CASE WHEN json_type(document, 'lines_read') LIKE '%BIGINT'
                THEN TRY_CAST(document ->> 'lines_read' AS BIGINT) END AS lines
    FROM texts
)
SELECT partition_no, msg_offset, sent_at,
       CASE WHEN raw_text IS NULL THEN 'undecodable' WHEN document IS NULL THEN 'text'
            WHEN files IS NULL OR lines IS NULL THEN 'other_json' ELSE 'metric' END AS kind,
       raw_text, CASE WHEN kind = 'metric' THEN files END AS files_read,
       CASE WHEN kind = 'metric' THEN lines END AS lines_read
FROM parsed
"""

LATEST_METRIC_SQL = f"""
SELECT partition_no, sent_day, messages, metrics, newest.msg_offset, newest.files_read,
       newest.lines_read
FROM (SELECT partition_no, CAST(sent_at AS DATE) AS sent_day, count(*) AS messages,
             count(*) FILTER (kind = 'metric') AS metrics,
             last(m ORDER BY sent_at, msg_offset) FILTER (kind = 'metric') AS newest
      FROM ({MESSAGE_DECODE_SQL}) m GROUP BY ALL)
"""

RECENT_MESSAGES_SQL = f"""
SELECT row_number() OVER (ORDER BY sent_at, partition_no, msg_offset) AS message_no, partition_no,
       msg_offset, sent_at, strftime(sent_at, '%H:%M:%S') AS clock, raw_text
FROM ({MESSAGE_DECODE_SQL}) ORDER BY message_no DESC LIMIT 10
"""

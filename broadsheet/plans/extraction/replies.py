"""Assemble and validate the extraction model's streamed replies."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, expr, isnull, when

from broadsheet.functions import strict_json
from broadsheet.functions.binding import let, evaluate_once
from broadsheet.operators.ranking import latest_per_key
from broadsheet.sources.inputs import TEXT_FIELDS, read_input

# Maps each article column to its JSON key in the reply. Every key is required and must hold a string.
REPLY_KEYS = {
    "title": "title",
    "origin": "news_origin",
    "resume": "resume",
    "transcription": "transcription",
}
CALL_ORDER = ("called_at", "call_id")


def join_chunks(calls: DataFrame, chunks: DataFrame) -> DataFrame:
    """Aggregate chunks to add `reply`, `chunk_count`, `finished_at` and `gapless` to each call.

    Chunks are deduplicated map-side, so each group is no larger than a single reply.
    """
    replies = (
        chunks.groupBy("call_id")
        .agg(
            expr("sort_array(collect_set(struct(chunk_no, chunk_text))) AS pieces"),
            expr("bool_and(chunk_text IS NOT NULL) AS readable"),
            F.max("received_at").alias("finished_at"),
        )
        .selectExpr(
            "call_id",
            "bigint(size(pieces)) AS chunk_count",
            "array_join(pieces.chunk_text, '') AS reply",
            "readable AND pieces.chunk_no = sequence(0, size(pieces) - 1) AS gapless",
            "finished_at",
        )
    )
    defaults = {"chunk_count": 0, "reply": "", "gapless": False}
    # Use a sort-merge join: there are as many replies as calls, so broadcasting never pays off.
    return calls.join(replies.hint("merge"), "call_id", "left").fillna(defaults)


def assemble_replies(calls: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add each call's reply, flagged `complete` if the call succeeded and no chunk is missing."""
    return join_chunks(calls, chunks).selectExpr(
        "*", "gapless AND call_error IS NULL AS complete"
    )


def judge(replies: DataFrame) -> DataFrame:
    """Validate replies, adding a `verdict` and, for valid replies, the four text fields.

    The verdict is derived from `call_error`, `complete` and `reply`. It is the first match among
    'call_failed', 'incomplete', 'not_json', 'not_object' and 'bad_field' (a field is missing or
    not a string), otherwise 'valid'.
    """
    texts, verdict = _parse_and_validate_reply()
    valid_texts = when(col("verdict") == "valid", col("_texts"))
    fields = {name: valid_texts[index] for index, name in enumerate(TEXT_FIELDS)}
    validated_calls = replies.withColumn("_texts", texts).withColumn(
        "verdict", evaluate_once(verdict)
    )
    return validated_calls.withColumns(fields).drop("_texts")


@cache
def _parse_and_validate_reply() -> tuple[Column, Column]:
    reply = col("reply")
    texts = let(
        strict_json.extract_members(reply, REPLY_KEYS.values()),
        lambda members: array(
            *(strict_json.as_string(members[key]) for key in REPLY_KEYS.values())
        ),
    )
    verdict = (
        when(col("call_error").isNotNull(), "call_failed")
        .when(~col("complete"), "incomplete")
        .when(~strict_json.is_json(reply), "not_json")
        .when(~strict_json.is_object(reply), "not_object")
        .when(exists("_texts", isnull), "bad_field")
        .otherwise("valid")
    )
    return texts, verdict


def with_failure_details(validated_calls: DataFrame) -> DataFrame:
    """Add the verdict as `reason` and the reply as `raw_reply`. Both are null for valid calls."""
    return validated_calls.selectExpr(
        "*",
        "nullif(verdict, 'valid') AS reason",
        "if(verdict = 'valid', NULL, reply) AS raw_reply",
    )


def select_final_calls(validated_calls: DataFrame) -> DataFrame:
    """Return the latest valid call per `file_name`, or the latest call if none is valid."""
    return latest_per_key(
        validated_calls, ["file_name"], [expr("verdict = 'valid'"), *CALL_ORDER]
    )


def read_assembled_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all recorded calls with their assembled replies."""
    calls, chunks = (
        read_input(spark, data_dir, name) for name in ("model_calls", "reply_chunks")
    )
    return assemble_replies(calls, chunks)


def read_validated_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all recorded calls with their replies and validation verdicts."""
    return judge(read_assembled_calls(spark, data_dir))


def reply_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each model reply from its chunks and flag whether it is complete."""
    columns = ("call_id", "chunk_count", "reply", "complete", "finished_at")
    return read_assembled_calls(spark, data_dir).select(*columns)


def reply_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for every model reply, with typed article fields for valid replies."""
    return read_validated_calls(spark, data_dir).select(
        "call_id", "verdict", *TEXT_FIELDS
    )


REPLY_ASSEMBLY_SQL = """
SELECT call_id, count(chunk_no) AS chunk_count,
       coalesce(string_agg(chunk_text, '' ORDER BY chunk_no), '') AS reply,
       coalesce(call_error IS NULL AND min(chunk_no) = 0 AND max(chunk_no) = count(chunk_text) - 1,
                false) AS complete,
       max(received_at) AS finished_at
FROM model_calls LEFT JOIN (SELECT DISTINCT * FROM reply_chunks) USING (call_id)
GROUP BY call_id, call_error
"""

# DuckDB's JSON parser accepts NaN and trailing commas and keeps the first value of a duplicate
# key, so this query only matches the Spark result for replies without those.
VALIDATED_CALLS_SQL = f"""
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(reply) THEN reply END AS document
    FROM model_calls JOIN ({REPLY_ASSEMBLY_SQL}) USING (call_id)
), judged AS (
    SELECT *, CASE WHEN call_error IS NOT NULL THEN 'call_failed'
                   WHEN NOT complete THEN 'incomplete'
                   WHEN document IS NULL THEN 'not_json'
                   WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
                   WHEN json_type(document, ['title', 'news_origin', 'resume', 'transcription'])
                        = ['VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR'] THEN 'valid'
                   ELSE 'bad_field' END AS verdict,
              CASE WHEN verdict = 'valid' THEN document END AS record
    FROM parsed
)
SELECT *, record ->> 'title' AS title, record ->> 'news_origin' AS origin,
       record ->> 'resume' AS resume, record ->> 'transcription' AS transcription
FROM judged
"""

REPLY_VALIDATION_SQL = f"""
SELECT call_id, verdict, title, origin, resume, transcription FROM ({VALIDATED_CALLS_SQL})
"""

FILE_RECORDS_SQL = f"""
SELECT file_name, call_id, title, origin, resume, transcription
FROM ({VALIDATED_CALLS_SQL}) WHERE verdict = 'valid'
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY called_at DESC, call_id DESC) = 1
"""

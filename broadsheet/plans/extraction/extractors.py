"""Pluggable extractors that derive a page's title, origin, resume and transcription fields."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, when

from broadsheet.functions.blocks import headline_and_lead, page_text, with_nested_blocks
from broadsheet.functions.text import total_length
from broadsheet.plans.crawl.links import filter_article_fetches, deduplicate_fetches
from broadsheet.plans.extraction.replies import (
    CALL_ORDER,
    REPLY_KEYS,
    select_final_calls,
    judge,
    with_failure_details,
)
from broadsheet.session import materialize, new_work_dir
from broadsheet.sources.hosted_model import HostedModel, PromptSpec, RetryPolicy
from broadsheet.sources.inputs import (
    TEXT_FIELDS_SCHEMA,
    TEXT_FIELDS,
    read_input,
    repartition_if_skewed,
)
from broadsheet.sources.tables import Table

# Takes pages with `blocks`, `model_input`, `host` and any key columns, and returns the same rows
# with the four text fields. It may also add `reason` and `raw_reply` to describe failures.
Extractor = Callable[[DataFrame], DataFrame]

# The default origin when a page's URL is unknown, and the failure reason when it has no model call.
UNKNOWN_HOST = "unknown"
NO_CALL = "no_call"


def extract(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Replace each page's `html` with the four extracted text fields and validate them.

    A record is `accepted` if it has all four; otherwise `reason` explains the rejection.
    `input_chars` is the length of the extractor's input text.
    """
    parsed_pages = (
        with_nested_blocks(_with_defaults(pages, host=UNKNOWN_HOST), tolerant=True)
        .withColumn("_failure", when(col("blocks").isNull(), "unparsable"))
        .withColumn("model_input", page_text(col("blocks")))
        .withColumn("input_chars", total_length("model_input"))
    )
    records = _with_defaults(extractor(parsed_pages), reason=None, raw_reply=None)
    missing_field_reasons = (
        when(col(name).isNull(), f"no_{name}") for name in TEXT_FIELDS
    )
    return (
        records.withColumn(
            "reason", coalesce("_failure", "reason", *missing_field_reasons)
        )
        .withColumn("accepted", col("reason").isNull())
        .drop("blocks", "model_input", "_failure")
    )


def by_headings(pages: DataFrame) -> DataFrame:
    """Extract the fields without a model: first h1, the block after it, the host and all blocks."""
    title, summary = headline_and_lead(col("blocks"))
    field_values = (title, col("host"), summary, col("model_input"))
    return pages.withColumns(dict(zip(TEXT_FIELDS, field_values)))


def make_replay_extractor(validated_calls: DataFrame) -> Extractor:
    """Create an extractor that replays recorded model replies, joined to pages on `file_name`."""
    replies = _select_final_replies(validated_calls)
    return lambda pages: _join_replies(pages, replies)


def make_cached_replay_extractor(validated_calls: DataFrame, path: str) -> Extractor:
    """Like `make_replay_extractor`, but precompute each file's reply for reuse across batches.

    The replies are stored at `path`, and each batch shuffles only the replies for its own files.
    """
    schema = ", ".join(
        f"{name} string" for name in ("file_name", "verdict", *_RECORD_COLUMNS)
    )
    reply_cache = Table(validated_calls.sparkSession, path, schema)
    reply_cache.replace(_select_final_replies(validated_calls))

    def extractor(pages: DataFrame) -> DataFrame:
        pages = materialize(pages.drop("blocks", "model_input"))
        return _join_replies(pages, reply_cache.matching(pages.select("file_name")))

    return extractor


def make_model_extractor(model: HostedModel) -> Extractor:
    """Create an extractor that calls an LLM for each distinct text, retrying on invalid replies."""

    def extractor(pages: DataFrame) -> DataFrame:
        return _validate_model_replies(
            model.ask(pages.drop("blocks"), EXTRACTION_PROMPT, "model_input")
        )

    return extractor


def make_function_extractor(
    extract_fn: Callable[[str], Mapping[str, str]],
) -> Extractor:
    """Create an extractor that calls `extract_fn` on each text. The function must return the same
    fields as a model would; if it raises, the page is rejected and the job continues.
    """

    def client(_: PromptSpec, text: str) -> list[str]:
        return [json.dumps(extract_fn(text))]

    @arrow_udf("reply string, call_error string")
    def extract_udf(texts: pa.Array) -> pa.Array:
        replies = [
            RetryPolicy(attempts=1).ask(client, EXTRACTION_PROMPT, text)
            for text in texts.to_pylist()
        ]
        return pa.array(replies, pa.struct({"reply": "string", "call_error": "string"}))

    def extractor(pages: DataFrame) -> DataFrame:
        pages_with_replies = pages.withColumn(
            "_answer", extract_udf.asNondeterministic()("model_input")
        )
        return _validate_model_replies(
            pages_with_replies.select(*pages.columns, "_answer.*")
        )

    return extractor


def _is_valid_reply(reply: str, _text: str) -> bool:
    try:
        record = json.loads(reply, parse_int=float)
        return all(isinstance(record[key], str) for key in REPLY_KEYS.values())
    except (ValueError, TypeError, KeyError, RecursionError):
        return False


EXTRACTION_PROMPT = PromptSpec(
    instructions=(
        "The next message is the text of a news page. Reply with one JSON object, in the page's"
        " language: title is the headline, news_origin the outlet that published it, resume a short"
        " summary, and transcription the article's full text without menus, notices or captions."
    ),
    reply_schema={
        "type": "object",
        "properties": {key: {"type": "string"} for key in REPLY_KEYS.values()},
        "required": list(REPLY_KEYS.values()),
    },
    accepts=_is_valid_reply,
)
_RECORD_COLUMNS = (*TEXT_FIELDS, "reason", "raw_reply")


def _select_final_replies(validated_calls: DataFrame) -> DataFrame:
    replies = with_failure_details(validated_calls).select(
        "file_name", "verdict", *CALL_ORDER, *_RECORD_COLUMNS
    )
    return select_final_calls(replies)


def _join_replies(pages: DataFrame, replies: DataFrame) -> DataFrame:
    pages_with_replies = pages.join(replies, "file_name", "left")
    reason = when(col("verdict").isNull(), NO_CALL).otherwise(col("reason"))
    return pages_with_replies.withColumn("reason", reason).select(
        *pages.columns, *_RECORD_COLUMNS
    )


def _validate_model_replies(replies: DataFrame) -> DataFrame:
    records = with_failure_details(judge(replies.withColumn("complete", lit(True))))
    return records.drop("reply", "call_error", "usable", "complete", "verdict")


def _with_defaults(df: DataFrame, **defaults: str | None) -> DataFrame:
    missing_cols = defaults.keys() - df.columns
    return df.withColumns(
        {name: lit(defaults[name]).cast("string") for name in sorted(missing_cols)}
    )


def article_extract_offline(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    extractor: Extractor = by_headings,
) -> DataFrame:
    """Extract every fetched article and write accepted and rejected records to separate tables."""
    out = out or new_work_dir(spark, "articles")
    fetches = read_input(spark, data_dir, "page_fetches")
    pages = filter_article_fetches(repartition_if_skewed(fetches)).select(
        "fetch_id", "host", "html"
    )
    records = materialize(extract(deduplicate_fetches(pages, fetches), extractor))
    schema = f"fetch_id bigint, accepted boolean, {TEXT_FIELDS_SCHEMA}"
    accepted = Table(spark, f"{out}/accepted", schema)
    rejected = Table(
        spark, f"{out}/rejected", f"{schema}, reason string, raw_reply string"
    )
    accepted.replace(records.filter("accepted"))
    rejected.replace(records.filter("NOT accepted"))
    return accepted.read().unionByName(rejected.read().select(*accepted.columns))

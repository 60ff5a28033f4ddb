"""Lineage from stored articles back to their source web pages.

Articles carry no source reference, so lineage is reconstructed with joins: the text fields match a
model reply, that call references a file, and the file name is the hash of a fetched page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.keys import file_name, landing_key
from broadsheet.functions.text import fingerprint
from broadsheet.operators.ranking import earliest_per_key
from broadsheet.operators.skew import salted_join
from broadsheet.plans.crawl.links import FETCH_ORDER, filter_article_fetches
from broadsheet.plans.extraction.replies import (
    CALL_ORDER,
    VALIDATED_CALLS_SQL,
    read_validated_calls,
)
from broadsheet.session import materialize
from broadsheet.sources.inputs import TEXT_FIELDS, read_input


def trace_sources(
    news: DataFrame,
    validated_calls: DataFrame,
    fetches: DataFrame,
    *passthrough_cols: str,
) -> DataFrame:
    """Join each article to the first call that returned its text and that file's first fetch.

    Lineage columns are null from the first unmatched join onward. Text fields and pages are joined
    by hash only. Only `id` and `passthrough_cols` are kept from `news`.
    """
    text_hash = fingerprint(*TEXT_FIELDS).alias("texts")
    valid_calls = validated_calls.filter("verdict = 'valid'").select(
        text_hash, *CALL_ORDER, "file_name"
    )
    first_calls = materialize(earliest_per_key(valid_calls, ["texts"], CALL_ORDER))

    landing_file_name = file_name(landing_key("html")).alias("file_name")
    pages = filter_article_fetches(fetches).select(
        landing_file_name, *FETCH_ORDER, "url", "host"
    )
    first_fetches = earliest_per_key(pages, ["file_name"], FETCH_ORDER)

    sources = salted_join(
        first_calls, first_fetches, ["file_name"], ["call_id"], "left"
    )
    articles = materialize(news.select("id", *passthrough_cols, text_hash))
    lineage = salted_join(articles, sources, ["texts"], ["id"], "left")
    lineage_cols = ("call_id", "file_name", "fetch_id", "url", "host", "fetched_at")
    return lineage.select("id", *passthrough_cols, *lineage_cols)


def news_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source URL and fetch of each stored article, for citation and verification."""
    news, fetches = (
        read_input(spark, data_dir, name) for name in ("news", "page_fetches")
    )
    return trace_sources(news, read_validated_calls(spark, data_dir), fetches).drop(
        "host"
    )


NEWS_PROVENANCE_SQL = f"""
WITH calls AS (
    SELECT * FROM ({VALIDATED_CALLS_SQL}) WHERE verdict = 'valid'
    QUALIFY row_number() OVER (
        PARTITION BY title, origin, resume, transcription ORDER BY called_at, call_id) = 1
), first_fetches AS (
    SELECT sha256(html) || '.html' AS file_name, fetch_id, url, fetched_at
    FROM page_fetches WHERE url LIKE '%noticia%'
    QUALIFY row_number() OVER (PARTITION BY html ORDER BY fetched_at, fetch_id) = 1
)
SELECT id, call_id, file_name, fetch_id, url, fetched_at
FROM news LEFT JOIN calls USING (title, origin, resume, transcription)
LEFT JOIN first_fetches USING (file_name)
"""

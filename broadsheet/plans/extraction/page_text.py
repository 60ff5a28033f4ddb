"""Extract paragraph and heading text from HTML pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, posexplode, size, when

from broadsheet.functions.blocks import flat_blocks, page_text, with_nested_blocks
from broadsheet.functions.keys import (
    ARCHIVE_PREFIX,
    PENDING_PREFIX,
    is_page_file,
    has_prefix,
)
from broadsheet.functions.text import sha256, total_length
from broadsheet.plans.crawl.links import filter_fetches_with_body, deduplicate_fetches
from broadsheet.sources.bucket import decode_pages
from broadsheet.sources.inputs import (
    read_for_parsing,
    read_input,
    repartition_if_skewed,
)


def explode_blocks(pages: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Return one row per block: the page's `key`, a 1-based `pos`, `tag` and `block_text`."""
    return pages.select(key, posexplode(blocks).alias("index", "block")).selectExpr(
        key, "index + 1 AS pos", "block.tag", "block.text AS block_text"
    )


def extract_fetch_blocks(fetches: DataFrame) -> DataFrame:
    """Deduplicate the fetches that have a body and parse each into nested `blocks`."""
    pages = filter_fetches_with_body(repartition_if_skewed(fetches)).select(
        "fetch_id", "html"
    )
    return with_nested_blocks(deduplicate_fetches(pages, fetches))


def with_model_input(objects: DataFrame) -> DataFrame:
    """Replace each file's `body` with `model_input`, the input text for the extraction model."""
    parsed = with_nested_blocks(decode_pages(objects))
    return parsed.withColumn("model_input", page_text(col("blocks"))).drop("blocks")


def group_by_model_input(objects: DataFrame) -> DataFrame:
    """Count the files sharing each pending model input, and flag the inputs that need a call.

    No call is needed if the input is empty or matches an archived file. Only hashes are shuffled.
    """
    is_pending = has_prefix(PENDING_PREFIX)
    return (
        with_model_input(objects.filter(is_page_file(PENDING_PREFIX, ARCHIVE_PREFIX)))
        .groupBy(
            sha256("model_input").alias("input_key"),
            total_length("model_input").alias("input_chars"),
        )
        .agg(
            count_if(is_pending).alias("pending_files"),
            count_if(~is_pending).alias("archived_files"),
            F.min(when(is_pending, col("object_key"))).alias("first_key"),
        )
        .filter("pending_files > 0")
        .withColumn("needs_call", expr("input_chars > 0 AND archived_files = 0"))
    )


def html_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched page's text blocks in order, using the same nesting as the news load."""
    pages = extract_fetch_blocks(read_input(spark, data_dir, "page_fetches"))
    return explode_blocks(pages, "fetch_id", col("blocks"))


def html_blocks_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text blocks from malformed HTML without duplicating text in unclosed paragraphs."""
    pages = read_for_parsing(spark, data_dir, "pages")
    return explode_blocks(pages, "page_id", flat_blocks(col("html")))


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each fetched page to the plain text that is sent to the extraction model."""
    return (
        extract_fetch_blocks(read_input(spark, data_dir, "page_fetches"))
        .withColumn("model_input", page_text(col("blocks")))
        .select(
            "fetch_id",
            size("blocks").alias("block_count"),
            total_length("model_input").alias("input_chars"),
            "model_input",
        )
    )


def shared_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pending files with identical model input to avoid paying for duplicate model calls."""
    return group_by_model_input(read_for_parsing(spark, data_dir, "bucket_objects"))

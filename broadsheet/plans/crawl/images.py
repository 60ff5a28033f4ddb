"""Extract image URLs from article pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, count, explode_outer, length

from broadsheet.functions.markup import attribute_values
from broadsheet.functions.urls import ARTICLE_PATTERN, resolve
from broadsheet.plans.crawl.links import filter_article_fetches, filter_web_urls
from broadsheet.session import materialize, new_work_dir
from broadsheet.sources.inputs import read_for_parsing
from broadsheet.sources.tables import Table

# Maximum length of the image table's URL column.
MAX_URL_LENGTH = 258
IMAGE_SCHEMA = "fetch_id bigint, image_url string, uses bigint, fits boolean"


def extract_page_images(
    fetches: DataFrame, pattern: str = ARTICLE_PATTERN
) -> DataFrame:
    """Return the image URLs of each article fetch.

    `uses` counts a URL's occurrences on the page, and `fits` flags URLs within `MAX_URL_LENGTH`.
    """
    image_sources = array_remove(attribute_values("html", "img", "src"), "")
    return (
        filter_article_fetches(fetches, pattern)
        .select(
            "fetch_id",
            filter_web_urls(resolve(col("url"), image_sources)).alias("images"),
        )
        .distinct()
        .select("fetch_id", explode_outer("images").alias("image_url"))
        .filter("image_url IS NOT NULL")
        .groupBy("fetch_id", "image_url")
        .agg(count("*").alias("uses"))
        .withColumn("fits", length("image_url") <= MAX_URL_LENGTH)
    )


def image_extract(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write image URLs to the image table and quarantine those that exceed its length limit."""
    out = out or new_work_dir(spark, "images")
    extracted = materialize(
        extract_page_images(read_for_parsing(spark, data_dir, "page_fetches"))
    )
    images = Table(spark, f"{out}/images", IMAGE_SCHEMA)
    quarantine = Table(spark, f"{out}/quarantine", IMAGE_SCHEMA)
    images.replace(extracted.filter("fits"))
    quarantine.replace(extracted.filter("NOT fits"))
    return images.read().unionByName(quarantine.read())

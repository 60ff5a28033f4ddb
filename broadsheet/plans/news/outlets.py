"""Canonical outlet names. Extracted origins vary in spelling and may be a hostname or blank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from broadsheet.functions.text import normalize_nfc, outlet
from broadsheet.operators.ranking import earliest_per_key
from broadsheet.operators.skew import broadcast_or_salted_join
from broadsheet.plans.extraction.replies import read_validated_calls
from broadsheet.plans.news.provenance import NEWS_PROVENANCE_SQL, trace_sources
from broadsheet.session import materialize, new_work_dir
from broadsheet.sources.inputs import read_input
from broadsheet.sources.tables import Table


class OutletDirectory:
    """Lookup tables under `path` that map `hosts` and `articles` to their outlets.

    Origins are trimmed, lowercased and NFC-normalized before comparison. A host maps to the most
    frequent outlet name among the articles fetched from it, with ties broken lexicographically,
    and falls back to the hostname. An article's `basis` records how its outlet was resolved: from
    an origin that is a 'name' or a 'host', or, if the origin is blank, from the 'site' it was
    fetched from. If there is no such site, the basis is 'unknown' and the outlet is null.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.hosts = Table(spark, f"{path}/hosts", "host string, outlet string")
        schema = "id bigint, origin string, basis string, outlet string"
        self.articles = Table(spark, f"{path}/articles", schema)

    def rebuild(
        self, news: DataFrame, validated_calls: DataFrame, fetches: DataFrame
    ) -> None:
        """Overwrite both tables. Name counts are pre-aggregated map-side; hot hosts are salted."""
        hosts = materialize(fetches.select("host").distinct())
        articles = _with_outlet_match(
            trace_sources(news, validated_calls, fetches, "origin"), hosts
        )
        self.hosts.replace(
            _resolve_outlet_names(hosts, articles.filter("basis = 'name'"))
        )

        needs_lookup = col("basis").isin("host", "site")
        resolved_by_host = broadcast_or_salted_join(
            articles.filter(needs_lookup), self.hosts.read(), ["host"], ["id"]
        )
        remaining = articles.filter(~needs_lookup).withColumn(
            "outlet", expr("nullif(spelling, '')")
        )
        self.articles.replace(remaining.unionByName(resolved_by_host))


def _with_outlet_match(lineage: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add `spelling` and `basis`, overriding `host` when the normalized origin is a known host."""
    normalized_origin = normalize_nfc(outlet("origin")).alias("spelling")
    normalized = materialize(lineage.select("id", "origin", "host", normalized_origin))
    known_hosts = hosts.selectExpr("host AS spelling", "true AS is_host")
    classified = broadcast_or_salted_join(
        normalized, known_hosts, ["spelling"], ["id"], "left"
    ).selectExpr(
        "id",
        "origin",
        "spelling",
        "if(is_host, spelling, host) AS host",
        "CASE WHEN is_host THEN 'host' WHEN spelling <> '' THEN 'name'"
        " WHEN host IS NOT NULL THEN 'site' ELSE 'unknown' END AS basis",
    )
    return materialize(classified)


def _resolve_outlet_names(hosts: DataFrame, named_articles: DataFrame) -> DataFrame:
    name_counts = (
        named_articles.filter("host IS NOT NULL").groupBy("host", "spelling").count()
    )
    top_names = earliest_per_key(name_counts, ["host"], [-col("count"), "spelling"])
    return hosts.join(top_names, "host", "left").withColumn(
        "outlet", coalesce("spelling", "host")
    )


def outlet_directory(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each stored article's resolved outlet alongside its model-extracted origin."""
    news, fetches = (
        read_input(spark, data_dir, name) for name in ("news", "page_fetches")
    )
    directory = OutletDirectory(spark, out or new_work_dir(spark, "outlets"))
    directory.rebuild(news, read_validated_calls(spark, data_dir), fetches)
    return directory.articles.read()


OUTLET_DIRECTORY_SQL = f"""
WITH articles AS (
    SELECT id, origin, host AS site, nfc_normalize(lower(trim(origin, ' '))) AS spelling,
           CASE WHEN spelling IN (SELECT f.host FROM page_fetches f) THEN 'host'
                WHEN spelling <> '' THEN 'name' WHEN site IS NOT NULL THEN 'site'
                ELSE 'unknown' END AS basis
    FROM news JOIN ({NEWS_PROVENANCE_SQL}) USING (id)
    LEFT JOIN (SELECT DISTINCT fetch_id, host FROM page_fetches) USING (fetch_id)
), names AS (
    SELECT site AS host, first(spelling ORDER BY votes DESC, spelling) AS name
    FROM (SELECT site, spelling, count(*) AS votes FROM articles WHERE basis = 'name' GROUP BY ALL)
    GROUP BY site
)
SELECT id, origin, basis,
       CASE basis WHEN 'name' THEN spelling WHEN 'host' THEN coalesce(name, spelling)
            ELSE coalesce(name, site) END AS outlet
FROM articles LEFT JOIN names ON host = if(basis = 'host', spelling, site)
"""

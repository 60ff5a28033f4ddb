"""Layout validation and item grounding checks for model-generated newsletters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    substr,
    when,
)

from broadsheet.functions.text import normalize_for_matching, non_empty_lines
from broadsheet.operators.day_ranges import slot
from broadsheet.operators.skew import salted_join
from broadsheet.plans.newsletter.selection import (
    ELIGIBLE_NEWS_SQL,
    ITEMS_PER_ISSUE,
    resolve_date_ranges,
)
from broadsheet.plans.newsletter.writing import HEADER_PREFIX, ITEM_PREFIX, SEPARATOR
from broadsheet.session import materialize
from broadsheet.sources.inputs import read_for_parsing, read_input

# The layout disallows list bullets and labels in front of an item's fields.
BULLET_PATTERN = r"\A[*+-] "
FIELD_LABEL_PATTERN = "titulo:|resumo:"
# Maps each violation to a SQL predicate over the columns computed by `check_layout`.
LAYOUT_VIOLATIONS = {
    "no_header": "NOT header_ok",
    "item_count": f"item_count NOT BETWEEN 1 AND {ITEMS_PER_ISSUE}",
    "missing_separator": "separators < item_count - 1",
    "bullets": "bullet_lines > 0",
    "field_labels": "label_lines > 0",
    "bad_source": "bad_sources > 0",
}

# Matches an item heading and its body; the capture group holds the last body line, the source.
_ITEM_PATTERN = rf"(?dm)^{ITEM_PREFIX}.*+(?:\n(?!{ITEM_PREFIX}|{SEPARATOR}$)(.*+))*+"


def _non_empty_markdown_lines() -> Column:
    return non_empty_lines(coalesce("markdown", lit("")), " \t\r")


def first_layout_violation() -> Column:
    """Return the first of `LAYOUT_VIOLATIONS` in a `check_layout` row, or null if it passed."""
    return coalesce(
        *(when(expr(predicate), name) for name, predicate in LAYOUT_VIOLATIONS.items())
    )


def check_layout(issues: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Count each issue's items, separators and layout violations, and add a `passed` flag.

    Only `issue_id` and `passthrough_cols` are kept from the input.
    """

    def count_lines(predicate) -> Column:
        return size(F.filter("lines", predicate))

    sources = regexp_extract_all(array_join("lines", "\n"), lit(_ITEM_PATTERN), 1)
    metrics = issues.withColumn("lines", _non_empty_markdown_lines()).select(
        "issue_id",
        *passthrough_cols,
        coalesce(get("lines", 0).startswith(HEADER_PREFIX), lit(False)).alias(
            "header_ok"
        ),
        count_lines(lambda line: line.startswith(ITEM_PREFIX)).alias("item_count"),
        count_lines(lambda line: line == SEPARATOR).alias("separators"),
        count_lines(lambda line: line.rlike(BULLET_PATTERN)).alias("bullet_lines"),
        count_lines(lambda line: lower(line).rlike(FIELD_LABEL_PATTERN)).alias(
            "label_lines"
        ),
        size(F.filter(sources, lambda s: (s == "") | (s != lower(s)))).alias(
            "bad_sources"
        ),
    )
    return metrics.withColumn("passed", first_layout_violation().isNull())


def match_items_to_articles(
    issues: DataFrame, requests: DataFrame, news: DataFrame
) -> DataFrame:
    """Match items to articles by title and classify each as 'in_range', 'out_of_range' or 'unknown'.

    `news` is pre-aggregated to the minimum id per title and day, which avoids a many-to-many join
    on titles that are frequent on both sides.
    """
    title_lines = F.filter(
        _non_empty_markdown_lines(), lambda line: line.startswith(ITEM_PREFIX)
    )
    titles = materialize(
        issues.select(
            "issue_id", "request_id", posexplode(title_lines).alias("n", "title")
        )
        .withColumn("title", substr("title", lit(len(ITEM_PREFIX) + 1)))
        .withColumn("story", normalize_for_matching("title"))
    )
    items = salted_join(
        titles, resolve_date_ranges(requests), ["request_id"], ["issue_id"], "left"
    )
    title_lookup = (
        news.groupBy(
            normalize_for_matching("title").alias("story"),
            slot(col("collected_at")).alias("slot"),
        )
        .agg(F.min("id").alias("id"))
        .groupBy("story")
        .agg(
            F.min("id").alias("any_id"),
            collect_list(struct("slot", "id")).alias("days"),
        )
    )
    first_slot = slot(col("first_day"))
    last_slot = slot(col("last_day"))
    eligible_days = F.filter(
        "days", lambda entry: entry["slot"].between(first_slot, last_slot)
    )
    return (
        salted_join(items, title_lookup, ["story"], ["issue_id", "n"], "left")
        .withColumn("eligible_id", array_min(eligible_days["id"]))
        .selectExpr(
            "issue_id",
            "n + 1 AS item_no",
            "title",
            "nvl2(eligible_id, 'in_range', nvl2(any_id, 'out_of_range', 'unknown')) AS verdict",
            "coalesce(eligible_id, any_id) AS news_id",
        )
    )


def issue_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate model-generated newsletters against the layout required by their prompt."""
    return check_layout(read_for_parsing(spark, data_dir, "newsletter_issues"))


def issue_item_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model-generated item matches a stored article in the requested range."""
    issues = read_for_parsing(spark, data_dir, "newsletter_issues")
    requests, news = (
        read_input(spark, data_dir, name) for name in ("newsletter_requests", "news")
    )
    return match_items_to_articles(issues, requests, news)


_ISSUE_LINES_SQL = r"""
SELECT issue_id, request_id, n, trim(piece, e' \t\r') AS line
FROM (SELECT issue_id, request_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS n
      FROM (SELECT *, string_split(markdown, chr(10)) AS pieces FROM newsletter_issues))
WHERE line <> ''
"""

ISSUE_LAYOUT_CHECK_SQL = f"""
WITH lines AS (
    SELECT *, count(*) FILTER (line LIKE '### %' OR line = '---')
              OVER (PARTITION BY issue_id ORDER BY n) AS section
    FROM ({_ISSUE_LINES_SQL})
), bad_items AS (
    SELECT issue_id FROM lines GROUP BY issue_id, section
    HAVING arg_min(line, n) LIKE '### %'
       AND (count(*) = 1 OR arg_max(line, n) <> lower(arg_max(line, n)))
), counted AS (
    SELECT issue_id, coalesce(arg_min(line, n) LIKE '## %', false) AS header_ok,
           CAST(count(*) FILTER (line LIKE '### %') AS INT) AS item_count,
           CAST(count(*) FILTER (line = '---') AS INT) AS separators,
           CAST(count(*) FILTER (left(line, 2) IN ('* ', '- ', '+ ')) AS INT) AS bullet_lines,
           CAST(count(*) FILTER (line ILIKE '%titulo:%' OR line ILIKE '%resumo:%') AS INT)
           AS label_lines,
           (SELECT CAST(count(*) AS INT) FROM bad_items b WHERE b.issue_id = i.issue_id)
           AS bad_sources
    FROM newsletter_issues i LEFT JOIN lines USING (issue_id) GROUP BY i.issue_id
)
SELECT *, header_ok AND item_count BETWEEN 1 AND 7 AND separators >= item_count - 1
          AND bullet_lines = 0 AND label_lines = 0 AND bad_sources = 0 AS passed
FROM counted
"""

ISSUE_ITEM_GROUNDING_SQL = rf"""
WITH items AS (
    SELECT issue_id, request_id, substr(line, 5) AS title,
           CAST(row_number() OVER (PARTITION BY issue_id ORDER BY n) AS INT) AS item_no
    FROM ({_ISSUE_LINES_SQL}) WHERE line LIKE '### %'
)
SELECT issue_id, item_no, i.title,
       CASE WHEN count(e.id) > 0 THEN 'in_range' WHEN count(n.id) > 0 THEN 'out_of_range'
            ELSE 'unknown' END AS verdict,
       coalesce(min(e.id), min(n.id)) AS news_id
FROM items i
LEFT JOIN news n ON lower(trim(regexp_replace(i.title, '[ \t\r\n]+', ' ', 'g'), ' '))
                  = lower(trim(regexp_replace(n.title, '[ \t\r\n]+', ' ', 'g'), ' '))
LEFT JOIN ({ELIGIBLE_NEWS_SQL}) e ON e.request_id = i.request_id AND e.id = n.id
GROUP BY issue_id, item_no, i.title
"""

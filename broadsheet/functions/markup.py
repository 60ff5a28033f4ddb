"""Regular expressions for tokenizing HTML and extracting attribute values.

The patterns behave the same in Java and Python, with the case-insensitive and DOTALL flags set.
Quantifiers are possessive, so malformed markup costs no more than well-formed markup. A truncated
comment, script or tag extends to the end of the page. Each pattern matches what follows a '<'.
"""

from __future__ import annotations

from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
    zip_with,
)

from broadsheet.functions.binding import let, prefix_scan
from broadsheet.functions.entities import decode_entities

_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
# Equivalent to [^<]*+, which is several times slower in Java.
_TEXT = r"(?>[^<]*)"

TAG_NAME = r"[a-z][^\s/>]*+"
# A tag's attributes up to the last one with a value. Only quoted values can contain a '>'.
ASSIGNMENTS = rf"(?:[^>=]*+{_VALUE})*+"
# Everything after a tag's name.
TAG_REST = rf"(?:>|{ASSIGNMENTS}[^>]*+>?)"


def tag_name_pattern(*names: str) -> str:
    """Build a pattern that matches any of the tag `names` exactly."""
    return rf"(?:{'|'.join(names)})(?![^\s/>])"


def _raw_text_element_pattern(name: str) -> str:
    start_tag = rf"{tag_name_pattern(name)}{ASSIGNMENTS}(?:[^>]++(?<!/))?+>"
    return rf"{start_tag}(?:[^<]+|<(?!/{tag_name_pattern(name)}))*+[^>]*+>?"


# Comments, scripts, styles and declarations, which are treated as neither tags nor text.
IGNORED = "|".join(
    [
        r"!--.*?(?:-->|(?!.))",
        _raw_text_element_pattern("script"),
        _raw_text_element_pattern("style"),
        r"[!?][^>]*+>?",
    ]
)
# Any non-text token.
MARKUP = rf"/{TAG_NAME}{TAG_REST}|{IGNORED}|{TAG_NAME}{TAG_REST}"


def tokens_until_pattern(stop: str, token: str = MARKUP) -> str:
    """Build a pattern for text and whole tokens up to '<' + `stop` outside comments and values."""
    return rf"{_TEXT}(?:<(?!{stop})(?:{token}|){_TEXT})*+"


def strip_templates(html: Column) -> Column:
    """Replace each template element in `html` with an ignored token, at any nesting depth."""
    name = tag_name_pattern("template")
    tag_pattern = rf"{name}{ASSIGNMENTS}(?:[^>]++(?<!/))?+>|/{name}{TAG_REST}"
    segment_pattern = lit(
        rf"(?is)\G(<(?:{tag_pattern})|)({tokens_until_pattern(tag_pattern)})"
    )
    tags, segments = (
        regexp_extract_all(html, segment_pattern, group) for group in (1, 2)
    )

    def delta(tag: Column) -> Column:
        return when(tag == "", 0).when(tag.startswith("</"), -1).otherwise(1)

    def keep_top_level(balances: Column) -> Column:
        # Unmatched end tags are ignored, so depth is 0 where the balance is at its running minimum.
        running_min = prefix_scan(balances, least)
        depths = zip_with(balances, running_min, lambda x, low: x - least(low, lit(0)))
        return zip_with(
            depths, segments, lambda depth, segment: when(depth == 0, segment)
        )

    stripped = array_join(
        let(prefix_scan(transform(tags, delta), add), keep_top_level), "<!>"
    )
    return when(html.rlike("(?i)<template"), stripped).otherwise(html)


def attribute_values(html: Column | str, tag: str, attribute: str) -> Column:
    """Extract the decoded `attribute` of each `tag` start tag that has one, in document order.

    If a tag repeats the attribute, the last one is used. A missing value yields an empty string.
    """
    target_attr = rf"({attribute}(?![^\s/>=])(?:\s*+{_VALUE})?+)"
    other_attr = rf"[^\s/>][^\s/>=]*+(?:\s*+{_VALUE})?+"
    pattern = rf"(?is)\G{tokens_until_pattern(tag_name_pattern(tag))}<{tag}(?:[\s/]++|{target_attr}|{other_attr})*+>"
    assignments = array_remove(regexp_extract_all(html, lit(pattern), 1), "")
    return transform(transform(assignments, _extract_assigned_value), decode_entities)


def _extract_assigned_value(assignment: Column) -> Column:
    return regexp_extract(assignment, r"""(?s)=\s*+(["']?)(.*)\1\z""", 2)

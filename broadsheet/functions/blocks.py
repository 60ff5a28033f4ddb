"""Extract a page's paragraphs and headings as an array of (tag, text) in start-tag order.

Malformed pages leave paragraphs unclosed, and there are two ways to parse them. `with_nested_blocks`
lets an unclosed paragraph contain what follows, and produces the extraction model's input;
`flat_blocks` closes it at the next block, so that no text is duplicated.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    try_element_at,
)
from pyspark.sql.types import StructType

from broadsheet.functions import markup
from broadsheet.functions.entities import decode_entities
from broadsheet.functions.text import strip

# The elements whose text makes up an article.
BLOCK_TAGS = ("p", "h1", "h2", "h3")
# Additional end tags that close a block in `flat_blocks`.
CONTAINER_TAGS = ("article", "body", "div", "footer")
# HTML's void elements, which have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Characters of HTML and block text that a task buffers before emitting an output batch.
OUTPUT_CHARS = 512 << 10

_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_BLOCKS_TYPE = pa.list_(pa.struct([("tag", pa.string()), ("text", pa.string())]))
# Captures text, then either an end tag's name or a start tag's name and any self-closing slash.
_TEXT_THEN_TAG = re.compile(
    rf"""([^<]*+(?:<(?![a-z!?]|/[a-z])[^<]*+)*+)
    (?:<(?:/({markup.TAG_NAME}){markup.TAG_REST}
          |{markup.IGNORED}
          |({markup.TAG_NAME})(?:>|{markup.ASSIGNMENTS}(?:>|[^>]*?(/?)>))
          |.*))?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


def with_nested_blocks(
    pages: DataFrame, tags: Collection[str] = BLOCK_TAGS, tolerant: bool = False
) -> DataFrame:
    """Replace `html` with `blocks`, each including the text of all its descendants.

    Parsing needs a stack, so it runs in Python. Unclosed paragraphs can make a page's blocks far
    larger than the page, so rows are emitted in batches of about `OUTPUT_CHARS` characters. With
    `tolerant`, an unparseable page gets null blocks instead of failing the job. All other columns
    also pass through Python, so select only those that are needed.
    """

    def parse(page: str | None) -> list[tuple[str, str]] | None:
        try:
            return parse_blocks(page or "", tags)
        except Exception:
            if tolerant:
                return None
            raise

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("html")
            parsed = []
            cache = {}
            buffered_chars = 0
            for end, html in enumerate(batch["html"], 1):
                page = html.as_py()
                blocks = cache[page] = cache[page] if page in cache else parse(page)
                parsed.append(blocks)
                buffered_chars += len(page or "") + sum(
                    len(text) for _, text in blocks or ()
                )
                if buffered_chars >= OUTPUT_CHARS or end == len(batch):
                    output_batch = passthrough.slice(end - len(parsed), len(parsed))
                    yield output_batch.append_column(
                        "blocks", pa.array(parsed, _BLOCKS_TYPE)
                    )
                    parsed, cache, buffered_chars = [], {}, 0

    blocks_field = StructType.fromDDL("blocks array<struct<tag: string, text: string>>")
    return pages.mapInArrow(
        parse_batches, StructType([*pages.drop("html").schema, *blocks_field])
    )


def _decode_entities(text: str) -> str:
    # Python rejects very long integer strings, and eight digits already exceed the Unicode range.
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text) if "&#" in text else text)


def parse_blocks(
    html: str, tags: Collection[str] = BLOCK_TAGS
) -> list[tuple[str, str]]:
    """Parse one page into nested blocks.

    A start tag never closes an element. An end tag closes the nearest matching open element and
    its descendants, and is ignored if there is no match. Text inside a template is dropped.
    """
    # Each element is [name, start, end], where start and end delimit its slice of `texts`.
    texts = []
    blocks = []
    stack = []
    open_count = defaultdict(int)
    for text, end_tag, start_tag, self_closing in _TEXT_THEN_TAG.findall(html):
        if text and not open_count["template"]:
            texts.append(_decode_entities(text) if "&" in text else text)
        if start_tag:
            name = start_tag.lower()
            element = [name, len(texts), None]
            if name in tags:
                blocks.append(element)
            if self_closing or name in VOID_TAGS:
                element[2] = len(texts)
            else:
                stack.append(element)
                open_count[name] += 1
        elif open_count[name := end_tag.lower()]:
            while True:
                element = stack.pop()
                element[2] = len(texts)
                open_count[element[0]] -= 1
                if element[0] == name:
                    break
    return [(name, "".join(texts[start:end]).strip()) for name, start, end in blocks]


def flat_blocks(html: Column, tags: Collection[str] = BLOCK_TAGS) -> Column:
    """Extract blocks that end at the next block, a block or container end tag, or end of input."""
    start_tag = markup.tag_name_pattern(*tags)
    boundary = f"{start_tag}|/{markup.tag_name_pattern(*tags, *CONTAINER_TAGS)}"
    block_pattern = (
        rf"(?is)\G{markup.tokens_until_pattern(start_tag)}"
        rf"(<{start_tag}{markup.ASSIGNMENTS}[^>]*+>{markup.tokens_until_pattern(boundary)})"
    )
    text_pattern = rf"(?is)(?:<(?:{markup.MARKUP}))*+(<?[^<]*+)"

    def parse_block(source: Column) -> Column:
        tag = lower(regexp_extract(source, rf"(?i)<({markup.TAG_NAME})", 1))
        texts = transform(
            regexp_extract_all(source, lit(text_pattern), 1), decode_entities
        )
        return struct(tag.alias("tag"), strip(concat_ws("", texts)).alias("text"))

    raw_blocks = regexp_extract_all(markup.strip_templates(html), lit(block_pattern), 1)
    return transform(raw_blocks, parse_block)


def page_text(blocks: Column) -> Column:
    """Build the extraction model's input: each block's text followed by one LF."""
    return concat_ws("\n", blocks["text"], lit(""))


def headline_and_lead(blocks: Column) -> tuple[Column, Column]:
    """Return the text of the first non-empty h1 and the next non-empty block; null if missing."""
    non_empty = F.filter(blocks, lambda block: block["text"] != "")
    pos = nullif(array_position(non_empty["tag"], "h1").cast("int"), lit(0))
    return (
        try_element_at(non_empty, pos)["text"],
        try_element_at(non_empty, pos + 1)["text"],
    )

"""Tests comparing column expressions with the standard library on thousands of random inputs."""

from __future__ import annotations

import html
import random
import tracemalloc
from functools import partial
from html.entities import html5
from urllib.parse import urljoin

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, size, struct

from broadsheet.functions import (
    blocks,
    entities,
    keys,
    markup,
    strict_json,
    text,
    times,
    urls,
)
from tests import by_hand
from tests.support import parse_timestamp

MARKUP_FRAGMENTS = [
    *"<p> </p> <P> <p/> <h1> </H1> <h2> </h2> <h3> <h4>".split(),
    *"<pre> <div> </div> <b> </b> </span>".split(),
    *"<br> </br> <template> </template> </footer> &amp; &amp;lt; &#233; &nbsp; &copy é x".split(),
    *("<p class='a>b'>", '<a title="<p>" href=/x/>'),
    *('<A HREF=\'a"b\' href = "?a&b&lt;">', "<a href>"),
    *(
        "<abbr href=no>",
        "<a data-href=no>",
        "<a/href=1 >",
        "<i title='<a href=no>'>",
        "<i it's>",
    ),
    *(
        "<!-- <p><a href=no> -->",
        "<script>'</p><a href=no>'</script >",
        "<STYLE>p>a</style>",
    ),
    *("<!DOCTYPE html>", "<?xml ?>", "<script/>", " ", "\r\n", " < ", "<3", ">"),
]


def generate_random_strings(fragments, count, max_fragments):
    rng = random.Random(7)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def evaluate_expression(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def assert_matches_reference(
    spark, expression, reference_fn, values, data_type="string"
):
    for value, actual in zip(
        values, evaluate_expression(spark, expression, values, data_type), strict=True
    ):
        assert actual == reference_fn(value), repr(value)


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)).map("".join))
def test_block_parser_matches_stdlib_parser(page):
    assert blocks.parse_blocks(page) == by_hand.nested_blocks(page)


@given(st.text("<>/=\"'! -pa&;"))
def test_block_parser_handles_arbitrary_text(page):
    assert all(tag == "p" for tag, _ in blocks.parse_blocks(page))


def test_unclosed_paragraph_includes_following_paragraphs_only_in_nested_mode(spark):
    page = ["<div><p>a<p>b</div><p>c"]
    nested_df = blocks.with_nested_blocks(spark.createDataFrame([page], "html string"))
    assert nested_df.first().blocks == [("p", "ab"), ("p", "b"), ("p", "c")]
    assert evaluate_expression(spark, blocks.flat_blocks, page) == [
        [("p", "a"), ("p", "b"), ("p", "c")]
    ]


def test_flat_blocks(spark):
    assert_matches_reference(
        spark,
        blocks.flat_blocks,
        by_hand.flat_blocks,
        generate_random_strings(MARKUP_FRAGMENTS, 3_000, 30),
    )


def test_template_content_is_excluded_at_any_depth(spark):
    pages = [
        "</template><p>a"
        + "<template>" * depth
        + "LEAK<p>ghost</template>" * depth
        + "b"
        for depth in (9, 50, 5_000)
    ]
    assert evaluate_expression(spark, blocks.flat_blocks, pages) == [[("p", "ab")]] * 3


def test_block_parser_handles_very_long_character_references():
    page = f"<p>&#{'9' * 5_000};&#{'0' * 5_000}65;&#{'0' * 5_000}"
    assert blocks.parse_blocks(page) == [("p", "\ufffdA\ufffd")]


def test_parser_output_batch_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(blocks, "OUTPUT_CHARS", 10_000)
    pages_df = spark.createDataFrame([], "id bigint, html string")
    monkeypatch.setattr(type(pages_df), "mapInArrow", lambda _, func, schema: func)
    batch = pa.record_batch({"id": range(5), "html": ["<p>x" * 100] * 5})
    output_batches = list(blocks.with_nested_blocks(pages_df)([batch]))
    assert [output_batch["id"].to_pylist() for output_batch in output_batches] == [
        [0, 1],
        [2, 3],
        [4],
    ]


def test_parser_peak_memory_is_bounded_for_large_batches(spark, monkeypatch):
    pages_df = spark.createDataFrame([], "id bigint, html string")
    monkeypatch.setattr(type(pages_df), "mapInArrow", lambda _, func, schema: func)
    parse = blocks.with_nested_blocks(pages_df)
    html_pages = [f"<script>{'x' * 20_000}</script><p>{n}" for n in range(1_000)]
    batch = pa.record_batch({"id": range(1_000), "html": html_pages})
    tracemalloc.start()
    try:
        actual = [
            page
            for output_batch in parse([batch])
            for page in output_batch["blocks"].to_pylist()
        ]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == [[{"tag": "p", "text": str(n)}] for n in range(1_000)]
    assert peak < batch.nbytes / 4


def test_attribute_values(spark):
    assert_matches_reference(
        spark,
        lambda page: markup.attribute_values(page, "a", "href"),
        lambda page: by_hand.attribute_values(page, "a", "href"),
        generate_random_strings(MARKUP_FRAGMENTS, 3_000, 30),
    )


def test_large_malformed_pages_do_not_hang_or_overflow_stack(spark):
    fragments = [
        "<a ",
        "<!--",
        "<script>",
        "<a href='",
        "< ",
        "<b>",
        "&",
        "<template>",
        "<a x=1 ",
    ]
    pages = ["<a href=first><p>" + fragment * 100_000 for fragment in fragments]
    hrefs = evaluate_expression(
        spark, lambda page: markup.attribute_values(page, "a", "href"), pages
    )
    assert hrefs == [["first"]] * len(pages)
    assert evaluate_expression(
        spark, lambda page: size(blocks.flat_blocks(page)), pages
    ) == [1] * len(pages)
    assert [len(blocks.parse_blocks(page)) for page in pages] == [1] * len(pages)


def test_entities(spark):
    code_points = [
        *range(200),
        0xD800,
        0xFDD0,
        0xFEFF,
        0xFFFE,
        0x1F600,
        0x10FFFF,
        0x110000,
        10**30,
    ]
    values = [f"a&{name}b" for name in html5]
    values += [
        template.format(code)
        for code in code_points
        for template in ("&#{};", "&#x{:X}z", "&#00{}")
    ]
    values += generate_random_strings(
        ["&", "#", "x", ";", "amp", "lt", "not", "in", "copy", "6", "=", " "], 3_000, 8
    )
    assert_matches_reference(spark, entities.decode_entities, html.unescape, values)


def make_url_resolver(base_url):
    return lambda href: urls.resolve(lit(base_url), array(href))[0]


def test_resolves_rfc_3986_examples(spark):
    base_url = "http://a/b/c/d;p?q"
    hrefs = """g:h g ./g g/ /g //g ?y g?y #s g#s g?y#s ;x g;x . ./ .. ../ ../g ../.. ../../g
        ../../../g /./g /../g g. .g g.. ..g ./../g ./g/. g/./h g/../h g?y/../x g#s/../x""".split()
    assert_matches_reference(
        spark, make_url_resolver(base_url), lambda href: urljoin(base_url, href), hrefs
    )


def test_resolves_random_urls(spark):
    fragments = [
        "/",
        "/",
        ".",
        "..",
        "a",
        "É",
        "?",
        "#",
        ":",
        "http:",
        " ",
        "%2e",
        "\n",
    ]
    hrefs = generate_random_strings(fragments, 1_500, 7)
    for base_url in ("https://h", "https://H:1/a/../b//c?x/y#f/g"):
        assert_matches_reference(
            spark,
            make_url_resolver(base_url),
            partial(by_hand.resolve, base_url),
            hrefs,
        )


def test_strict_json(spark):
    def is_json(value):
        try:
            by_hand.parse_json(value)
        except ValueError:
            return False
        return True

    fragments = [
        *"{}[],: \n1-.0e'\"\\\t\x0c",
        '"a"',
        '"a":',
        "null",
        "NaN",
        '{"a":1}',
        ',"end":true}',
    ]
    edge_cases = [
        '1,"end":true}',
        '1],"end":true}',
        "﻿1",
        '"\\u00e9"',
        '"\\x"',
        "1e999",
        "/**/1",
    ]
    nested = generate_random_strings(
        ["[", "]", "[1]", "{", "}", '{"a":', ",", "[]", '"b":2'], 6_000, 7
    )
    assert_matches_reference(
        spark,
        strict_json.is_json,
        is_json,
        edge_cases + nested + generate_random_strings(fragments, 6_000, 5),
    )


def test_json_validation_has_no_depth_or_length_limit(spark):
    deep_json = '[{"a":' * 20_000 + "1" + "}]" * 20_000
    long_key = '{"' + "k" * 60_000 + '":1}'
    cases = {
        deep_json: True,
        deep_json[:-2] + "]}": False,
        "9" * 1_200: True,
        long_key: True,
    }
    assert_matches_reference(spark, strict_json.is_json, cases.get, list(cases))


def test_json_members_preserve_types_and_use_last_duplicate_key(spark):
    def extract_typed_member(value):
        member = strict_json.extract_members(value, ["a"])["a"]
        return struct(strict_json.as_string(member), strict_json.as_integer(member))

    cases = {
        '{"a":1,"a":"x"}': ("x", None),
        '{"a":"x","a":-9223372036854775808}': (None, -(2**63)),
        '{"a":"x","a":null}': (None, None),
        '{"b":{"a":1,"a":2},"\\u0061":"7"}': ("7", None),
        '{"a":1,"a":{"b":1,"b":2}}': (None, None),
        '{"a":1,"a":' + "9" * 1_200 + "}": (None, None),
        '{"' + "k" * 60_000 + '":' + "[" * 1_100 + "]" * 1_100 + ',"a":-5}': (None, -5),
        '{"a":1e2}': (None, None),
        '{"A":1}': (None, None),
        '[{"a":1}]': (None, None),
    }
    assert_matches_reference(spark, extract_typed_member, cases.get, list(cases))


def test_utf8_decoding_and_line_splitting_match_python(spark):
    alphabet = "A\r\n\x80\xbf\xc2\xe0\xa0\xed\xef\xbb\xf0\x90\xf4\xff\x85"
    bodies = [
        value.encode("latin-1") for value in generate_random_strings(alphabet, 3_000, 7)
    ]
    assert_matches_reference(
        spark,
        lambda body: struct(text.decode_utf8_lenient(body), text.split_lines(body)),
        lambda body: (
            body.decode(errors="replace"),
            [line.decode(errors="replace") for line in body.splitlines()],
        ),
        bodies,
        "binary",
    )


def test_fingerprint_distinguishes_inputs_with_same_concatenation(spark):
    pairs = [("a:1", "b"), ("a", "1:b"), ("", "ab"), ("ab", "")]
    df = spark.createDataFrame(pairs, "x string, y string")
    assert df.select(text.fingerprint("x", "y")).distinct().count() == 4


def test_time_functions_in_session_timezone_dst_gap(spark):
    def build_time_fields(epoch_ms):
        timestamp = times.from_epoch_ms(epoch_ms)
        since_midnight = times.micros_between(
            times.timestamp_literal(parse_timestamp("2025-03-09")), timestamp
        )
        return struct(
            timestamp,
            times.hour_start(timestamp),
            times.format_time(timestamp),
            since_midnight,
        )

    assert evaluate_expression(
        spark, build_time_fields, [1_741_487_400_999], "bigint"
    ) == [
        (
            parse_timestamp("2025-03-09 02:30:00.999"),
            parse_timestamp("2025-03-09 02:00"),
            "02:30:00",
            9_000_999_000,
        )
    ]


def test_name_globs(spark):
    suffixes = ["a.txt", "ab.txt", "_.txt", "a.TXT", "x/a.txt", "a.txt\n", "aatxt"]
    object_keys = [f"in/{suffix}" for suffix in suffixes]
    df = spark.createDataFrame([(key,) for key in object_keys], "object_key string")
    assert df.filter(keys.is_visible_file("in/", name_glob="?.txt")).collect() == [
        ("in/a.txt",)
    ]

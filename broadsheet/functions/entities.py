"""Decode HTML entities in the JVM, with the same result as Python's `html.unescape`."""

from __future__ import annotations

from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    format_string,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    rtrim,
    substr,
    substring,
    transform,
    unhex,
    when,
)

from broadsheet.functions.binding import let

# Lookup table of "&name=" plus the entity's one or two characters, padded to two. Latin ones are
# most common, so they come first. One string is far cheaper to send to tasks than a huge map.
_NAMED_ENTITIES = "".join(
    f"&{name}={html5[name]:2}" for name in sorted(html5, key=html5.get)
)
# Legacy entity names that may omit the semicolon, longest first.
_UNTERMINATED_NAMES = sorted(
    (name for name in html5 if name[-1] != ";"), key=len, reverse=True
)
# Numeric entities 128 to 159 map to the Windows-1252 characters with those codes.
_WINDOWS_1252 = "".join(unescape(f"&#{code};") for code in range(128, 160))

_TOKEN = r"&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[A-Za-z0-9]*+;?|[^&]++"


def decode_entities(text: Column) -> Column:
    """Decode the HTML entities in `text` in a single pass."""

    def decode(token: Column) -> Column:
        return (
            when(~token.startswith("&"), token)
            .when(
                token.startswith("&#"),
                let(_parse_code_point(token), _decode_code_point),
            )
            .otherwise(
                let(
                    lit(_NAMED_ENTITIES),
                    lambda table: _decode_named_entity(token, table),
                )
            )
        )

    decoded = array_join(
        transform(regexp_extract_all(text, lit(_TOKEN), 0), decode), ""
    )
    return when(text.contains("&"), decoded).otherwise(text)


def _decode_named_entity(token: Column, table: Column) -> Column:
    """Decode `token` by exact entity name, falling back to its longest legacy-name prefix."""

    def decode_as(name: Column) -> Column:
        key_length = length(name) + 1

        def replace_entity(pos: Column) -> Column:
            characters = rtrim(substring(table, pos + key_length, 2))
            return when(pos > 0, concat(characters, substr(token, key_length)))

        return let(instr(table, concat(name, lit("="))), replace_entity)

    legacy_name = regexp_substr(token, lit(rf"\A&(?:{'|'.join(_UNTERMINATED_NAMES)})"))
    exact_match = when(token.endswith(";"), decode_as(token))
    return coalesce(exact_match, let(legacy_name, decode_as), token)


def _parse_code_point(entity: Column) -> Column:
    decimal = regexp_extract(entity, r"\A&#0*([0-9]{1,7});?\z", 1)
    hexadecimal = regexp_extract(entity, r"\A&#[xX]0*([0-9a-fA-F]{1,6});?\z", 1)
    candidates = (
        digits.try_cast("int") for digits in (decimal, conv(hexadecimal, 16, 10))
    )
    return coalesce(*candidates, lit(0))


def _decode_code_point(code: Column) -> Column:
    is_invalid = (code == 0) | (code > 0x10FFFF) | code.between(0xD800, 0xDFFF)
    is_control = ((code < 0x20) & ~code.isin(9, 10, 12, 13)) | (code == 0x7F)
    is_noncharacter = code.between(0xFDD0, 0xFDEF) | (code % 0x10000 >= 0xFFFE)
    return (
        when(is_invalid, "\N{REPLACEMENT CHARACTER}")
        .when(is_control | is_noncharacter, "")
        .when(code.between(128, 159), substring(lit(_WINDOWS_1252), code - 127, 1))
        .otherwise(F.decode(unhex(format_string("0000FEFF%08X", code)), "UTF-32"))
    )

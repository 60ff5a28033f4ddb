"""Strict JSON validation and parsing per RFC 8259.

Spark's JSON functions are lenient: they accept single quotes and NaN, ignore text after the first
value and coerce numbers to strings. They also fail on deep nesting and long numbers. This module
therefore validates input at the token level and only passes flat objects to Spark's parser.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    flatten,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    rpad,
    schema_of_variant,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from broadsheet.functions.binding import let, prefix_scan

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_LITERAL = r"true|false|null|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# A longer literal cannot be a 64-bit integer.
_MAX_LITERAL_LENGTH = 20
# A longer key cannot be a member name, even with every character escaped.
_MAX_KEY_LENGTH = 2_000
# Captures the next token. On invalid input, consumes the remainder and yields an empty token.
_TOKEN = rf"(?s)\G{_SPACE}(?:({_STRING}|{_LITERAL}|[\[\]{{}}:,])|.+)"

# Fast path for the common case: a flat object of short keys, strings and short literals.
_PLAIN_VALUE = rf"(?:{_STRING}|true|false|null|-?(?:0|[1-9][0-9]{{0,18}}))"
_PLAIN_MEMBER = rf'{_SPACE}"\w{{0,99}}"{_SPACE}:{_SPACE}{_PLAIN_VALUE}{_SPACE}'
_PLAIN_OBJECT = rf"\A{_SPACE}\{{{_PLAIN_MEMBER}(?:,{_PLAIN_MEMBER})*+\}}{_SPACE}\z"
# One root value followed by flat containers, where 's' is a string and 'v' any other value.
_VALID_STRUCTURE = (
    r"\A[sv](?:\[(?:[sv](?:,[sv])*+)?+\]|\{(?:s:[sv](?:,s:[sv])*+)?+\})*+\z"
)


def _with_tokens(text: Column, body: Callable[[Column, Column], Column]) -> Column:
    """Apply `body` to the tokens of `text` and the nesting depth after each; null if no tokens."""

    def delta(token: Column) -> Column:
        return when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)

    def with_depths(tokens: Column) -> Column:
        return when(
            size(tokens) > 0, body(tokens, prefix_scan(transform(tokens, delta), add))
        )

    return let(regexp_extract_all(text, lit(_TOKEN), 1), with_depths)


def _token_structure(tokens: Column, depths: Column) -> Column:
    """Encode token types by nesting level, with each container also a value in its parent level."""

    def encode_token(depth: Column, i: Column) -> Column:
        first_char = rpad(tokens[i], 1, "?")
        kind = translate(regexp_replace(first_char, r"[\w-]", "v"), '"', "s")
        level = depth + first_char.isin("]", "}").cast("int")
        entry = struct(level.alias("level"), i.alias("at"), kind.alias("kind"))
        parent_entry = struct(
            (depth - 1).alias("level"), i.alias("at"), lit("v").alias("kind")
        )
        return when(first_char.isin("[", "{"), array(entry, parent_entry)).otherwise(
            array(entry)
        )

    return array_join(sort_array(flatten(transform(depths, encode_token)))["kind"], "")


def _prune_container(tokens: Column, depths: Column) -> Column:
    """Rebuild a container with nested containers and long numbers nulled and long keys emptied."""

    def prune_token(depth: Column, i: Column) -> Column:
        token = tokens[i]
        is_long_key = (get(tokens, i + 1) == ":") & (length(token) > _MAX_KEY_LENGTH)
        return (
            when(token.isin("]", "}"), when(depth == 0, token).when(depth == 1, "null"))
            .when(depth != 1, None)
            .when(token.startswith('"'), when(is_long_key, '""').otherwise(token))
            .when(length(token) > _MAX_LITERAL_LENGTH, "null")
            .otherwise(token)
        )

    return array_join(transform(depths, prune_token), "")


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value, optionally surrounded by whitespace."""
    is_well_formed = (
        _with_tokens(text, _token_structure).rlike(_VALID_STRUCTURE).eqNullSafe(True)
    )
    return when(text.rlike(_PLAIN_OBJECT), True).otherwise(is_well_formed)


def is_object(text: Column) -> Column:
    """Check whether valid JSON `text` is an object."""
    return text.rlike(r"\A\s*+\{")


def extract_members(text: Column, names: Sequence[str]) -> Column:
    """Extract the named top-level members of valid JSON as a struct of variants.

    Duplicate keys use the last value. Containers and numbers beyond 64 bits may be read as null.
    """
    flat = when(text.rlike(_PLAIN_OBJECT), text).otherwise(
        _with_tokens(text, _prune_container)
    )
    return from_json(flat, ", ".join(f"{name} variant" for name in names))


def as_string(member: Column) -> Column:
    """Return the member's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(member) == "STRING", member.try_cast("string"))


def as_integer(member: Column) -> Column:
    """Return the member's value if it is an integer literal within 64 bits, otherwise null."""
    return when(schema_of_variant(member) == "BIGINT", member.try_cast("bigint"))

"""Decoding, trimming, splitting and comparing text."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    btrim,
    concat_ws,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    transform,
    trim,
    try_validate_utf8,
    unhex,
)

# Unicode whitespace, including the no-break space; U+3000 is the highest such code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_LINE = r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n|\z)"


def strip(text: Column | str, characters: str = WHITE_SPACE) -> Column:
    """Trim `characters` from both ends of `text`."""
    return btrim(text, lit(characters))


def normalize_for_matching(text: Column | str) -> Column:
    """Normalize a title or outlet for matching: collapse whitespace, trim and lowercase."""
    return lower(trim(regexp_replace(text, r"[ \t\r\n]+", " ")))


def outlet(origin: Column | str) -> Column:
    """Trim and lowercase `origin` for display in a newsletter."""
    return lower(trim(origin))


def normalize_nfc(text: Column | str) -> Column:
    """Normalize `text` to Unicode NFC, once per distinct value per batch. Spark has no built-in."""

    @arrow_udf("string")
    def to_nfc(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        normalized = [
            unicodedata.normalize("NFC", s) for s in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalized, texts.type).take(encoded.indices)

    return to_nfc(text)


def extract_words(text: Column | str) -> Column:
    """Tokenize `text` into lowercase runs of letters and digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def decode_utf8_lenient(body: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed sequence with one U+FFFD."""
    return make_valid_utf8(body.cast("string"))


def decode_utf8_strict(body: Column) -> Column:
    """Decode bytes as UTF-8, or return null if they are not well-formed."""
    return try_validate_utf8(body.cast("string"))


def split_lines(body: Column) -> Column:
    """Split a file into lines on LF, CRLF or CR, keeping a non-empty unterminated last line."""
    return regexp_extract_all(decode_utf8_lenient(body), lit(_LINE), 1)


def non_empty_lines(text: Column | str, characters: str = WHITE_SPACE) -> Column:
    """Split `text` on LF, strip each line and drop the empty ones."""
    stripped = transform(split(text, "\n"), lambda line: strip(line, characters))
    return array_remove(stripped, "")


def sha256(value: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of bytes or UTF-8 encoded text."""
    return sha2(value, 256)


def fingerprint(*cols: str) -> Column:
    """Hash non-null string columns into a single 32-byte join or grouping key."""
    length_prefixed = [part for col in cols for part in (octet_length(col), col)]
    return unhex(sha256(concat_ws(":", *length_prefixed)))


def total_length(*cols: Column | str) -> Column:
    """Return the total number of code points across `cols`."""
    return sum(map(length, cols), lit(0).cast("bigint"))

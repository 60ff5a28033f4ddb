"""Homomorphic text fingerprints, computed as the sum of wide per-paragraph hash vectors.

A paragraph is a non-empty line. Lanes are added modulo a power of two, so paragraph order does not
matter but paragraph counts do, and a paragraph is inserted or deleted by adding or subtracting its
vector (Bellare and Micciancio, "A New Paradigm for Collision-free Hashing", 1997).
A paragraph's lane values are small relative to the modulus, so the sum is also a random projection,
and the angle between two fingerprints estimates the texts' paragraph overlap. Fingerprints resist
accidental collisions, but not adversarial ones.

Fingerprinting uses only built-in, row-level expressions. Null and empty texts have the zero vector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    least,
    length,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring_index,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from broadsheet.functions.binding import let
from broadsheet.functions.text import sha256
from broadsheet.llm.corpus import pack_rows, unpack_rows, sanitize_text

LANES = 128
LANE_BITS = 24
_MODULUS = 1 << LANE_BITS


def _signed_residue(lane: Column) -> Column:
    """Reduce a lane modulo `_MODULUS` to the residue closest to zero."""
    return (pmod(lane + _MODULUS // 2, lit(_MODULUS)) - _MODULUS // 2).cast("int")


def fingerprint(text: Column) -> Column:
    """Sum the paragraph hash vectors of a non-null text into an array of `LANES` values."""

    def compute_lane(lane_id: Column, digests: Column) -> Column:
        def add_digest(acc: Column, digest: Column) -> Column:
            return acc + shiftright(xxhash64(lane_id, digest), 56)

        # Each paragraph adds 2b + 1 for a signed byte b, so that lanes are centred on zero.
        return _signed_residue(
            2 * aggregate(digests, lit(0).cast("bigint"), add_digest) + size(digests)
        )

    paragraphs = array_remove(split(text, "\n"), "")
    lane_ids = sequence(lit(1), lit(LANES))
    return let(
        transform(paragraphs, lambda paragraph: unhex(sha256(paragraph))),
        lambda digests: transform(
            lane_ids, lambda lane_id: compute_lane(lane_id, digests)
        ),
    )


def add_paragraphs(lanes: Column, text: Column) -> Column:
    """Add the paragraphs of `text` to the fingerprint `lanes`."""
    return zip_with(
        lanes, fingerprint(text), lambda lane, delta: _signed_residue(lane + delta)
    )


def remove_paragraphs(lanes: Column, text: Column) -> Column:
    """Subtract the paragraphs of `text` from the fingerprint `lanes`."""
    return zip_with(
        lanes, fingerprint(text), lambda lane, delta: _signed_residue(lane - delta)
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts, from 0 to 1.

    The standard error is at most 1 / sqrt(`LANES`). Equal fingerprints score 1, and an empty text
    scores 0 against any non-empty text.
    """

    def dot(first: Column, second: Column) -> Column:
        products = zip_with(first, second, lambda a, b: a.cast("double") * b)
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    cosine = try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))
    return when(left == right, 1.0).otherwise(
        least(greatest(cosine, lit(0.0)), lit(1.0))
    )


def as_hex(lanes: Column) -> Column:
    """Encode a fingerprint as a lowercase hex string of each lane's unsigned residue."""
    digits = transform(
        lanes,
        lambda lane: lpad(F.hex(lane.bitwiseAND(_MODULUS - 1)), LANE_BITS // 4, "0"),
    )
    return lower(array_join(digits, ""))


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """Add the `fingerprint` of each row's `text`."""
    return documents.withColumn("fingerprint", fingerprint(sanitize_text()))


def group_fingerprints(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute one `fingerprint` per group over the paragraphs of all its rows.

    Copies of a corpus or shard have the same fingerprint regardless of ordering or partitioning.
    """
    exploded = documents.select(
        struct(*keys).alias("row"), posexplode(fingerprint(sanitize_text()))
    )
    lane_sums = exploded.groupBy("row", "pos").agg(
        _signed_residue(F.sum("col")).alias("lane")
    )
    lanes = sort_array(collect_list(struct("pos", "lane"))).alias("lanes")
    return unpack_rows(
        lane_sums.groupBy("row").agg(lanes), fingerprint=col("lanes.lane")
    )


def compare_revisions(revisions: DataFrame) -> DataFrame:
    """Fingerprint `text` before and after replacing everything past `kept_chars` with `new_ending`.

    Adds `edited_text`, `fingerprint` and `edited_fingerprint`, plus the text's similarity to the
    edited text (`near_edited`) and to `next_text` (`near_next`). The edited fingerprint is computed
    incrementally: only paragraphs from the edit position onward are rehashed. Null texts are
    treated as empty, and a null `kept_chars` keeps the whole text.
    """
    text = sanitize_text("row.text")
    prefix = F.left(text, coalesce(col("row.kept_chars").cast("int"), length(text)))
    # The paragraph containing the edit position is replaced in full.
    partial_paragraph = substring_index("kept", "\n", -1)
    old_suffix = substr(text, length("kept") - length(partial_paragraph) + 1)
    new_suffix = concat(partial_paragraph, sanitize_text("row.new_ending"))
    fingerprinted = (
        pack_rows(revisions)
        .withColumns({"kept": prefix, "before": fingerprint(text)})
        .withColumn(
            "after",
            add_paragraphs(remove_paragraphs(col("before"), old_suffix), new_suffix),
        )
        .withColumn("next", fingerprint(sanitize_text("row.next_text")))
    )
    return unpack_rows(
        fingerprinted,
        edited_text=concat("kept", sanitize_text("row.new_ending")),
        fingerprint=col("before"),
        edited_fingerprint=col("after"),
        near_edited=estimate_similarity(col("before"), col("after")),
        near_next=estimate_similarity(col("before"), col("next")),
    )

"""Assign a unique surrogate to each PII entity in a corpus and substitute it in the texts.

Entities are names, e-mail and IP addresses, and phone, card, account and social security numbers.
An entity maps to the same surrogate regardless of location or formatting. Surrogates never collide
with each other or with real entity values in the corpus.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from broadsheet.llm.batches import arrow_schema
from broadsheet.llm.corpus import (
    pack_rows,
    row_identity,
    read_documents,
    unpack_rows,
    sanitize_text,
)
from broadsheet.llm.pii.detection import find_mentions
from broadsheet.llm.pii.surrogates import (
    ATTEMPTS_PER_LENGTH,
    propose_surrogate,
    apply_edits,
)
from broadsheet.operators.joins import split_by_keys
from broadsheet.operators.ranking import earliest_per_key
from broadsheet.operators.skew import salted_join
from broadsheet.session import materialize
from broadsheet.sources.inputs import repartition_if_skewed

_ENTITY_KEYS = ["kind", "value"]
_MENTION_SCHEMA = "start int, end int, kind string, value string"
# Number of candidates generated per entity in each pass after the first.
_ATTEMPTS_PER_PASS = ATTEMPTS_PER_LENGTH // 2
# Only IP surrogates cannot grow longer, so this limit is hit only if their address space is nearly full.
_MAX_ATTEMPTS = 64 * ATTEMPTS_PER_LENGTH


def detect_mentions(documents: DataFrame) -> DataFrame:
    """Return one row per mention: the source row's `identity`, `start`, `end`, `kind` and `value`."""
    mentions_type = pa.list_(pa.struct(arrow_schema(_MENTION_SCHEMA)))

    @arrow_udf(f"array<struct<{_MENTION_SCHEMA}>>")
    def find_mentions_udf(texts: pa.Array) -> pa.Array:
        return pa.array([find_mentions(text.as_py()) for text in texts], mentions_type)

    return documents.select(
        row_identity(), find_mentions_udf(sanitize_text()).alias("all")
    ).select("identity", inline("all"))


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique `surrogate` to each materialized, distinct (`kind`, `value`) row.

    Candidates are derived from the secret `key`, and any that match a real value are discarded.
    Collisions are resolved in favour of the earliest attempt, and unassigned entities are retried.
    """

    @arrow_udf("string")
    def propose_surrogate_udf(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([propose_surrogate(key, *row) for row in rows], pa.string())

    reserved = entities.select(col("value").alias("surrogate"))
    pending = entities
    assignments, attempts = [], range(1)
    while attempts.start <= _MAX_ATTEMPTS:
        candidates = (
            pending.withColumn("attempt", explode(lit(list(attempts))))
            .withColumn(
                "surrogate",
                propose_surrogate_udf.asNondeterministic()(*_ENTITY_KEYS, "attempt"),
            )
            .join(reserved, "surrogate", "anti")
        )
        deduplicated = earliest_per_key(
            candidates, ["surrogate"], ["attempt", *_ENTITY_KEYS]
        )
        assignments.append(
            materialize(
                earliest_per_key(deduplicated, _ENTITY_KEYS, ["attempt"]).drop(
                    "attempt"
                )
            )
        )
        pending = materialize(pending.join(assignments[-1], _ENTITY_KEYS, "anti"))
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)
        reserved = reserved.unionByName(assignments[-1].select("surrogate"))
        attempts = range(attempts.stop, attempts.stop + _ATTEMPTS_PER_PASS)
    raise RuntimeError(
        "The corpus leaves too few free values to keep its entities distinct."
    )


def replace_personal_data(documents: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace PII in each row's `text` and add a `replacements` column listing the edits.

    Each replacement has `start` and `end` offsets in the original text, a `kind` and a `surrogate`.
    Null, empty and PII-free texts are unchanged, and almost all of them skip the shuffle. With the
    same secret `key`, an entity keeps its surrogate across corpora unless there is a collision.
    The default key is a hash of the texts containing PII, so deriving it requires all of them.
    """
    mentions = materialize(detect_mentions(documents))
    entities = materialize(mentions.select(*_ENTITY_KEYS).distinct())
    surrogates = assign_surrogates(entities, key or _derive_key(mentions))
    sorted_edits = sort_array(collect_set(struct("start", "end", "kind", "surrogate")))
    edits = materialize(
        salted_join(mentions, surrogates, _ENTITY_KEYS, ["identity", "start"])
        .groupBy("identity")
        .agg(sorted_edits.alias("edits"))
    )

    @arrow_udf("string")
    def apply_edits_udf(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), edit_lists.to_pylist())
        results = [
            apply_edits(text, map(dict.values, row_edits)) if row_edits else None
            for text, row_edits in pairs
        ]
        return pa.array(results, pa.string())

    candidate_rows, clean_rows = split_by_keys(
        pack_rows(documents, row_identity()), edits.select("identity")
    )
    edited_rows = candidate_rows.join(edits, "identity", "left").withColumn(
        "text", apply_edits_udf(sanitize_text("row.text"), "edits")
    )
    return unpack_rows(
        clean_rows.unionByName(edited_rows, allowMissingColumns=True),
        text=coalesce("text", col("row.text").cast("string")),
        replacements=coalesce("edits", array()),
    )


def _derive_key(mentions: DataFrame) -> bytes:
    hashes = (bit_xor(xxhash64(lit(seed), "identity", "value")) for seed in range(4))
    return repr(
        tuple(mentions.select("identity", "value").distinct().agg(*hashes).first())
    ).encode()


def pseudonymised_documents(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Return each document's pseudonymised text and the `spans` replaced in the original."""
    spans = transform("replacements", lambda r: concat_ws(":", r.kind, r.start, r.end))
    return replace_personal_data(
        repartition_if_skewed(read_documents(spark, data_dir)), key
    ).select(
        "doc_id",
        "text",
        size("replacements").alias("n_replaced"),
        array_join(spans, ",").alias("spans"),
    )

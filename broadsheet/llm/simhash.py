"""SimHash near-duplicate detection: texts sharing most shingles have a small Hamming distance."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce
from xxhash import xxh64_intdigest

from broadsheet.llm.corpus import (
    row_identity,
    read_documents,
    filter_kept_documents,
    sanitize_text,
)
from broadsheet.llm.gray_index import spanning_edges
from broadsheet.operators.graph import connected_components
from broadsheet.operators.skew import salted_join, with_group_totals
from broadsheet.session import materialize
from broadsheet.sources.inputs import repartition_if_skewed

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def _simhash(text: bytes, shingle_size: int) -> int:
    # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_size, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def simhash(text: Column, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint as the strict bitwise majority of the XXH64 shingle hashes.

    Every occurrence of a shingle counts. A text with fewer than `shingle_size` words forms a single
    shingle, and a text with no words has fingerprint zero.
    """

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    return simhash_udf(text.cast("binary"))


def group_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `kept` and `identity` for every row.

    Fingerprints within Hamming distance `max_distance` are linked. Each connected component is
    identified by its smallest document id, and rows with that document's id and text are `kept`.
    Fingerprints are deduplicated before indexing, so exact duplicates add no search cost. Texts
    with no words are linked like any other text.
    """
    fingerprint = simhash(sanitize_text(), shingle_size).alias("fingerprint")
    hashed_df = materialize(documents.select(row_identity(), fingerprint))
    fingerprints_df = materialize(hashed_df.select("fingerprint").distinct())
    components_df = connected_components(
        spanning_edges(fingerprints_df, max_distance)
    ).toDF("fingerprint", "component")
    members_df = salted_join(
        hashed_df, components_df, ["fingerprint"], ["identity"], "left"
    ).withColumn("component", coalesce("component", "fingerprint"))
    with_root_df = with_group_totals(
        members_df, ["component"], ["identity"], root=(F.min, "identity")
    )
    return with_root_df.selectExpr(
        "identity.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "root.doc_id AS component_id",
        "identity = root AS kept",
        "identity",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per `group_near_duplicates` component, preserving all columns."""
    return filter_kept_documents(
        documents, group_near_duplicates(documents, shingle_size, max_distance)
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return group_near_duplicates(
        repartition_if_skewed(read_documents(spark, data_dir))
    ).drop("kept", "identity")

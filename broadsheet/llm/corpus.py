"""Corpus tables and the conventions shared by all corpus operators.

A corpus is any DataFrame with `doc_id` and `text`. Unless an operator documents otherwise:

- null text is treated as empty, and an empty table produces an empty result;
- ids may be null or duplicated; every row gets its own result, and null ids sort last;
- other columns may have any name, and are replaced only by result columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from broadsheet.operators.joins import split_by_keys
from broadsheet.operators.ranking import earliest_per_key
from broadsheet.session import materialize

# Word delimiters: ASCII space, and tab through carriage return.
SPACES = r"\x20\x09-\x0D"
IDENTITY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `source` and any other stored columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: `doc_id` and `toxic` (0 or 1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def row_identity() -> Column:
    """Build the `identity` key from a row's id and text hash. It sorts by id, nulls last."""
    doc_id = col("doc_id").cast("bigint")
    fields = struct(doc_id.isNull(), doc_id, xxhash64(col("text").cast("string")))
    return fields.cast(IDENTITY_TYPE).alias("identity")


def pack_rows(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest all columns in a `row` struct alongside `extra_cols` to avoid name collisions."""
    return df.select(struct("*").alias("row"), *extra_cols)


def unpack_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct in column order, replacing or appending columns from `results`."""
    names = df.schema["row"].dataType.names
    row_cols = [
        results.get(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    existing = {name.lower() for name in names}
    return df.select(
        *row_cols,
        *(value.alias(n) for n, value in results.items() if n not in existing),
    )


def filter_kept_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row of `documents` for each `identity` marked as `kept` in `keep_flags`.

    Text is shuffled only for dropped rows, duplicate rows and bitmap false positives.
    """
    affected_keys = materialize(
        keep_flags.groupBy("identity")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    candidates, unaffected = split_by_keys(
        pack_rows(documents, row_identity()), affected_keys.select("identity")
    )
    deduped = earliest_per_key(
        candidates, ["identity"], [xxhash64(col("row").cast("string"))]
    )
    return unpack_rows(
        unaffected.unionByName(
            deduped.join(affected_keys.filter("NOT kept"), "identity", "anti")
        )
    )

"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from pathlib import Path

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from broadsheet.llm.tokenizer import DEFAULT_FILE

SCHEMA = "doc_id bigint, text string, source string"
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "row identity size draw group cell origin target item block path edits reading before after"
    " digest locator parts copies epochs place filled _salt _word _bits _group _metadata"
).split()


def generate_text(seed, num_words):
    """Generate text of random synthetic words, twelve per line."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu".split()
    words = ["".join(rng.choices(syllables, k=3)) for _ in range(num_words)]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\v\f", "b"),
    (4, "one", "b"),
    (5, "Two words ΟΔΟΣ İ é 😀 中文 \x1c\x85  it's <|endoftext|>x 2024!?", "é"),
    (6, "same text", "a"),
    (6, "same text", "a"),
    (6, "another text under the same id", "Z"),
    (7, " same\ttext\n", "a"),
    (None, "a row without an id", None),
    (None, None, None),
    (-(2**63), generate_text(1, 40), "a"),
    (2**63 - 1, generate_text(2, 30_000), "b"),
    (8, "x" * 50_000, "b"),
]


def create_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return spark.createDataFrame([(*row, "web")[:3] for row in rows], SCHEMA)


def with_conflicting_columns(docs_df):
    return docs_df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def has_clashing_columns(rows):
    """Return whether every row retains the columns and values from `with_conflicting_columns`."""
    return all(
        row[name] == name
        for row in rows
        for name in [*CONFLICTING_COLUMNS, "dotted.name"]
    )


def write_documents_table(docs_df, data_dir):
    """Write the documents with conflicting columns that jobs must tolerate; return `data_dir`."""
    with_conflicting_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def load_reference_tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


def nulls_last_key(doc_id):
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0

"""Count byte-pair encoding (BPE) tokens per document without generating token ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, octet_length

from broadsheet.llm.batches import EncodedWords, iter_slices
from broadsheet.llm.corpus import read_documents, sanitize_text
from broadsheet.llm.tokenizer import WordTokenizer, broadcast_tokenizer
from broadsheet.sources.inputs import repartition_if_skewed

CONTEXT_TOKENS = 2_048


def with_token_counts(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Add `n_tokens` without a shuffle. The count is 0 for null, empty and blank texts.

    No BOS or EOS tokens are added, and texts are not truncated. Each task tokenizes a distinct word
    only once, regardless of how often it occurs.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_word_tokens = WordTokenizer(tokenizer_broadcast.value).counter()
        for texts in batches:
            encoded_slices = (
                EncodedWords.of(texts[chunk]) for chunk in iter_slices(texts)
            )
            counts = [
                words.totals(count_word_tokens(words.distinct))
                for words in encoded_slices
            ]
            yield pa.array(np.concatenate(counts))

    return documents.withColumn("n_tokens", count_tokens(sanitize_text()))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    max_tokens: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Return each document's UTF-8 byte count, token count and whether it exceeds `max_tokens`."""
    documents = repartition_if_skewed(read_documents(spark, data_dir))
    return with_token_counts(documents, tokenizer_file).select(
        "doc_id",
        octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > max_tokens).alias("over_limit"),
    )

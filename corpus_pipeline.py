"""Pipeline from raw documents to packed training sequences, built on `broadsheet.llm` operators.

Each stage reads the previous stage's full output. All but the last return `documents` rows with
their columns unchanged. Null and empty texts form one duplicate group and add no words to the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from broadsheet.llm.corpus import read_documents
from broadsheet.llm.exact_dedup import drop_exact_duplicates
from broadsheet.llm.mixing import Mixture
from broadsheet.llm.packing import plan_sequences
from broadsheet.llm.simhash import drop_near_duplicates
from broadsheet.llm.toxicity.scoring import fit_on_stored_labels
from broadsheet.session import new_work_dir
from broadsheet.sources.inputs import repartition_if_skewed


def remove_toxic(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in `sf_dir`."""
    return fit_on_stored_labels(docs_df, sf_dir).drop_toxic(
        repartition_if_skewed(docs_df)
    )


def remove_copies(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs_df)


def remove_near_copies(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs_df)


def mix_sources(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share, preserving document IDs."""
    return Mixture().mix(docs_df)


def pack_sequences(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each document to a position in a training sequence."""
    return plan_sequences(docs_df)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, writing each stage's output under `out`."""
    output_dir = out or new_work_dir(spark, "corpus")
    docs_df = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs_df, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        docs_df = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs_df

"""Extract article text with a page block classifier trained on past hosted model responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    inline,
    least,
    lit,
    right,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
)

from broadsheet.functions.blocks import with_nested_blocks
from broadsheet.functions.keys import (
    ARCHIVE_PREFIX,
    PENDING_PREFIX,
    file_name,
    is_page_file,
    has_prefix,
)
from broadsheet.functions.text import non_empty_lines, extract_words
from broadsheet.learning.classifier import (
    TermClassifier,
    length_bucket,
    categorical_terms,
)
from broadsheet.learning.evaluation import save
from broadsheet.operators.ranking import latest_per_key
from broadsheet.plans.extraction.replies import CALL_ORDER, read_validated_calls
from broadsheet.session import materialize, new_work_dir
from broadsheet.sources.bucket import decode_pages
from broadsheet.sources.inputs import read_for_parsing

# Cap on a block's distance from the headline and from the end of the page.
_NEAR = 5


def _featurize_block(block: Column, index: Column) -> Column:
    """Build a struct of a block's label, words and layout features within the page's `blocks`."""
    text = block["text"]
    prev_block = get("blocks", index - 1)
    next_block = get("blocks", index + 1)
    layout_features = categorical_terms(
        tag=block["tag"],
        size=length_bucket(text),
        opening=substring_index(text, " ", 1),
        closing=right(text, lit(1)),
        several_lines=text.contains("\n"),
        encloses_next=(next_block["text"] != "") & text.contains(next_block["text"]),
        enclosed=prev_block["text"].contains(text),
        before=prev_block["tag"],
        after=next_block["tag"],
        from_headline=greatest(least(index - col("headline"), lit(_NEAR)), lit(-_NEAR)),
        from_end=least(size("blocks") - index, lit(_NEAR)),
    )
    return struct(
        (index + 1).alias("pos"),
        (text != "").alias("filled"),
        array_contains("recorded_lines", text).alias("label"),
        concat(extract_words(text), layout_features).alias("terms"),
    )


def _build_examples(files: DataFrame) -> DataFrame:
    """Return one example per non-empty block. Requires `blocks` and `recorded_lines` columns."""
    return (
        files.withColumn("headline", array_position("blocks.tag", "h1") - 1)
        .select("file_name", inline(transform("blocks", _featurize_block)))
        .filter("filled")
        .drop("filled")
    )


def _recorded_lines(validated_calls: DataFrame) -> DataFrame:
    """Return the lines of the hosted model's latest valid transcription for each file."""
    valid_calls = validated_calls.filter("verdict = 'valid'").select(
        "file_name", *CALL_ORDER, "transcription"
    )
    latest_calls = latest_per_key(valid_calls, ["file_name"], CALL_ORDER)
    return latest_calls.select(
        "file_name", non_empty_lines("transcription").alias("recorded_lines")
    )


def _assemble_transcriptions(pages: DataFrame, predictions: DataFrame) -> DataFrame:
    """Concatenate each page's predicted article blocks in order, separated by newlines."""
    positions = sort_array(collect_list("pos")).alias("kept")
    selected = predictions.filter("predicted").groupBy("file_name").agg(positions)
    texts = transform("kept", lambda pos: element_at("blocks", pos)["text"])
    transcription = concat_ws("\n", texts).alias("transcription")
    return pages.join(selected, "file_name", "left").select("file_name", transcription)


def transcribe(objects: DataFrame, validated_calls: DataFrame, path: str) -> DataFrame:
    """Predict whether each non-empty block of a pending page belongs to its transcription.

    The model is trained on archived pages only, where a block is positive if it matches a line of
    the recorded transcription. Pending pages with a recorded transcription get a `label` the same
    way. The model, predictions and each pending file's transcription are saved under `path`.
    """
    files = decode_pages(
        objects.filter(is_page_file(PENDING_PREFIX, ARCHIVE_PREFIX))
    ).select(
        file_name().alias("file_name"),
        has_prefix(PENDING_PREFIX).alias("waiting"),
        "html",
    )
    pages = materialize(with_nested_blocks(files))
    recorded_lines = materialize(_recorded_lines(validated_calls))
    pending = pages.filter("waiting")
    archived_only = pages.filter("NOT waiting").join(pending, "file_name", "anti")

    model = TermClassifier(objects.sparkSession, f"{path}/model")
    model.fit(
        _build_examples(archived_only.join(recorded_lines, "file_name")), balanced=True
    )
    scored = model.predict(
        _build_examples(pending.join(recorded_lines, "file_name", "left"))
    )
    predicted = scored.selectExpr(
        "file_name", "pos", "label", "chances[1] >= 0.5 AS predicted"
    )
    predictions = save(predicted, f"{path}/predictions")
    save(_assemble_transcriptions(pending, predictions), f"{path}/transcriptions")
    return predictions


def learned_transcription(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Extract transcriptions for pending files without calling the hosted model."""
    objects = read_for_parsing(spark, data_dir, "bucket_objects")
    validated_calls = read_validated_calls(spark, data_dir)
    return transcribe(
        objects, validated_calls, out or new_work_dir(spark, "transcription")
    )

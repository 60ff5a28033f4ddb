"""Newsletter article selection and generation using a hosted language model."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    collect_list,
    expr,
    from_json,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from broadsheet.functions.text import total_length
from broadsheet.operators.day_ranges import RowSelector
from broadsheet.operators.skew import with_group_totals
from broadsheet.plans.newsletter import writing
from broadsheet.plans.newsletter.selection import ITEMS_PER_ISSUE
from broadsheet.session import materialize
from broadsheet.sources.hosted_model import HostedModel, PromptSpec
from broadsheet.sources.inputs import TEXT_FIELDS

MAX_CHARS_PER_PROMPT = 400_000


class ModelUnavailableError(RuntimeError):
    """A prompt got no usable reply. Usable replies are cached, so a rerun retries only failures."""


def make_model_selector(
    model: HostedModel,
    size: int = ITEMS_PER_ISSUE,
    heat_chars: int = MAX_CHARS_PER_PROMPT,
) -> RowSelector:
    """Create a model-based selector that ranks in rounds, as a full range won't fit in one prompt.

    Whole articles are grouped into batches of about `heat_chars` characters or `2 * size` articles,
    whichever is larger. The top `size` of each batch advance until a group has one batch left.
    Replies with too few valid ids are retried.
    """

    def has_enough_valid_ids(reply: str, candidates_json: str) -> bool:
        candidate_ids = {article["id"] for article in json.loads(candidates_json)}
        try:
            selected_ids = {
                value for value in json.loads(reply)["ids"] if type(value) is int
            }
        except (ValueError, TypeError, KeyError, RecursionError):
            return False
        return len(selected_ids & candidate_ids) >= min(size, len(candidate_ids))

    prompt = PromptSpec(
        f"The next message lists news articles. Reply with the ids of the {size} most relevant and"
        ' striking ones, the best first, as the JSON object {"ids": [...]}.',
        reply_schema={
            "type": "object",
            "properties": {"ids": {"type": "array", "items": {"type": "integer"}}},
            "required": ["ids"],
        },
        accepts=has_enough_valid_ids,
    )

    def run_round(
        articles: DataFrame, keys: Sequence[str], round_index: int
    ) -> DataFrame:
        batches = _batch_candidates(articles, keys, heat_chars, 2 * size, round_index)
        return materialize(
            _select_batch_winners(
                _query_model(model, batches, prompt, "ballot"), keys, size
            )
        )

    def select_articles(articles: DataFrame, keys: Sequence[str]) -> DataFrame:
        rounds = [run_round(articles, keys, 0)]
        while not (remaining := rounds[-1].filter("NOT final")).isEmpty():
            rounds.append(run_round(remaining, keys, len(rounds)))
        return reduce(DataFrame.unionByName, rounds).filter("final").drop("final")

    return select_articles


def _batch_candidates(
    articles: DataFrame,
    keys: Sequence[str],
    heat_chars: int,
    min_batch_size: int,
    round_index: int,
) -> DataFrame:
    """Return one row per batch, with its candidates in `field` and their JSON in `ballot`.

    `final` is true when the group needs only one batch.
    """
    size_aggs = {
        "rivals": (F.sum, lit(1)),
        "chars": (F.sum, total_length(*TEXT_FIELDS)),
    }
    with_totals = with_group_totals(articles, keys, ["id"], **size_aggs)
    num_batches = expr(
        f"greatest(1, least(ceil(chars / {heat_chars}), rivals DIV {min_batch_size}))"
    )
    batch_id = pmod(xxhash64("id", lit(round_index)), num_batches)
    candidates = collect_list(struct("collected_at", "id", *TEXT_FIELDS))
    payload = transform("field", lambda article: article.dropFields("collected_at"))
    return (
        with_totals.groupBy(
            *keys, (num_batches == 1).alias("final"), batch_id.alias("heat")
        )
        .agg(sort_array(candidates, asc=False).alias("field"))
        .withColumn("ballot", to_json(payload))
    )


def _select_batch_winners(
    ranked_batches: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Return the top `size` articles of each batch, dropping ids that the model hallucinated."""
    reply_ids = from_json("reply", "ids array<string>")["ids"].try_cast("array<bigint>")
    ranked_ids = array_intersect(reply_ids, "field.id")
    return (
        ranked_batches.select(
            "*", posexplode(F.slice(ranked_ids, 1, size)).alias("index", "id")
        )
        .withColumn(
            "winner", expr("element_at(field, int(array_position(field.id, id)))")
        )
        .selectExpr(*keys, "final", "winner.*", "index + 1 AS place")
    )


def make_model_writer(model: HostedModel) -> writing.Writer:
    """Create a model-based issue writer. Replies that don't start with the header are retried."""
    prompt = PromptSpec(
        writing.instructions(),
        accepts=lambda reply, _text: reply.lstrip().startswith(writing.HEADER_PREFIX),
    )

    def write_issues(issues: DataFrame) -> DataFrame:
        model_inputs = issues.withColumn(
            "articles", writing.wrap_in_tags(writing.payload())
        )
        return _query_model(model, model_inputs, prompt, "articles").withColumnRenamed(
            "reply", "markdown"
        )

    return write_issues


def _query_model(
    model: HostedModel, df: DataFrame, prompt: PromptSpec, text_col: str
) -> DataFrame:
    replies = model.ask(df, prompt, text_col)
    if failure_count := replies.filter("NOT usable").count():
        raise ModelUnavailableError(f"{failure_count} questions got no usable reply.")
    return replies.drop("call_error", "usable")

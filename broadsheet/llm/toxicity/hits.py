"""Find lexicon terms in documents and weight each hit by its context."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Mapping

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from broadsheet.llm.batches import (
    CachedWordMapper,
    EncodedWords,
    arrow_schema,
    iter_slices,
)
from broadsheet.llm.toxicity.automaton import TermAutomaton
from broadsheet.llm.toxicity.lexicon import WORD, Lexicon

# Number of context words on each side of a hit.
CONTEXT_WORDS = 6
# Size in words of a passage, the sliding window over which hit evidence is summed.
PASSAGE_WORDS = 200
# English, German, French and Spanish cue words for reported speech and direct address.
REPORTING_WORDS = frozenset(
    "said says wrote called calling shouted quoted word words term insult slur"
    " sagte schrieb nannte zitiert wort beleidigung"
    " dit écrit traité cité mot insulte"
    " dijo escribió llamó citó palabra insulto".split()
)
ADDRESSING_WORDS = frozenset(
    "you your yourself dich dir bist euch toi vous tú eres usted".split()
)
# Hit weight multipliers by context type. Direct address only applies outside quotations.
QUOTED, REPORTED, ADDRESSED = 0.1, 0.3, 1.5

_WORD = regex.compile(WORD)
_QUOTATION = regex.compile(r'"[^"\n]*"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»|(?m:^>.*)')
_HIT_SCHEMA = (
    "start int, end int, term string, edits int, quoted boolean, evidence double"
)
_ANALYSIS_SCHEMA = f"hits array<struct<{_HIT_SCHEMA}>>, peak double, density double"

# The (term, edit distance, weight) of a matched word.
Match = tuple[str, int, float]


def analyze_hits(
    text: str, matches: Mapping[str, Match]
) -> tuple[list[tuple], float, float]:
    """Return a text's hits, its peak evidence in any passage and its mean evidence per passage."""
    tokens = list(_WORD.finditer(text))
    words = [token[0].lower() for token in tokens]
    quote_bounds = [
        offset for quotation in _QUOTATION.finditer(text) for offset in quotation.span()
    ]
    positions = [pos for pos, word in enumerate(words) if word in matches]
    hits, prefix_sums = [], [0.0]
    for pos in positions:
        term, edits, evidence = matches[words[pos]]
        context = words[max(0, pos - CONTEXT_WORDS) : pos + CONTEXT_WORDS + 1]
        if is_quoted := bisect(quote_bounds, tokens[pos].start()) % 2 == 1:
            evidence *= QUOTED
        if not is_quoted and not ADDRESSING_WORDS.isdisjoint(context):
            evidence *= ADDRESSED
        elif not REPORTING_WORDS.isdisjoint(context):
            evidence *= REPORTED
        hits.append((*tokens[pos].span(), term, edits, is_quoted, evidence))
        prefix_sums.append(prefix_sums[-1] + evidence)
    passage_sums = (
        prefix_sums[bisect(positions, pos + PASSAGE_WORDS)] - prefix_sums[i]
        for i, pos in enumerate(positions)
    )
    return (
        hits,
        max(passage_sums, default=0.0),
        prefix_sums[-1] / max(1, len(words) / PASSAGE_WORDS),
    )


def analyze_text(spark: SparkSession, text: Column, lexicon: Lexicon) -> Column:
    """Return the `analyze_hits` result for non-null text as a struct, with code point offsets.

    Each task runs the automaton once per distinct word. Only texts containing a match are then
    analyzed word by word.
    """
    lexicon_broadcast = spark.sparkContext.broadcast(lexicon)
    analysis_type = pa.struct(arrow_schema(_ANALYSIS_SCHEMA))

    @arrow_udf(_ANALYSIS_SCHEMA)
    def analyze_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, matches = lexicon_broadcast.value, {}
        automaton = TermAutomaton(term for term, _ in weights)

        def count_matches(raw_word: str) -> int:
            count = 0
            for word in map(str.lower, _WORD.findall(raw_word)):
                if (match := automaton.match(word)) in weights:
                    matches[word], count = (*match, weights[match]), count + 1
            return count

        def analyze_slice(texts: pa.Array) -> Iterator[tuple]:
            words = EncodedWords.of(texts)
            for i, count in enumerate(words.totals(count_mapper(words.distinct))):
                yield (
                    analyze_hits(texts[i].as_py(), matches) if count else ([], 0.0, 0.0)
                )

        count_mapper = CachedWordMapper(count_matches, pa.int32())
        for texts in batches:
            rows = [
                row
                for chunk in iter_slices(texts)
                for row in analyze_slice(texts[chunk])
            ]
            yield pa.array(rows, analysis_type)

    return analyze_batches(text)

"""Learn a weighted lexicon of toxic words, stems and misspellings from labelled texts."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrow_udf,
    col,
    concat,
    count_if,
    explode,
    left,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from broadsheet.llm.toxicity.automaton import STEM_MARK, TermAutomaton, allowed_edits
from broadsheet.session import materialize

# Letters and digits, allowing interior symbols that are commonly used to obfuscate a letter.
WORD = r"[\p{L}\p{M}\p{N}](?:[\p{L}\p{M}\p{N}*!@$]*[\p{L}\p{M}\p{N}])?"
STEM_LENGTHS = range(3, 13)
# Longer words can only be learned through their stems.
MAX_TERM_LENGTH = 40
# Minimum ratio of an entry's frequency in toxic texts to its frequency in clean texts.
MIN_LIFT = 8
# An entry's minimum share of all words in toxic texts. This bounds the lexicon size.
MIN_SHARE = 1e-5
# Smoothing prior: expected occurrences with one more edit, per occurrence of a term.
MISSPELLING_RATE = 0.05
# Weight of a caller-supplied term, halved for each edit.
GIVEN_WEIGHT = 6.0

# Maps (term, edits) to its weight, log(lift / MIN_LIFT).
Lexicon = dict[tuple[str, int], float]


@dataclass(frozen=True)
class _WordTotals:
    """Total word counts for toxic and clean texts, counting each word once per text."""

    toxic: int
    clean: int

    @property
    def needed_surprise(self) -> float:
        """Log-likelihood ratio threshold that almost no candidate reaches by chance."""
        return math.log1p(self.toxic)

    @property
    def fewest_uses(self) -> float:
        """Minimum count in toxic texts for an entry to qualify as discriminative."""
        min_significant_count = self.needed_surprise / math.log1p(
            self.clean / self.toxic
        )
        return max(min_significant_count, MIN_SHARE * self.toxic)

    def weight(self, n_toxic: float, n_clean: float) -> float:
        lift = (n_toxic / self.toxic) / ((n_clean + 0.5) / self.clean)
        return math.log(max(lift / MIN_LIFT, 1))

    def is_telling(self, n_toxic: int, n_clean: int) -> bool:
        pooled_rate = (n_toxic + n_clean) / (self.toxic + self.clean)
        class_counts = ((n_toxic, self.toxic), (n_clean, self.clean))
        log_likelihood_ratio = sum(
            n * math.log(n / (pooled_rate * total)) for n, total in class_counts if n
        )
        return (
            log_likelihood_ratio >= self.needed_surprise
            and self.weight(n_toxic, n_clean) > 0
        )


def learn_lexicon(examples: DataFrame, custom_terms: Collection[str] = ()) -> Lexicon:
    """Learn a lexicon from `text` and `toxic`, using only `custom_terms` if a class has no words.

    Words are counted once per text, so repetition within a text cannot inflate their weight. Each
    edit distance is weighted separately, so terms close to many benign words are matched strictly.
    """
    words = array_distinct(regexp_extract_all(lower("text"), lit(WORD), 0))
    counts_df = materialize(
        examples.select(explode(words).alias("word"), "toxic")
        .groupBy("word")
        .agg(count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean"))
    )
    lexicon = {
        (term, edits): GIVEN_WEIGHT / 2**edits
        for term in map(str.lower, custom_terms)
        for edits in range(allowed_edits(term) + 1)
    }
    totals = _WordTotals(*counts_df.agg(F.sum("toxic"), F.sum("clean")).first())
    if totals.toxic and totals.clean:
        terms = _discriminative_entries(counts_df, totals)
        match_counts = _count_term_matches(counts_df, terms)
        for term in terms:
            for edits in range(allowed_edits(term) + 1):
                n_toxic, n_clean = match_counts.get((term, edits), (0, 0))
                pseudocount = (
                    match_counts[term, 0][0] * MISSPELLING_RATE**edits if edits else 0
                )
                if weight := totals.weight(n_toxic + pseudocount, n_clean):
                    lexicon.setdefault((term, edits), weight)
    return lexicon


def _discriminative_entries(counts_df: DataFrame, totals: _WordTotals) -> list[str]:
    """Select discriminative words, and stems that qualify even without longer selected entries."""
    lengths = F.filter(
        lit(list(STEM_LENGTHS)), lambda length: length <= F.length("word")
    )
    stems = transform(
        lengths, lambda length: concat(left("word", length), lit(STEM_MARK))
    )
    entries = when(
        F.length("word") <= MAX_TERM_LENGTH, array_append(stems, col("word"))
    )
    candidates = (
        counts_df.select(
            explode(entries.otherwise(stems)).alias("entry"), "toxic", "clean"
        )
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(col("toxic") >= totals.fewest_uses)
        .filter(col("toxic") / totals.toxic > MIN_LIFT * col("clean") / totals.clean)
        .collect()
    )
    candidates.sort(
        key=lambda row: (row.entry.endswith(STEM_MARK), -len(row.entry), row.entry)
    )
    selected = []
    covered_toxic = Counter()
    covered_clean = Counter()
    for entry, n_toxic, n_clean in candidates:
        n_toxic = n_toxic - covered_toxic[entry]
        n_clean = n_clean - covered_clean[entry]
        if totals.is_telling(n_toxic, n_clean):
            selected.append(entry)
            for stem in {
                entry.removesuffix(STEM_MARK)[:n] + STEM_MARK for n in STEM_LENGTHS
            }:
                covered_toxic[stem] += n_toxic
                covered_clean[stem] += n_clean
    return selected


def _count_term_matches(
    counts_df: DataFrame, terms: list[str]
) -> dict[tuple[str, int], tuple[int, int]]:
    """Return the (toxic, clean) match counts for each (term, edit distance)."""
    match_type = pa.struct({"term": pa.string(), "edits": pa.int32()})

    @arrow_udf("term string, edits int")
    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = TermAutomaton(terms)
        for words in batches:
            matches = (
                automaton.match(word) or (None, None) for word in words.to_pylist()
            )
            yield pa.array(matches, match_type)

    grouped = counts_df.withColumn("match", match_terms("word")).groupBy(
        "match.term", "match.edits"
    )
    rows = grouped.sum("toxic", "clean").collect()
    return {(term, edits): (n_toxic, n_clean) for term, edits, n_toxic, n_clean in rows}

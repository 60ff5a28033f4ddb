"""Tests for the toxicity model. The insults and their misspellings are synthetic test data."""

from __future__ import annotations

import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from broadsheet.llm.corpus import read_documents, read_labels
from broadsheet.llm.toxicity.automaton import TermAutomaton, allowed_edits
from broadsheet.llm.toxicity.scoring import (
    THRESHOLD,
    ToxicityModel,
    is_held_out,
    toxicity_scores,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    has_clashing_columns,
    generate_text,
    write_documents_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

INSULTS = ["dunderhead", "nitwit", "numbskull"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for n, right_char in enumerate(right):
            row.append(
                min(
                    row[n] + 1,
                    prev_row[n + 1] + 1,
                    prev_row[n] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus where every fifth text is toxic, plus 30 toxic near-duplicates."""
    toxic_phrases = {
        n: f" {INSULTS[n % 3]} and {INSULTS[n % 3 - 1]} " for n in range(0, 600, 5)
    }
    rows = [
        (
            n,
            generate_text(n, 30)
            + toxic_phrases.get(n, " and ")
            + generate_text(-n - 1, 30),
        )
        for n in range(600)
    ]
    rows += [
        (1_000 + n, f"{generate_text(0, 300)} nitwit harmless {n}") for n in range(30)
    ]
    labels = [(n, int(n in toxic_phrases or n >= 1_000)) for n, _ in rows]
    labels += [(0, 0), (1, None), (None, 1), (5_000, 1)]
    return ToxicityModel.fit(
        create_documents_df(spark, rows + EDGE_CASE_ROWS),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def score_texts(spark, model, texts):
    return [
        row.score
        for row in model.score(create_documents_df(spark, enumerate(texts))).collect()
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=11)),
    st.lists(st.text("abc", max_size=12)),
)
def test_automaton_finds_nearest_term_within_allowed_edit_distance(terms, words):
    automaton = TermAutomaton(terms)
    for word in [*words, *(f"c{term[:2]}{term[3:]}" for term in terms)]:
        distances = ((edit_distance(word, term), term) for term in terms)
        nearest = min(
            ((n, t) for n, t in distances if n <= allowed_edits(t)), default=None
        )
        assert automaton.match(word) == (nearest and nearest[::-1])


def test_automaton_prefers_exact_then_longest_prefix_then_fuzzy_match():
    automaton = TermAutomaton(["nit*", "nitw*", "nitwit"])
    matches = map(automaton.match, ["nitwit", "nitwits", "nit", "mitwit", "mit"])
    assert list(matches) == [
        ("nitwit", 0),
        ("nitw*", 0),
        ("nit*", 0),
        ("nitwit", 1),
        None,
    ]


def test_learned_lexicon_contains_only_insults(model):
    assert {term for term, _ in model.lexicon} == set(INSULTS)


def test_detects_misspelled_insults_anywhere_in_text(spark, model):
    long_text = f"{generate_text(1, 20_000)} nitwit, numbskull, dunderhead! {generate_text(2, 20_000)}"
    texts = [
        "NITWIT, numbskull",
        "you n1twit, you dunderhaed, you numbsk*ll",
        long_text,
    ]
    assert min(score_texts(spark, model, texts)) >= THRESHOLD
    [hit] = model.score(create_documents_df(spark, [(1, "😀 Nitwitt!")])).first().hits
    assert hit[:5] == (2, 9, "nitwit", 1, False)


def test_quoted_insults_score_below_threshold(spark, model):
    texts = [
        "you nitwit, you numbskull",
        "a nitwit, a numbskull",
        'She said "nitwit, numbskull".',
    ]
    targeted_score, plain_score, quoted_score = score_texts(spark, model, texts)
    assert targeted_score > plain_score >= THRESHOLD > quoted_score


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, model):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (6, "nitwit numbskull")])
    )
    non_toxic_df = model.drop_toxic(documents_df)
    assert non_toxic_df.columns == documents_df.columns and has_clashing_columns(
        non_toxic_df.collect()
    )
    assert_rows_equal(non_toxic_df.select("doc_id", "text", "source"), EDGE_CASE_ROWS)


def test_seed_terms_work_without_labels(spark, empty_dir):
    model = ToxicityModel.fit(
        create_documents_df(spark, EDGE_CASE_ROWS),
        read_labels(spark, empty_dir),
        ["Nitwit"],
    )
    toxic_score, clean_score = score_texts(
        spark, model, ["you nitwitt", "good morning"]
    )
    assert toxic_score >= THRESHOLD > clean_score
    assert toxicity_scores(spark, empty_dir).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, test_data, tmp_path):
    data_dir = str(test_data / "sf0.01")
    labels_df = read_labels(spark, data_dir)
    scores_df = toxicity_scores(spark, data_dir)
    labeled_pdf = scores_df.join(labels_df, "doc_id").toPandas()
    assert list(labeled_pdf.held_out) == [
        zlib.crc32(str(n).encode()) % 3 == 1 for n in labeled_pdf.doc_id
    ]
    positive_rates = labeled_pdf[labeled_pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.03

    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    flipped_dir = write_documents_table(
        read_documents(spark, data_dir).drop("lang", "source").repartition(3), tmp_path
    )
    assert_rows_equal(toxicity_scores(spark, flipped_dir), scores_df.collect())

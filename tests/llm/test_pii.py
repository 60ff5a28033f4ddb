"""Tests for replacing PII with surrogates. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import re
import time
from ipaddress import IPv6Address

import pytest

from broadsheet.llm.pii import names, replacement
from broadsheet.llm.pii.detection import find_mentions
from broadsheet.llm.pii.surrogates import propose_surrogate, apply_edits
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    has_clashing_columns,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

KEY = b"a key for tests only"
PII_EXAMPLES = {
    "Jo.Doe42@mail.example.com": "email",
    "иван@почта.example": "email",
    "+1 (212) 555-0123": "phone",
    "212.555.0123": "phone",
    "+33 1 99 00 12 34": "phone",
    "192.0.2.15": "ip_address",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "4111111111111112": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "123-45-6789": "ssn",
}


def get_format_pattern(text):
    for char_class, placeholder in (
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-я]", "я"),
        ("[0-9]", "9"),
    ):
        text = re.sub(char_class, placeholder, text)
    return text


def run_pii_replacement(spark, texts, key=KEY):
    rows = replacement.replace_personal_data(
        create_documents_df(spark, enumerate(texts)), key
    ).collect()
    return [row.text for row in sorted(rows)]


@pytest.mark.parametrize(("written", "kind"), PII_EXAMPLES.items())
def test_surrogate_preserves_format_and_checksum_validity(written, kind):
    text = f"See {written}."
    [(start, end, detected_kind, value)] = find_mentions(text)
    assert detected_kind == kind
    for attempt in range(16):
        surrogate = propose_surrogate(KEY, kind, value, attempt)
        rewritten = apply_edits(text, [(start, end, kind, surrogate)])
        assert rewritten != text and get_format_pattern(
            rewritten
        ) == get_format_pattern(text)
        assert find_mentions(rewritten) == [(start, end, kind, surrogate)]


@pytest.mark.parametrize("written", ["2001:db8::1", "2001:0DB8:0:0:8:800:200C:417A"])
def test_ipv6_surrogate_preserves_grouping(written):
    [(start, end, kind, value)] = find_mentions(f"{written} at 12:30:45")
    surrogate = apply_edits(
        written, [(start, end, kind, propose_surrogate(KEY, kind, value, 0))]
    )
    assert IPv6Address(surrogate) != IPv6Address(written) and len(surrogate) == len(
        written
    )


def test_detects_adjacent_entities_separately():
    text = "+1 (212) 555-0123 4111111111111111 192.0.2.15 +1 (212) 555-0124 1.0.2.3 -a1@example.com"
    kinds = ["phone", "card", "ip_address", "phone", "ip_address", "email"]
    assert [mention.kind for mention in find_mentions(text)] == kinds


@pytest.mark.parametrize(
    "text",
    [
        "Version 1.2.3.4.5",
        "1700000000000",
        "300.1.1.1",
        "a4111111111111111",
        "Paul. Then",
    ],
)
def test_near_matches_produce_no_false_positives(text):
    assert find_mentions(text) == []


def test_long_near_matches_do_not_cause_catastrophic_backtracking():
    start_time = time.process_time()
    for text in ("a@" + "b." * 200_000 + "1", "Mary " + "Ab" * 200_000 + "1"):
        assert find_mentions(text) == []
    assert time.process_time() - start_time < 5


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mary Quill met Mr. Quill and Mary.",
        "Herr Odo Quill",
        "Ольга Петрова, Иван Петров",
    ]
    english, german, russian = (
        re.findall(r"\w+", text) for text in run_pii_replacement(spark, texts)
    )
    latin = names.SCRIPTS["LATIN"]
    cyrillic = names.SCRIPTS["CYRILLIC"]
    assert (
        english[0] == english[6] != "Mary"
        and english[1] == english[4] == german[2] != "Quill"
    )
    assert english[0].lower() in latin.given_names[names.FEMALE].split()
    assert german[1].lower() in latin.given_names[names.MALE].split()
    assert russian[0].lower() in cyrillic.given_names[names.FEMALE].split()
    assert russian[1].endswith(tuple(cyrillic.female_surname_endings.split()))
    assert russian[3].endswith(tuple(cyrillic.endings[names.SURNAME].split()))


def test_surrogate_is_consistent_per_entity_and_depends_on_key(spark):
    texts = ["+1 (212) 555-0123", "212-555-0123"]
    international, national = (
        re.sub(r"\D", "", text) for text in run_pii_replacement(spark, texts)
    )
    assert international == "1" + national
    assert run_pii_replacement(spark, texts) != run_pii_replacement(
        spark, texts, b"another key"
    )


def test_surrogates_do_not_collide_in_small_value_spaces(spark):
    addresses = [".".join(str(n)) for n in range(1_000, 6_000)]
    female_names = names.SCRIPTS["LATIN"].given_names[names.FEMALE].split()
    originals = [*addresses, *(f"{name.capitalize()} Quill" for name in female_names)]
    [text] = run_pii_replacement(spark, [", ".join(originals)])
    surrogates = text.split(", ")
    assert len(set(surrogates)) == len(originals) and set(surrogates).isdisjoint(
        originals
    )
    assert not {name.split()[0].lower() for name in surrogates} & set(female_names)


def test_edge_case_rows_without_pii_are_unchanged(spark, empty_dir):
    rows = [
        *EDGE_CASE_ROWS,
        (6, "at 192.0.2.1"),
        (None, "at 192.0.2.1"),
        (None, "at 192.0.2.1"),
    ]
    result_df = replacement.replace_personal_data(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert has_clashing_columns(result_df.collect())
    assert_rows_equal(
        result_df.filter("size(replacements) = 0").select("doc_id", "text", "source"),
        EDGE_CASE_ROWS,
    )
    assert_rows_equal(
        result_df.filter("size(replacements) = 1").groupBy("text").count().drop("text"),
        [(3,)],
    )
    assert replacement.pseudonymised_documents(spark, empty_dir).isEmpty()


def test_replaces_all_pii_in_sample_deterministically(spark, rows, corpus_dir):
    pii_pattern = re.compile(
        r"\b[\w.]+@[\w.]+\w|\(\d+\) [\d-]+|\d+(?:\.\d+){3}|\b\d{16}\b"
    )
    originals = {
        value for _, text, _ in rows for value in pii_pattern.findall(text or "")
    }
    result_rows = replacement.pseudonymised_documents(spark, corpus_dir).collect()
    surrogates = {
        value for row in result_rows for value in pii_pattern.findall(row.text or "")
    }
    assert len(surrogates) == len(originals) > 0 and surrogates.isdisjoint(originals)
    non_pii_texts = sorted(pii_pattern.sub("", row.text or "") for row in result_rows)
    assert non_pii_texts == sorted(
        pii_pattern.sub("", text or "") for _, text, _ in rows
    )
    assert_rows_equal(
        replacement.pseudonymised_documents(spark, corpus_dir), result_rows
    )

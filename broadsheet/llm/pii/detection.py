"""Detect PII in a single text using format patterns, checksums, given names and titles."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import regex

from broadsheet.llm.pii.names import SCRIPTS, SURNAME, TITLES

# PII kinds whose punctuation is preserved during normalisation.
ADDRESS_KINDS = ("email", "ip_address", "ipv6_address")

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV6_GROUP = r"[0-9A-Fa-f]{1,4}"
# Patterns for each PII kind. Only the named group is replaced, so dialling codes are preserved.
_FORMATS = (
    r"(?<![%+.-])[%+.-]*+(?P<email>\w[\w%+.-]*+@(?:[\w-]++\.){1,126}\p{L}{2,})",
    r"(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)",
    r"\+(?:[17]|[0-9]{3}(?=[ .(-])|[0-9]{2})[ .-]?(?P<phone>(?:\([0-9]{3}\)|[0-9]{3})"
    r"[ .-]?[0-9]{3}[.-][0-9]{4}|\(?[0-9](?:\)?[ .-]?[0-9]){6,10})",
    r"(?P<card>[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})",
    r"(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})",
    r"(?P<phone>(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})",
    rf"(?<![0-9]\.)(?P<ip_address>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.[0-9])",
    rf"(?P<ipv6_address>{_IPV6_GROUP}(?:(?::{_IPV6_GROUP}){{7}}|(?::{_IPV6_GROUP}){{1,5}}:(?::{_IPV6_GROUP}){{1,5}}))",
)
_STRUCTURED_PII = regex.compile(rf"(?<!\w)(?:{'|'.join(_FORMATS)})(?!\w)")
_FORMAT_TRIGGER_CHARS = "@0123456789"
_USUAL_CARD_DIGITS = 16

_NAME = r"\p{Lu}\p{Ll}++(?:['’-]?\p{Lu}\p{Ll}++){0,4}"
_ANY_NAME = regex.compile(rf"(?<!\w){_NAME}(?!\w)")
_NAMES_AFTER = regex.compile(rf"(\.)?(?: ({_NAME})(?!\w)){{1,3}}")
_CAPITALISED = regex.compile(r"\p{Lu}\w+")
_GIVEN_NAMES = {
    name.capitalize(): kind
    for script in SCRIPTS.values()
    for kind, names in script.given_names.items()
    for name in names.split()
}
_TITLES = {title: kind for kind, titles in TITLES.items() for title in titles}
_NAME_CUES = _GIVEN_NAMES.keys() | _TITLES.keys()


class Mention(NamedTuple):
    """An occurrence of a PII entity, with code point offsets and a normalised `value`."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    digit_sums = (
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
    )
    return sum(digit_sums) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def find_mentions(text: str) -> list[Mention]:
    """Return mentions in text order, resolving overlaps by earliest start, then longest span."""
    mentions: list[Mention] = []
    for mention in sorted(
        [*_find_structured_mentions(text), *_find_name_mentions(text)],
        key=lambda m: (m.start, -m.end),
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    if not any(char in text for char in _FORMAT_TRIGGER_CHARS):
        return
    for match in _STRUCTURED_PII.finditer(text):
        kind = match.lastgroup
        raw_value = match[match.lastgroup]
        value = (
            raw_value.lower()
            if kind in ADDRESS_KINDS
            else "".join(filter(str.isalnum, raw_value))
        )
        if _is_plausible(kind, value):
            yield Mention(*match.span(kind), kind, value)


def _is_plausible(kind: str, value: str) -> bool:
    if kind == "card":
        # A mistyped number can still identify its owner, so skip the Luhn check at the usual length.
        return len(value) == _USUAL_CARD_DIGITS or luhn_remainder(value) == 0
    return kind != "iban" or iban_remainder(value) == 1


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield all occurrences of words that appear in a full name or after a title in the text."""
    if _NAME_CUES.isdisjoint(_CAPITALISED.findall(text)):
        return
    matches = list(_ANY_NAME.finditer(text))
    kind_by_name = {}
    for match in matches:
        following = (
            _NAMES_AFTER.match(text, match.end()) if match[0] in _NAME_CUES else None
        )
        if not following or following[1] and match[0] not in _TITLES:
            continue
        parts = [
            part for part in (match[0], *following.captures(2)) if part not in _TITLES
        ]
        for i, part in enumerate(parts):
            title_kind = _TITLES.get(match[0]) if i == 0 and len(parts) > 1 else None
            kind_by_name.setdefault(
                part, _GIVEN_NAMES.get(part) or title_kind or SURNAME
            )
    for match in matches:
        if match[0] in kind_by_name:
            yield Mention(*match.span(), kind_by_name[match[0]], match[0].lower())

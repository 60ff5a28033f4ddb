"""Generate surrogate values for PII entities and format them to match the original text."""

from __future__ import annotations

import hmac
import string
from collections.abc import Iterable
from random import Random

from broadsheet.llm.pii.detection import ADDRESS_KINDS, iban_remainder, luhn_remainder
from broadsheet.llm.pii.names import FEMALE, MALE, SURNAME, detect_script

# Attempts before a surrogate is lengthened, so retries succeed even if a format is exhausted.
ATTEMPTS_PER_LENGTH = 16
# Value ranges for IPv4 octets with one, two and three digits.
_OCTETS = (range(1, 10), range(10, 100), range(100, 256))


def propose_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Return a deterministic surrogate with the same kind, script, gender and format as `value`."""
    rng = _keyed_rng(key, kind, value, attempt)
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    if kind in (FEMALE, MALE, SURNAME):
        return _generate_name(kind, value, extra_length, rng)
    if kind == "ip_address":
        ranges = (
            range(256) if extra_length else _OCTETS[len(octet) - 1]
            for octet in value.split(".")
        )
        return ".".join(str(rng.choice(octets)) for octets in ranges)
    if kind == "ipv6_address":
        lengths = (
            4 if group and extra_length else len(group) for group in value.split(":")
        )
        return ":".join(rng.randbytes(2).hex()[:length] for length in lengths)
    if kind == "email":
        # Seed the host separately so addresses in one domain share a surrogate domain.
        local_part, _, domain = value.partition("@")
        host, _, tld = domain.rpartition(".")
        new_host = _scramble(host, _keyed_rng(key, "host", domain))
        return f"{_scramble(local_part + 'a' * extra_length, rng)}@{new_host}.{tld}"
    number = _scramble(value + "0" * extra_length, rng)
    if kind == "card":
        payload = value[0] + number[1:-1]
        return payload + str(-luhn_remainder(payload + "0") % 10)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{number[4:]}'):02}{number[4:]}"
    return ("0" if value[0] == "0" else rng.choice("234578")) + number[1:]


def apply_edits(text: str, edits: Iterable[tuple[int, int, str, str]]) -> str:
    """Apply (start, end, kind, surrogate) edits to `text`. Edits must be sorted by position."""
    parts, offset = [], 0
    for start, end, kind, surrogate in edits:
        parts += [text[offset:start], _match_format(text[start:end], kind, surrogate)]
        offset = end
    return "".join([*parts, text[offset:]])


def _keyed_rng(key: bytes, *seed_parts: object) -> Random:
    return Random(hmac.digest(key, repr(seed_parts).encode(), "sha256"))


def _scramble(value: str, rng: Random) -> str:
    """Randomize digits and letters, preserving each letter's script and vowel/consonant class."""

    def replace_char(char: str) -> str:
        if not char.isalpha():
            return rng.choice(string.digits) if char.isdigit() else char
        script = detect_script(char)
        return rng.choice(script.vowels if char in script.vowels else script.consonants)

    return "".join(map(replace_char, value))


def _generate_name(kind: str, value: str, extra_length: int, rng: Random) -> str:
    """Build a name from syllables and a gendered ending, trying common given names first."""
    script = detect_script(value[0])
    if kind != SURNAME and not extra_length:
        return rng.choice(script.given_names[kind].split())
    endings = script.endings[kind].split()
    female_endings = script.female_surname_endings.split()
    if kind == SURNAME and value.endswith(tuple(female_endings)):
        endings = female_endings
    pattern = [script.consonants, script.vowels] * (2 + extra_length // 2) + [
        script.consonants,
        endings,
    ]
    return "".join(map(rng.choice, pattern))


def _match_format(original: str, kind: str, surrogate: str) -> str:
    if kind in (FEMALE, MALE, SURNAME):
        return surrogate.capitalize()
    if kind in ADDRESS_KINDS:
        template = original.ljust(len(surrogate))
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(template, surrogate)
        )
    chars = iter(surrogate)
    return "".join(
        [*(next(chars) if old.isalnum() else old for old in original), *chars]
    )

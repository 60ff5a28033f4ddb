"""Reference data for personal names in each supported script."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

FEMALE = "female_name"
MALE = "male_name"
SURNAME = "surname"

# Honorifics, keyed by the kind of given name that follows them.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Señora Sra".split(),
    MALE: "Mr Sir Herr Monsieur Señor".split(),
    None: "Dr Prof Professor".split(),
}


@dataclass(frozen=True)
class Script:
    """A script's letters, common given names and typical suffixes for each kind of name."""

    consonants: str
    vowels: str
    given_names: dict[str, str]
    endings: dict[str, str]
    # Feminine suffixes, for scripts with gendered surnames.
    female_surname_endings: str = ""


SCRIPTS = {
    "LATIN": Script(
        "bcdfghjklmnprstvwz",
        "aeiou",
        {
            FEMALE: "alice anna barbara camille carmen claire elizabeth emily emma isabel jennifer"
            " julia laura linda lucia margaret maria marie mary olivia patricia sarah sophie susan",
            MALE: "andreas antonio carlos charles daniel david françois george jacques james javier"
            " john josé juan klaus luis michael paul peter pierre richard robert thomas william",
        },
        {
            FEMALE: "a ina ella ette",
            MALE: "o us ert an",
            SURNAME: "son ley man ez ard ton",
        },
    ),
    "CYRILLIC": Script(
        "бвгдзклмнпрст",
        "аеиоу",
        {
            FEMALE: "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
            MALE: "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
        },
        {FEMALE: "а ина ия", MALE: "ий ан ор", SURNAME: "ов ев ин ский"},
        "ова ева ина ская",
    ),
    "GREEK": Script(
        "βγδκλμνπρτ",
        "αειο",
        {
            FEMALE: "αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία",
            MALE: "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης",
        },
        {FEMALE: "ία ίνα", MALE: "ος ης", SURNAME: "άκης ίδης όπουλος"},
        "άκη ίδου οπούλου ου",
    ),
}


def detect_script(letter: str) -> Script:
    """Return the script of a letter, defaulting to Latin for unsupported scripts."""
    return SCRIPTS.get(unicodedata.name(letter, "").partition(" ")[0], SCRIPTS["LATIN"])

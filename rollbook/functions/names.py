"""Business name normalization for matching across wording, accents and scripts."""

from __future__ import annotations

import re
import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.rules import ColumnOrName

# Honorifics, legal suffixes and branch numbers, which do not help identify a business.
_STOPWORD_PATTERN = r"\b(?:m s|messrs|the|and|co|company|pvt|private|ltd|limited|llp|(?:unit|branch)(?: \d+)?)\b"
_ACCENTED_LATIN = range(0x00C0, 0x0250)
# The Unicode blocks from Devanagari to Malayalam, which share a character naming convention.
_INDIC_SCRIPTS = range(0x0900, 0x0D80)


def normalize_words(text: ColumnOrName) -> Column:
    """Normalize text to lowercase words without diacritics, separated by single spaces.

    Indic scripts are transliterated to Latin; letters in other scripts are preserved.
    """
    transliterated = F.lower(F.translate(text, *_build_transliteration_table()))
    return F.regexp_replace(
        F.regexp_replace(transliterated, r"\p{M}|'", ""), r"[^\p{L}\p{N}]++", " "
    )


def tokenize_name(name: ColumnOrName) -> Column:
    """Return a name's sorted tokens after ``normalize_words`` and stopword removal."""
    return _sorted_words(
        F.regexp_replace(normalize_words(name), _STOPWORD_PATTERN, " ")
    )


def phonetic_key(tokens: ColumnOrName) -> Column:
    """Build a phonetic key from the consonants in the output of ``tokenize_name``.

    Consonants that transliterations use interchangeably are merged. Vowels and aspiration are
    dropped because they vary most between spellings of an Indian name, and Indic scripts leave
    the most common vowel unwritten.
    """
    text = F.replace(F.array_join(tokens, " "), F.lit("x"), F.lit("ks"))
    consonants = F.translate(text, "cqwzf" + "aeiouyh", "kkvjp")
    return F.array_join(
        _sorted_words(F.regexp_replace(consonants, r"([a-z])\1+", "$1")), ""
    )


def _sorted_words(text: Column) -> Column:
    return F.sort_array(F.regexp_extract_all(text, F.lit(r"\S+"), 0))


@cache
def _build_transliteration_table() -> tuple[str, str]:
    """Return source characters and their ASCII replacements, derived from Unicode metadata."""
    replacements = dict(
        zip(string.ascii_uppercase, string.ascii_lowercase, strict=True)
    )
    for character in map(chr, _ACCENTED_LATIN):
        base = unicodedata.normalize("NFKD", character)[0]
        if base in string.ascii_letters:
            replacements[character] = base.lower()
    for character in map(chr, _INDIC_SCRIPTS):
        name = unicodedata.name(character, "")
        if letter_match := re.search(r"(?:LETTER|VOWEL SIGN) (?:\w+ )*(\w)\w*$", name):
            replacements[character] = letter_match[1].lower()
        elif name.endswith("SIGN ANUSVARA"):
            replacements[character] = "n"
        elif character.isdecimal():
            replacements[character] = str(int(character))
    return "".join(replacements), "".join(replacements.values())

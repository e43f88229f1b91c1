"""Normalisation of free-form Cyrillic and Latin text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywell.functions.columns import ColumnOrName, as_column


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text using Unicode rules. Plain ``lower`` depends on each machine's locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def normalized(text: ColumnOrName, aliases: Mapping[str, str] | None = None) -> Column:
    """Lowercase text, replace ё with е, and join alphanumeric tokens with single spaces.

    ``aliases`` are then applied in order as whole-word replacements, e.g. to expand abbreviations.
    """
    lowered = F.replace(lower_case(text), F.lit("ё"), F.lit("е"))
    cleaned = F.trim(F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", " "))
    for word, replacement in (aliases or {}).items():
        if not (word.isalnum() and replacement.replace(" ", "").isalnum()):
            raise ValueError(
                f"an alias maps a word to words, unlike {word!r}: {replacement!r}"
            )
        cleaned = F.regexp_replace(cleaned, f"(?<![^ ]){word}(?![^ ])", replacement)
    return cleaned


def has_words(text: ColumnOrName) -> Column:
    """Check whether text would be non-empty after normalisation. Much cheaper than normalising."""
    return as_column(text).rlike(r"[\p{L}\p{N}]")


def word_set(normalized_text: ColumnOrName) -> Column:
    """Return the distinct words of a normalised text."""
    return F.array_except(F.split(normalized_text, " "), F.array(F.lit("")))


def trigram_set(normalized_text: ColumnOrName) -> Column:
    """Return the distinct character trigrams of the space-padded words in a normalised text."""
    padded = F.concat(F.lit(" "), normalized_text, F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(padded, F.lit("(?=(.[^ ].))."), 1))

"""Rule-based PII detection using strict regular expressions and checksums."""

from collections.abc import Callable
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A labelled range of text in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> list[int]:
    """Return the ASCII digits in the text, in order."""
    return [int(character) for character in text if "0" <= character <= "9"]


def is_card_number(text: str) -> bool:
    """Check whether the text has 12 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def has_byte_sized_parts(text: str) -> bool:
    """Check whether every dot-separated number is at most 255."""
    parts = [part.lstrip("0") for part in text.split(".")]
    return all((len(part), part) <= (3, "255") for part in parts)


# Maps each kind to its pattern and match validator. The lookbehinds do not change what matches:
# they avoid rescanning a long run of letters or digits from each of its characters.
_RULES: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), has_byte_sized_parts),
    "card": (regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}

PATTERN_KINDS = tuple(_RULES)

# Prefilter for candidate lines: every match contains a digit or "@" and stays within one line.
_REST_OF_LINE = regex.compile(r"[0-9@].*+")


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches. Invalid matches are not rescanned."""
    line_suffixes = (suffix.span() for suffix in _REST_OF_LINE.finditer(text))
    candidate_lines = [
        (text.rfind("\n", 0, start) + 1, end) for start, end in line_suffixes
    ]
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _RULES.items()
        for line_bounds in candidate_lines
        for match in pattern.finditer(text, *line_bounds)
        if is_valid(match.group())
    ]

"""Tokenization and feature extraction for the PII conditional random field.

A token is a run of letters and digits, or any other single non-whitespace character. Computation is
vectorized over a whole window of text, and span features are derived from prefix sums over tokens.
"""

from enum import IntEnum
from functools import cache

import numpy as np

MAX_SEGMENT_TOKENS = 16

# Maximum number of tokens that a feature may read on either side of a span.
CONTEXT_TOKENS = 6

# Longer alphanumeric runs are split, so that a window always contains many tokens.
MAX_TOKEN_LENGTH = 128

# Padding that gives every text the same context. Uses lone surrogates, which are not valid Unicode.
SEPARATOR = "\n" + "\ud800\n" * CONTEXT_TOKENS

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LUHN_DOUBLES = np.array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])


class _CharClass(IntEnum):
    """Character classes. Values from ``DIGIT`` upwards are word characters."""

    BLANK, BREAK, SYMBOL, DIGIT, SMALL, CAPITAL = range(6)


class _WordShape(IntEnum):
    """Word shapes. Non-word tokens use their code point as their shape."""

    NUMBER, MIXED, LOWER, TITLE, UPPER, CAMEL = range(0x110000, 0x110006)


@cache
def _character_classes() -> np.ndarray:
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    classes = np.full(len(characters), _CharClass.SYMBOL, np.uint8)
    classes[np.strings.isspace(characters)] = _CharClass.BLANK
    classes[np.strings.isalnum(characters)] = _CharClass.SMALL
    classes[np.strings.isupper(characters)] = _CharClass.CAPITAL
    classes[ord("0") : ord("9") + 1], classes[ord("\n")] = (
        _CharClass.DIGIT,
        _CharClass.BREAK,
    )
    return classes


@cache
def _hash_powers(bits: int) -> np.ndarray:
    """Return the powers of the hash multiplier and of its inverse, modulo 2**64."""
    factors = np.array(
        [[_HASH_MULTIPLIER], [pow(_HASH_MULTIPLIER, -1, 2**64)]], np.uint64
    )
    return factors.repeat(1 << bits, axis=1).cumprod(axis=1)


class _PrefixSums:
    """Range sum queries over an array."""

    def __init__(self, values: np.ndarray, dtype: type = np.int32):
        self._before = np.zeros(len(values) + 1, dtype)
        values.astype(dtype, copy=False).cumsum(out=self._before[1:])

    def __call__(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._before.take(end) - self._before.take(first)


class _RollingHash:
    """Polynomial hashes of arbitrary ranges of an array."""

    def __init__(self, values: np.ndarray):
        powers, self._inverses = _hash_powers(len(values).bit_length())
        self._sums = _PrefixSums(
            values.astype(np.uint64, copy=False) * powers[: len(values)], np.uint64
        )

    def __call__(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._sums(first, end) * self._inverses.take(first)


def _feature_key(*parts: np.ndarray) -> np.ndarray:
    """Hash the arrays element-wise into 64-bit feature keys."""
    key = np.uint64(0)
    for part in parts:
        key = ((key ^ key >> np.uint64(29)) + part.astype(np.uint64)) * np.uint64(
            _HASH_MULTIPLIER
        )
    return key


def _token_bounds(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = classes >= _CharClass.DIGIT
    is_visible = classes >= _CharClass.SYMBOL
    is_boundary = ~np.pad(in_word[1:] & in_word[:-1], 1)

    def compute_bounds() -> tuple[np.ndarray, np.ndarray]:
        return (
            np.flatnonzero(is_visible & is_boundary[:-1]),
            np.flatnonzero(is_visible & is_boundary[1:]) + 1,
        )

    starts, ends = compute_bounds()
    too_long = np.flatnonzero(ends - starts > MAX_TOKEN_LENGTH)
    for idx in too_long:
        is_boundary[starts[idx] : ends[idx] : MAX_TOKEN_LENGTH] = True
    return compute_bounds() if len(too_long) else (starts, ends)


class Tokens:
    """A tokenized window of text, with token offsets (``starts``, ``ends``) and features.

    A segment may start at any token and span up to ``MAX_SEGMENT_TOKENS`` tokens on the same line.
    """

    def __init__(self, text: str):
        code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        classes = _character_classes().take(code_points)
        self.starts, self.ends = starts, ends = _token_bounds(classes)
        is_digit = classes == _CharClass.DIGIT
        is_upper = classes == _CharClass.CAPITAL
        lengths = ends - starts
        first_char = code_points.take(starts)
        num_digits = _PrefixSums(is_digit)(starts, ends)
        num_upper = _PrefixSums(is_upper)(starts, ends)

        # Gap before each token: 0 for none, 1 for whitespace, 2 for a line break.
        previous_ends = np.append(0, ends)[:-1]
        is_line_start = (
            _PrefixSums(classes == _CharClass.BREAK)(previous_ends, starts) > 0
        )
        self._gap = (previous_ends < starts).astype(np.uint8) + is_line_start
        line_ends = np.append(np.flatnonzero(is_line_start), len(starts))[
            is_line_start.cumsum()
        ]
        self.reach = np.minimum(line_ends - np.arange(len(starts)), MAX_SEGMENT_TOKENS)
        self.reach[first_char == ord(SEPARATOR[1])] = 0

        is_number = num_digits == lengths
        is_symbol = classes.take(starts) == _CharClass.SYMBOL
        is_title = (num_upper == 1) & is_upper.take(starts)
        conditions = [
            is_symbol,
            is_number,
            num_digits > 0,
            num_upper == 0,
            is_title,
            num_upper == lengths,
        ]
        self._shape = shape = np.select(
            conditions, [first_char, *list(_WordShape)[:-1]], _WordShape.CAMEL
        )
        prefix2 = first_char * 256 + code_points.take(starts + 1, mode="clip")
        is_year = (num_digits == 4) & np.isin(
            prefix2, [int.from_bytes(b"19"), int.from_bytes(b"20")]
        )
        is_mixed = (shape == _WordShape.MIXED) | (shape == _WordShape.CAMEL)
        length_bucket = np.where(
            is_number, lengths.clip(max=24), is_mixed * (lengths // 8)
        )
        self._fine = _feature_key(
            shape, length_bucket.clip(max=np.where(is_number, 24, 4))
        )
        self._lead = _feature_key(
            self._fine, is_year & is_number, is_number & (first_char == ord("0"))
        )

        lowercase_hash = _RollingHash(np.where(is_upper, code_points | 32, code_points))
        self._word = np.where(num_digits > 0, self._fine, lowercase_hash(starts, ends))
        self._prefix = lowercase_hash(starts, np.minimum(starts + 4, ends)) * ~is_number
        self._suffix = lowercase_hash(np.maximum(ends - 3, starts), ends) * (
            shape == _WordShape.TITLE
        )

        digits = (code_points[is_digit] - ord("0")).astype(np.int32)
        parity = np.arange(len(digits)) % 2
        self._luhn = [
            _PrefixSums(np.where(parity == n, _LUHN_DOUBLES[digits], digits))
            for n in (0, 1)
        ]
        self._digits = _PrefixSums(num_digits)
        self._years = _PrefixSums(is_year & is_number)
        prefix3 = prefix2 * 256 + code_points.take(starts + 2, mode="clip")
        self._large = _PrefixSums(
            (num_digits > 3) | (num_digits == 3) & (prefix3 > int.from_bytes(b"255"))
        )
        self._lettered = _PrefixSums(~is_number & (shape != ord("-")))
        self._spaced = _PrefixSums(self._gap > 0)
        self._unusual = _PrefixSums(is_mixed | is_number)
        self._shapes, self._fines = (
            _RollingHash(_feature_key(self._gap, s)) for s in (shape, self._fine)
        )
        self._cues = self._words_before(shape >= _WordShape.LOWER)

    def _words_before(self, is_word: np.ndarray) -> list[np.ndarray]:
        """Return the keys of the two words preceding each token, or 0 if outside the context."""
        positions = np.arange(len(is_word))
        nearest = np.maximum.accumulate(
            np.append(-1, np.where(is_word, positions, -1))
        )[:-1]
        word_indices = (nearest, np.where(nearest >= 0, nearest.take(nearest), -1))
        return [
            self._word.take(idx) * ((idx >= 0) & (positions - idx <= CONTEXT_TOKENS))
            for idx in word_indices
        ]

    def token_features(
        self,
    ) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        """Return each token's features as the first, a continuation and the last token of a span."""
        shape, word, (prev_word, second_prev_word) = self._shape, self._word, self._cues
        gap_shape = _feature_key(self._gap, shape)
        prev_gap_shape = np.roll(gap_shape, 1)
        next_gap_shape = np.roll(gap_shape, -1)
        left_context = _feature_key(np.roll(shape, 1), self._gap)
        start_features = [
            self._gap,
            self._lead,
            _feature_key(word, shape),
            _feature_key(self._prefix, self._fine),
            _feature_key(left_context, shape),
            _feature_key(np.roll(shape, 2), prev_gap_shape, self._gap),
            prev_word,
            _feature_key(prev_word, shape),
            _feature_key(prev_word, left_context),
            _feature_key(prev_word, second_prev_word),
            _feature_key(second_prev_word, shape),
        ]
        continuation_features = [
            gap_shape,
            _feature_key(left_context, shape),
            _feature_key(word, shape),
        ]
        end_features = [
            self._lead,
            _feature_key(self._suffix, shape),
            next_gap_shape,
            _feature_key(shape, next_gap_shape),
            _feature_key(next_gap_shape, np.roll(gap_shape, -2)),
            np.roll(word, -1),
        ]
        return start_features, continuation_features, end_features

    def _span_shapes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _feature_key(self._shape.take(first), self._shapes(first + 1, end))

    def outlines(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the shape key for spans of only plain words and symbols, and 0 for all others."""
        return self._span_shapes(first, end) * (self._unusual(first, end) == 0)

    def span_features(self, first: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
        """Return span-level features based on shape, digits, checksum, length and preceding words."""
        outline = self.outlines(first, end)
        shape = self._span_shapes(first, end)
        fine_shape = _feature_key(self._fine.take(first), self._fines(first + 1, end))
        digit_start = self._digits(0, first)
        digit_end = self._digits(0, end)
        num_digits = digit_end - digit_start
        is_numeric = self._lettered(first, end) == 0
        checksum = np.where(
            digit_end % 2,
            *(luhn_sum(digit_start, digit_end) for luhn_sum in self._luhn[::-1])
        )
        is_card = (
            is_numeric & (num_digits >= 12) & (num_digits <= 19) & (checksum % 10 == 0)
        )
        length = self.ends.take(end - 1) - self.starts.take(first)
        has_no_spaces = self._spaced(first + 1, end) == 0
        is_full_line = (self._gap.take(first) == 2) & (
            self._gap.take(end, mode="clip") == 2
        )
        return [
            outline,
            shape,
            _feature_key(fine_shape, is_card),
            _feature_key(
                fine_shape, self._lead.take(first), self._years(first, end), is_card
            ),
            _feature_key(shape, self._large(first, end) > 0, is_card),
            _feature_key(shape, num_digits.clip(max=25), is_card),
            _feature_key(outline, is_card, is_numeric),
            _feature_key(
                outline,
                length.clip(max=99) // 4 * has_no_spaces,
                is_full_line & has_no_spaces,
                is_numeric,
            ),
            _feature_key(shape, self._suffix.take(first)),
            _feature_key(shape, self._word.take(first)),
            *(_feature_key(shape, prev_word.take(first)) for prev_word in self._cues),
        ]

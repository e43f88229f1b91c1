"""Hash the character n-grams of each word in a batch of texts into buckets, in bounded memory."""

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywell.llm.workers import lengths_to_offsets

SHORTEST, LONGEST = 3, 8
BUCKET_BITS = 21
MULTIPLIER = 0x9E3779B1

_SPACE = ord(" ")
_WINDOW = 1 << 15

# N-grams are cached for batches of up to this many characters; larger ones are rehashed per use.
_KEPT_CHARACTERS = 1 << 21


@cache
def _build_normalisation_table() -> np.ndarray:
    """Build a lookup table that keeps alphanumeric code points and maps the rest to a space."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return np.where(
        np.strings.isalnum(code_points.view("U1")), code_points, np.uint32(_SPACE)
    )


class SubwordBags:
    """The bag of lowercased n-grams for each text in a batch, with words padded by spaces.

    ``sizes`` holds the n-gram count of each text, clamped to a minimum of 1.
    """

    def __init__(self, texts: pa.Array):
        lowercased = pc.utf8_lower(texts).to_pylist()
        self._joined = " ".join(["", *lowercased, " " * LONGEST])
        self._starts = lengths_to_offsets([len(text) + 1 for text in lowercased])
        self._kept = (
            list(self._hashed()) if len(self._joined) <= _KEPT_CHARACTERS else None
        )
        self.sizes = np.maximum(sum(counts for counts, _ in self._runs()), 1)

    def _hashed(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield per-text n-gram counts and hash buckets for each window and n-gram length."""
        for start in range(0, self._starts[-1], _WINDOW):
            size = min(_WINDOW, self._starts[-1] - start)
            window = self._joined[start : start + size + LONGEST].encode("utf-32-le")
            code_points = _build_normalisation_table().take(
                np.frombuffer(window, "<u4")
            )
            hashes = np.zeros(size, np.uint32)
            in_word = np.ones(size, bool)
            for length in range(1, LONGEST + 1):
                last_chars = code_points[length - 1 : length - 1 + size]
                hashes = (hashes ^ last_chars) * np.uint32(MULTIPLIER)
                if length >= SHORTEST:
                    ngram_starts = np.flatnonzero(in_word)
                    counts = np.diff(
                        np.searchsorted(ngram_starts, self._starts - start)
                    )
                    yield counts, hashes.take(ngram_starts) >> (32 - BUCKET_BITS)
                if length > 1:
                    in_word &= last_chars != _SPACE

    def _runs(self) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        return self._hashed() if self._kept is None else self._kept

    def means(self, vectors: np.ndarray) -> np.ndarray:
        """Return each text's mean n-gram vector (0 if it has none), given one vector per bucket."""
        sums = np.zeros((len(self.sizes), vectors.shape[1]))
        for counts, buckets in self._runs():
            nonempty = np.flatnonzero(counts)
            gathered = vectors.take(buckets, axis=0)
            sums[nonempty] += np.add.reduceat(
                gathered, lengths_to_offsets(counts)[nonempty], dtype=float
            )
        return sums / self.sizes[:, None]

    def spread(self, values: np.ndarray, totals: np.ndarray) -> None:
        """Scatter-add each text's value evenly over its n-grams; the transpose of ``means``."""
        per_ngram = (values / self.sizes).astype(totals.dtype)
        for counts, buckets in self._runs():
            np.add.at(totals, buckets, np.repeat(per_ngram, counts))

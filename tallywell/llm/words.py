"""Word-level caching of token ids, so that words repeated across texts are tokenised only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywell.llm.workers import bytes_and_offsets, split_bytes, lengths_to_offsets

# Enough for about half a million words and their token ids.
MAX_CACHE_BYTES = 20 << 20

# A superset of the UTF-8 lead bytes of all whitespace characters.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, and the index of each text's first word followed by the total word count.

    Texts are split before each space that precedes a visible character. A byte-level tokenizer's
    split pattern always splits there too, so the words encode to the same ids as the whole text.
    """
    data, offsets = bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[~_MAY_START_WHITESPACE[data[spaces + 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return split_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def join_words(words: pa.Array, max_words: int) -> list[str]:
    """Concatenate up to ``max_words`` words per chunk, only where they would be split again."""
    data, offsets = bytes_and_offsets(words)
    starts = offsets[:-1]
    padded = np.pad(data, (0, 2))
    can_join = (padded[starts] == ord(" ")) & ~_MAY_START_WHITESPACE[padded[starts + 1]]
    can_join &= np.diff(offsets) > 1
    can_join[::max_words] = False
    chunks = split_bytes(data, np.append(starts[~can_join], len(data)))
    return chunks.cast(pa.large_string()).to_pylist()


def split_ids_by_word(
    ids: list[int], token_lengths: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Split a flat list of token ids at word boundaries, given each token's byte length."""
    values = np.array(ids, np.int32)
    offsets = np.searchsorted(
        lengths_to_offsets(token_lengths[values]), bytes_and_offsets(words)[1]
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class WordCache:
    """An LRU cache of token ids per word that calls ``encode`` only for cache misses.

    The least recently used words are evicted once the cache exceeds ``max_bytes``.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._idle_calls = np.zeros(0, np.int32)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, text_offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._look_up(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._keep(
                np.argsort(self._idle_calls, kind="stable")[: len(self._words) * 3 // 4]
            )
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _look_up(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any missing words."""
        positions = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(misses.cast(pa.large_string()))]
        )
        self._words = pa.concat_arrays([self._words, misses])
        self._idle_calls = np.pad(
            (self._idle_calls + 1) * (positions < 0), (0, len(misses))
        )
        return cache_indices

    def _keep(self, cache_indices: np.ndarray) -> None:
        self._words, self._ids = self._words.take(cache_indices), self._ids.take(
            cache_indices
        )
        self._idle_calls = self._idle_calls[cache_indices]

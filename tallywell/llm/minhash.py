"""Compact document fingerprints by one-permutation MinHash, in SQL functions only.

Each shingle is hashed once; the top bits choose a bin, and a bin keeps its least hash (Li, Owen and
Zhang, 2012). Empty bins borrow from filled ones by optimal densification (Shrivastava, 2017). Only
the low bits of each bin are stored, and likeness is corrected for their chance agreement (Li and
König, 2010).

Both steps are column functions: they shuffle nothing, give a value for every row, repeated or not,
and touch no other column.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywell.functions.text import lower_case
from tallywell.llm.rows import null_to_empty

_WORD_BITS = 64
_DIRECT_PROBES = 6


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once per row however often the body reads it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _range(count: int) -> Column:
    return F.sequence(F.lit(0), F.lit(count - 1))


@dataclass(frozen=True)
class MinHash:
    """Fingerprints of ``bins`` times ``bits`` bits. Both are powers of two."""

    shingle_words: int = 5
    bins: int = 128
    bits: int = 4

    def __post_init__(self) -> None:
        if self.bins.bit_count() != 1 or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError(
                "bins must be a power of two, and bits one of 1, 2, 4, 8 and 16"
            )
        if self.bins * self.bits < _WORD_BITS or self.shingle_words < 1:
            raise ValueError(
                "a fingerprint needs at least 64 bits, and a shingle one word"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """The packed bins of the whole text, as an array of longs.

        Case and the kind of white space do not matter. A text with fewer words than a shingle is
        one shingle, so null, empty and blank texts share a fingerprint that is unlike any other.
        """
        words = F.array_remove(F.split(lower_case(null_to_empty(text)), r"\s+"), "")
        minima = self._least_of_each_bin(_let(words, self._shingle_hashes))
        return _let(_let(minima, self._densified), self._packed)

    def likeness(self, a: Column | str, b: Column | str) -> Column:
        """The estimated Jaccard similarity of the two texts' shingles; null if either is null."""
        lowest_bits = (2**_WORD_BITS - 1) // (2**self.bits - 1) if self.bits > 1 else -1

        def differing_bins(one: Column, other: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(one.bitwiseXOR(other), by)
                for by in range(self.bits)
            )
            any_bit = reduce(lambda bits, more: bits.bitwiseOR(more), shifted)
            return F.bit_count(any_bit.bitwiseAND(lowest_bits))

        differing = F.aggregate(
            F.zip_with(a, b, differing_bins), F.lit(0), lambda n, m: n + m
        )
        differing_by_chance = self.bins * (1 - 2.0**-self.bits)
        return _let(
            1 - differing / differing_by_chance,
            lambda j: F.when(j < 0, 0.0).otherwise(j),
        )

    def _shingle_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda at: F.xxhash64(F.slice(words, at, self.shingle_words))
        )

    def _least_of_each_bin(self, hashes: Column) -> Column:
        """One entry per bin, null if it is empty.

        The highest value of each bin is sorted in as a stop. What follows a stop is then the least
        of the next bin, and is that bin's own stop only if no hash fell into it.
        """
        width = _WORD_BITS - (self.bins.bit_length() - 1)
        top = (1 << width) - 1
        stops = F.transform(
            _range(self.bins), lambda b: F.shiftleft(b.cast("long"), width) + top
        )

        def is_stop(value: Column) -> Column:
            return value.bitwiseAND(top) == top

        def after_stops(ordered: Column) -> Column:
            return F.filter(
                ordered, lambda _, at: (at == 0) | is_stop(F.get(ordered, at - 1))
            )

        firsts = _let(F.sort_array(F.concat(hashes, stops)), after_stops)
        return F.transform(firsts, lambda value: F.when(~is_stop(value), value))

    def _densified(self, minima: Column) -> Column:
        """Each empty bin probes bins in a random order of its own, the same for every text.

        After the first probes that order is by a hash of both bins, so that the first filled one
        is found without a loop. A borrowed value is hashed with its new bin, or else all copies of
        one donor would agree by chance together.
        """

        def borrowed(filled: Column, empty: Column) -> Column:
            probes = [
                F.get(
                    minima,
                    F.pmod(F.xxhash64(empty, F.lit(-attempt)), self.bins).cast("int"),
                )
                for attempt in range(1, _DIRECT_PROBES + 1)
            ]
            turns = F.transform(
                filled, lambda b: F.xxhash64(empty, b).bitwiseAND(-self.bins) + b
            )
            next_filled = F.array_min(turns).bitwiseAND(self.bins - 1).cast("int")
            return F.xxhash64(F.coalesce(*probes, F.get(minima, next_filled)), empty)

        return _let(
            F.filter(_range(self.bins), lambda b: F.get(minima, b).isNotNull()),
            lambda filled: F.transform(
                minima, lambda own, b: F.coalesce(own, borrowed(filled, b))
            ),
        )

    def _packed(self, values: Column) -> Column:
        per_word = _WORD_BITS // self.bits

        def appended(word: Column, value: Column) -> Column:
            return F.shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        def packed_word(number: Column) -> Column:
            bins = F.slice(values, number * per_word + 1, per_word)
            return F.aggregate(bins, F.lit(0).cast("long"), appended)

        return F.transform(_range(self.bins // per_word), packed_word)


def to_hex(words: Column | str) -> Column:
    """An array of longs as lower-case hexadecimal, 16 digits for each."""
    return F.lower(
        F.array_join(F.transform(words, lambda word: F.lpad(F.hex(word), 16, "0")), "")
    )

"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A suffix automaton splits the input into the longest phrases that occur in each language's reference
text. Longer reference texts yield longer phrases, so the phrase count is weighted by the bits
needed to encode one phrase. The language with the shortest code length is predicted.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.llm.suffix_automaton import PADDING, SuffixAutomaton
from tallywell.llm.workers import (
    bytes_and_offsets,
    map_texts,
    lengths_to_offsets,
    ship_package,
)

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 256
BYTES_PER_LANGUAGE = 1 << 16
MAX_LANGUAGES = 200

# Texts are split into lanes of this many bytes for vectorized parsing. Does not affect results.
LANE_BYTES = 1024

# Softmax temperature: a code length this many bits shorter makes a language e times as likely.
_TEMPERATURE = 16.0

# Sampling prefers texts short enough for at least this many to fit in a reference text.
_MIN_DIVERSITY = 32

_BYTE_NORMALISATION_TABLE = np.array(
    [b if b > 0x7F or chr(b).isalpha() else ord(" ") for b in range(256)], np.uint8
)


def _normalise_texts(texts: pa.Array) -> list[np.ndarray]:
    """Return each text as lower-case bytes, collapsing runs of non-letter ASCII to one space."""
    data, offsets = bytes_and_offsets(pc.utf8_lower(texts))
    normalised = _BYTE_NORMALISATION_TABLE[data]
    keep = normalised != ord(" ")
    keep[1:] |= normalised[:-1] != ord(" ")
    keep[offsets[offsets < len(data)]] = True
    return [
        normalised[start:end][keep[start:end]]
        for start, end in zip(offsets, offsets[1:])
    ]


def _split_into_lanes(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded byte matrix with one column per lane, and each lane's text index."""
    lane_counts = [-(-len(text) // LANE_BYTES) for text in texts]
    starts = lengths_to_offsets(lane_counts) * LANE_BYTES
    lanes = np.full(starts[-1], PADDING, np.uint8)
    for start, text in zip(starts, texts):
        lanes[start : start + len(text)] = text
    return lanes.reshape(-1, LANE_BYTES).T.copy(), np.repeat(
        np.arange(len(texts)), lane_counts
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier holding a suffix automaton of each language's reference text."""

    automata: dict[str, SuffixAutomaton]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits for each language and text.

        Each phrase is encoded as either a position in the reference text or a literal byte.
        """
        lanes, text_indices = _split_into_lanes(_normalise_texts(texts))
        is_continuation = np.diff(text_indices, prepend=-1) == 0
        bits = [
            np.bincount(
                text_indices,
                automaton.count_phrases(lanes, is_continuation),
                len(texts),
            )
            * np.log2(automaton.text_bytes + 256)
            for automaton in self.automata.values()
        ]
        return np.array(bits)

    def identify_texts(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and score for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.automata and has_letters.any():
            bits = self.code_lengths(texts.filter(has_letters))
            languages[has_letters] = np.array(list(self.automata), object)[
                bits.argmin(axis=0)
            ]
            scores[has_letters] = 1 / np.exp(
                (bits.min(axis=0) - bits) / _TEMPERATURE
            ).sum(axis=0)
        columns = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang`` and ``score`` (0 to 1) for the full text, of any length.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model is
        empty. Ties are broken by language name. Identical texts get identical predictions.
        """
        return map_texts(
            text, self.identify_texts, "struct<lang: string, score: double>", 1 << 23
        )


def _sample_per_language(
    labelled: DataFrame, max_texts: int, short_text_bytes: int, max_languages: int
) -> DataFrame:
    """Sample up to ``max_texts`` distinct texts per language, with their rank in ``turn``.

    Each language is first downsampled at its own rate so that common languages cause no skew.
    """
    text_hash = F.xxhash64("text")
    counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct(text_hash))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"there are more than max_languages={max_languages} languages")
    rates = F.map_from_arrays(
        F.lit([lang for lang, _ in counts]).cast("array<string>"),
        F.lit([2 * max_texts / count for _, count in counts]).cast("array<double>"),
    )
    sampled_df = labelled.filter(
        F.pmod(text_hash, 1 << 52) < rates[F.col("lang")] * (1 << 52)
    ).distinct()
    window = Window.partitionBy("lang").orderBy(
        F.octet_length("text") > short_text_bytes, text_hash
    )
    return sampled_df.withColumn("turn", F.row_number().over(window)).filter(
        F.col("turn") <= max_texts
    )


def _take_within_budget(
    texts: Iterable[bytes], remaining_bytes: int
) -> Iterator[bytes]:
    for text in texts:
        if len(text) <= remaining_bytes:
            remaining_bytes -= len(text) + 1
            yield text


def build_reference_text(texts: pa.Array, max_bytes: int) -> bytes:
    """Concatenate normalised texts in order, skipping any that do not fit within ``max_bytes``.

    Texts are never truncated. If all are too long, use their distinct words, most frequent first.
    """
    candidates = [text.tobytes() for text in _normalise_texts(texts)]
    if min(map(len, candidates)) > max_bytes:
        word_counts = Counter(word for text in candidates for word in text.split())
        candidates = [word for word, _ in word_counts.most_common()]
    return b" ".join(_take_within_budget(candidates, max_bytes))


def train_language_model(
    docs: DataFrame,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    bytes_per_language: int = BYTES_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train on a bounded, hash-based sample of the texts for each value of ``lang``.

    Each reference text holds at most ``texts_per_language`` complete texts and
    ``bytes_per_language`` bytes; its automaton can be up to 36 times that size. Exceeding
    ``max_languages`` raises an error. Rows with no language or no letters are skipped, duplicates
    count once, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    labelled = (
        docs.select("lang", "text").dropna().filter(F.col("text").rlike(r"\p{L}"))
    )
    short_text_bytes = bytes_per_language // _MIN_DIVERSITY
    sample = _sample_per_language(
        labelled, texts_per_language, short_text_bytes, max_languages
    )

    def build_automaton(rows: pa.Table) -> pa.Table:
        texts = rows.sort_by("turn")["text"].combine_chunks()
        automaton = SuffixAutomaton.of(build_reference_text(texts, bytes_per_language))
        columns = [rows["lang"][:1], [automaton.text_bytes], [automaton.arcs.tobytes()]]
        return pa.table(columns, ["lang", "text_bytes", "arcs"])

    automata = (
        sample.withColumn("text", F.make_valid_utf8("text"))
        .groupBy("lang")
        .applyInArrow(build_automaton, "lang string, text_bytes long, arcs binary")
    )
    return LanguageModel(
        {
            lang: SuffixAutomaton(
                text_bytes, np.frombuffer(arcs, np.int32).reshape(-1, 3)
            )
            for lang, text_bytes, arcs in sorted(automata.collect())
        }
    )

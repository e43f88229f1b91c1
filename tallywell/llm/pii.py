"""PII detection and masking with a semi-Markov conditional random field (CRF).

Any token may start a segment of up to ``MAX_SEGMENT_TOKENS`` tokens. The CRF scores segments using
span-level features, such as shape, checksum and preceding words, and decodes boundaries and kinds
jointly over the whole text. Strict pattern matches (``pii_patterns``) are always kept; the CRF adds
the spans they miss, labelled with its own kinds.

All operations are row-wise: there is no shuffle, duplicate rows get identical results, and empty
input gives empty output. Null or empty text has no spans. Runtime is linear in the text length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.llm import semi_crf
from tallywell.llm.pii_examples import generate_examples
from tallywell.llm.pii_features import (
    CONTEXT_TOKENS,
    MAX_SEGMENT_TOKENS,
    SEPARATOR,
    Tokens,
)
from tallywell.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from tallywell.llm.semi_crf import Segment, SemiMarkovCRF
from tallywell.llm.workers import map_texts, lengths_to_offsets

# Window size for feature extraction, in characters. Does not affect results.
WINDOW_CHARACTERS = 1 << 16

_DEFAULT_EXAMPLE_COUNT = 6000
_EXAMPLES_PER_STEP = 50
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

type Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True, slots=True)
class _LocatedSegment(Segment):
    """A segment with its start and end character offsets."""

    characters: tuple[int, int]


def _joined(texts: Sequence[str]) -> tuple[str, np.ndarray]:
    """Concatenate texts with separators and return the result with each text's start offset."""
    starts = lengths_to_offsets([len(SEPARATOR) + len(text) for text in texts])[
        :-1
    ] + len(SEPARATOR)
    return SEPARATOR.join(["", *texts, ""]), starts


def _sliding_windows(text: str) -> Iterator[tuple[int, int, Tokens, range]]:
    """Yield overlapping windows as (character offset, token offset, tokens, owned token range).

    Every segment starting in the owned range fits in the window along with its full context.
    """
    char_offset = 0
    token_offset = 0
    size = WINDOW_CHARACTERS
    while True:
        window = Tokens(text[char_offset : char_offset + size])
        is_last = char_offset + size >= len(text)
        # The last token may be truncated.
        stride = len(window.starts) - 1 - MAX_SEGMENT_TOKENS - 2 * CONTEXT_TOKENS
        if stride <= 0 and not is_last:
            size *= 2
            continue
        owned_end = len(window.starts) if is_last else stride + CONTEXT_TOKENS
        yield char_offset, token_offset, window, range(CONTEXT_TOKENS, owned_end)
        if is_last:
            return
        char_offset = char_offset + int(window.ends[stride - 1])
        token_offset = token_offset + stride
        size = WINDOW_CHARACTERS


def _build_training_example(
    examples: Sequence[Example], kinds: Sequence[str]
) -> tuple[Tokens, list[Segment]]:
    text, offsets = _joined([text for text, _ in examples])
    tokens, gold = Tokens(text), []
    for offset, (_, spans) in zip(offsets, examples):
        for kind, start, end in sorted(spans, key=lambda span: span.start):
            first_token = np.searchsorted(tokens.ends, offset + start, "right")
            end_token = np.searchsorted(tokens.starts, offset + end)
            if 0 < end_token - first_token <= tokens.reach[first_token] and not (
                gold and first_token < gold[-1].end
            ):
                gold.append(Segment(first_token, end_token, kinds.index(kind)))
    return tokens, gold


def _merge_pattern_spans(text: str, found: Sequence[Span]) -> list[Span]:
    """Return the pattern spans plus any CRF spans they do not fully cover, sorted by start."""
    pattern_spans = find_pattern_spans(text)
    if pattern_spans and found:
        covered = bytearray(len(text))
        for _, start, end in pattern_spans:
            covered[start:end] = b"\1" * (end - start)
        found = [span for span in found if 0 in covered[span.start : span.end]]
    return sorted([*pattern_spans, *found], key=lambda span: span.start)


@dataclass(frozen=True)
class PiiModel:
    """A trained CRF for PII detection, where label ``n`` maps to ``kinds[n]``."""

    kinds: tuple[str, ...]
    field: SemiMarkovCRF

    @classmethod
    def train(cls, examples: Sequence[Example], epochs: int = 3) -> "PiiModel":
        """Train a model on labelled texts, which must include at least one span.

        Spans that are too long, cross a line break or overlap the previous span are ignored.
        """
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        batches = [
            _build_training_example(batch, kinds)
            for batch in batched(examples, _EXAMPLES_PER_STEP)
        ]
        return cls(kinds, semi_crf.train(batches, len(kinds), epochs))

    def _scored_segments(self, text: str) -> Iterator[tuple[_LocatedSegment, int]]:
        for char_offset, token_offset, window, owned_range in _sliding_windows(text):
            starts = char_offset + window.starts
            ends = char_offset + window.ends
            for segment, score in self.field.scored_segments(window):
                if segment.first in owned_range:
                    segment_args = (
                        token_offset + segment.first,
                        token_offset + segment.end,
                        segment.label,
                    )
                    bounds = starts[segment.first], ends[segment.end - 1]
                    yield _LocatedSegment(
                        *segment_args, bounds, opens_line=segment.opens_line
                    ), score

    def _field_spans(self, texts: Sequence[str]) -> list[list[Span]]:
        joined, offsets = _joined(texts)
        spans = [[] for _ in texts]
        for segment in self.field.best_labelling(self._scored_segments(joined)):
            text_idx = np.searchsorted(offsets, segment.characters[0], "right") - 1
            start, end = (
                int(bound - offsets[text_idx]) for bound in segment.characters
            )
            spans[text_idx].append(Span(self.kinds[segment.label], start, end))
        return spans

    def find_all(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's spans sorted by start. On ties, pattern spans come first, in rule order."""
        return list(map(_merge_pattern_spans, texts, self._field_spans(texts)))

    def find(self, text: str) -> list[Span]:
        """Return the PII spans in a single text."""
        return self.find_all([text])[0]

    def find_in_texts(self, texts: pa.Array) -> pa.Array:
        """Return the PII spans of each text as an Arrow array."""
        return pa.array(self.find_all(texts.to_pylist()), _SPANS_TYPE)

    def mask_texts(self, texts: pa.Array) -> pa.Array:
        """Return each text with its PII masked, or null if it contains none."""
        text_list = texts.to_pylist()
        text_spans = zip(text_list, self.find_all(text_list))
        return pa.array(
            [mask_spans(text, spans) if spans else None for text, spans in text_spans],
            "string",
        )


@cache
def default_model() -> PiiModel:
    """Return a model for names, birth dates, addresses, contacts, hosts, accounts, SSNs and secrets.

    The model is trained on synthetic sentences on first use, which takes a few seconds.
    """
    return PiiModel.train(generate_examples(_DEFAULT_EXAMPLE_COUNT))


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with ``[KIND]``, merging overlaps. Spans must be sorted by start."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def pii_spans(text: Column | str, model: PiiModel) -> Column:
    """Return an array column of (kind, start, end) in ``PiiModel.find`` order, with code point offsets."""
    return_type = "array<struct<kind: string, start: long, end: long>>"
    return map_texts(text, model.find_in_texts, return_type)


def is_from_pattern(span: Column) -> Column:
    """Check whether the span's kind is one of the strict pattern kinds."""
    return span["kind"].isin(*PATTERN_KINDS)


def mask_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Mask PII in the ``text`` column, preserving all rows and columns. Null text stays null."""
    masked_text = map_texts("text", model.mask_texts, "string")
    return docs.withColumn("text", F.coalesce(masked_text, "text"))

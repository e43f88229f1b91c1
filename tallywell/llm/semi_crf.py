"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over token sequences.

A labelling is a set of non-overlapping segments of bounded length; all other tokens are outside and
score 0. A segment's score combines span-level features, features of its first, last and
continuation (non-first) tokens, and the transition from an adjacent preceding segment on its line.

Any token may start a segment. Pruning is lossless: a candidate is dropped only if it would score at
most 0 even with the best span features known for its outline (a coarse shape key), in which case
leaving its tokens outside is at least as good. Scores are integers, so this bound is exact.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass, field
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Minimum number of occurrences in the training data for a token feature to get a weight.
_MIN_FEATURE_COUNT = 5

# Softmax-margin cost (Gimpel and Smith, 2010), added to a segment's training score for each outside
# token it covers. This pushes plain text well away from the decision boundary of every label.
_MARGIN = 1.0

# Initial scores per segment and per continuation token. Negative priors keep text that is unlike
# any training example unlabelled.
_SEGMENT_PRIOR, _TOKEN_PRIOR = -8.0, -3.0

_UNITS_PER_NAT = 256
_IMPOSSIBLE_SCORE = -1e4

# One array per feature template, grouped as: first token, continuation token, last token, span.
type Tables = list[list[np.ndarray]]


@dataclass(frozen=True, order=True, slots=True)
class Segment:
    """A labelled token range from ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int
    label: int
    opens_line: bool = field(default=False, compare=False, kw_only=True)


class TokenSequence(Protocol):
    """A token sequence that exposes its features as 64-bit keys, one per feature template.

    ``reach`` holds the maximum length, in tokens, of a segment starting at each token.
    """

    reach: np.ndarray

    def token_features(
        self,
    ) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        """Return each token's features as the first, a continuation and the last token of a segment."""

    def span_features(self, first: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
        """Return the features of the given spans. The first feature must be the outline."""

    def outlines(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return a cheap pruning key. Spans that differ in it must differ in all other span features."""


def _is_line_start(sequence: TokenSequence) -> np.ndarray:
    return np.append(True, sequence.reach[:-1] <= 1) & (sequence.reach > 0)


def _lookup_feature_rows(
    features: Sequence[np.ndarray], vocabs: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Map feature keys to weight rows per template. Unknown keys map to the untrained last row."""
    return [
        pc.index_in(keys, pa.array(vocab)).fill_null(len(vocab)).to_numpy()
        for keys, vocab in zip(features, vocabs, strict=True)
    ]


def _sum_weights(
    rows: Sequence[np.ndarray], weights: Sequence[np.ndarray]
) -> np.ndarray:
    return sum(
        table.take(indices, axis=0)
        for indices, table in zip(rows, weights, strict=True)
    )


def _boundary_scores(
    start_scores: np.ndarray, continuation_scores: np.ndarray, end_scores: np.ndarray
) -> tuple:
    """Return per-token (start, end) scores such that a segment's token score is start[first] + end[last]."""
    prefix_sums = continuation_scores.cumsum(axis=0, dtype=continuation_scores.dtype)
    return start_scores - prefix_sums, end_scores + prefix_sums


@dataclass(frozen=True)
class SemiMarkovCRF:
    """A trained model, holding the known feature ``keys`` and their per-label ``weights``.

    ``transitions`` holds the score for each pair of adjacent labels, which is at most 0.
    ``ceilings`` holds an upper bound on the span feature score for each outline.
    """

    keys: Tables
    weights: Tables
    transitions: np.ndarray
    ceilings: np.ndarray

    def _scores(self, group: int, features: Sequence[np.ndarray]) -> np.ndarray:
        return _sum_weights(
            _lookup_feature_rows(features, self.keys[group]), self.weights[group]
        )

    def scored_segments(
        self, sequence: TokenSequence, prune: bool = True
    ) -> Iterator[tuple[Segment, int]]:
        """Yield (segment, score) pairs in order. ``prune`` skips those that cannot improve a labelling."""
        token_scores = (
            self._scores(group, features)
            for group, features in enumerate(sequence.token_features())
        )
        start_scores, end_scores = _boundary_scores(*token_scores)
        threshold = 0 if prune else int(_IMPOSSIBLE_SCORE) * _UNITS_PER_NAT
        # A label-major layout lets all segments of one length be scored in a few vectorized passes.
        start_by_label = start_scores.T.copy()
        end_by_label = end_scores.T.copy()
        deficits = np.full(
            (sequence.reach.max(initial=0), len(sequence.reach)), 2**31 - 1, np.int32
        )
        for offset, deficit_row in enumerate(deficits):
            num_starts = len(sequence.reach) - offset
            best = (start_by_label[:, :num_starts] + end_by_label[:, offset:]).max(
                axis=0
            )
            np.copyto(
                deficit_row[:num_starts],
                threshold - best,
                where=sequence.reach[:num_starts] > offset,
            )
        first, offset = np.nonzero((deficits < self.ceilings.max()).T)
        (outline_rows,) = _lookup_feature_rows(
            [sequence.outlines(first, first + offset + 1)], self.keys[-1][:1]
        )
        is_candidate = deficits[offset, first] < self.ceilings.take(outline_rows)
        first, end = first[is_candidate], (first + offset + 1)[is_candidate]
        scores = start_scores.take(first, axis=0) + end_scores.take(end - 1, axis=0)
        scores += self._scores(-1, sequence.span_features(first, end))
        is_line_start = _is_line_start(sequence).take(first)
        for idx, label in zip(*np.nonzero(scores > threshold)):
            segment = Segment(
                int(first[idx]),
                int(end[idx]),
                int(label),
                opens_line=is_line_start[idx],
            )
            yield segment, int(scores[idx, label])

    def best_labelling[S: Segment](
        self, candidates: Iterable[tuple[S, int]]
    ) -> list[S]:
        """Return the Viterbi labelling of scored segments, which must be sorted by first token."""
        # A path is (score, last segment, previous path). ``best_path`` is the best path that has
        # already ended; the others are in ``pending``, keyed by end position and last label.
        best_path, pending, transitions = (
            (0, None, None),
            defaultdict(dict),
            self.transitions.tolist(),
        )

        def flush_paths(ends: Iterable[int]) -> tuple:
            finished = (
                path for end in sorted(ends) for path in pending.pop(end).values()
            )
            return max((best_path, *finished), key=itemgetter(0))

        for segment, score in candidates:
            best_path = flush_paths(
                end for end in pending if end < segment.first + segment.opens_line
            )
            adjacent = pending.get(segment.first, {}).items()
            predecessors = (
                (path[0] + transitions[prev_label][segment.label], path)
                for prev_label, path in adjacent
            )
            prev_score, prev_path = max(
                ((best_path[0], best_path), *predecessors), key=itemgetter(0)
            )
            existing = pending[segment.end].get(segment.label)
            if existing is None or prev_score + score > existing[0]:
                pending[segment.end][segment.label] = (
                    prev_score + score,
                    segment,
                    prev_path,
                )
        labelling, (_, segment, prev_path) = [], flush_paths(pending)
        while segment:
            labelling.append(segment)
            _, segment, prev_path = prev_path
        return labelling[::-1]


def _clipped_exp(log_values: np.ndarray) -> np.ndarray:
    """Compute exp with the input clipped to avoid subnormal results, which are much slower."""
    return np.exp(np.maximum(log_values, -60))


def _logsumexp(scores: np.ndarray) -> np.ndarray:
    max_score = scores.max(axis=0)
    return max_score + np.log(_clipped_exp(scores - max_score).sum(axis=0))


def expected_counts(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's marginal probability and each transition's expected count.

    ``scores`` is indexed by first token, length minus 1, line and label. Uses the forward-backward
    algorithm, vectorized across lines.
    """
    num_tokens, max_length, num_lines, num_labels = scores.shape
    # State 0 is outside. State n + 1 is the end of label n going forward, or its start going backward.
    state_transitions = np.pad(transitions, (1, 0))
    offsets = np.arange(max_length)
    log_sums = np.full(
        (4, num_tokens + max_length, num_lines, num_labels + 1),
        _IMPOSSIBLE_SCORE,
        scores.dtype,
    )
    alpha_end, alpha_start, beta_end, beta_start = log_sums
    alpha_end[0, :, 0] = beta_end[num_tokens:] = 0
    for pos in range(num_tokens):
        alpha_start[pos] = _logsumexp(
            alpha_end[pos].T[:, :, None] + state_transitions[:, None]
        )
        lookback = offsets[: pos + 1]
        alpha_end[pos + 1, :, 0] = alpha_start[pos, :, 0]
        alpha_end[pos + 1, :, 1:] = _logsumexp(
            alpha_start[pos - lookback, :, 1:] + scores[pos - lookback, lookback]
        )
    log_z = _logsumexp(alpha_end[num_tokens].T)[:, None]
    marginals = np.empty_like(scores)
    transition_counts = np.zeros_like(state_transitions)
    for pos in reversed(range(num_tokens)):
        suffix_scores = scores[pos] + beta_end[pos + 1 : pos + 1 + max_length, :, 1:]
        marginals[pos] = _clipped_exp(suffix_scores + (alpha_start[pos, :, 1:] - log_z))
        beta_start[pos, :, 0], beta_start[pos, :, 1:] = beta_end[
            pos + 1, :, 0
        ], _logsumexp(suffix_scores)
        edge_scores = beta_start[pos].T[:, :, None] + state_transitions.T[:, None]
        beta_end[pos] = _logsumexp(edge_scores)
        transition_counts += (
            _clipped_exp(edge_scores + (alpha_end[pos] - log_z)).sum(axis=1).T
        )
    return marginals, transition_counts[1:, 1:]


def _segments_to_arrays(segments: Sequence[Segment]) -> np.ndarray:
    return (
        np.array([(seg.first, seg.end, seg.label) for seg in segments], int)
        .reshape(-1, 3)
        .T
    )


class TrainingExample:
    """A sequence's gold segments and the precomputed feature rows of all its tokens and spans."""

    def __init__(self, sequence: TokenSequence, gold: Sequence[Segment], keys: Tables):
        self.first, offset = np.nonzero(
            np.arange(sequence.reach.max()) < sequence.reach[:, None]
        )
        self.last = self.first + offset
        features = (
            *sequence.token_features(),
            sequence.span_features(self.first, self.last + 1),
        )
        self.rows = [
            _lookup_feature_rows(group, vocabs)
            for group, vocabs in zip(features, keys, strict=True)
        ]

        is_line_start = _is_line_start(sequence)
        line_idx = is_line_start.cumsum()[self.first] - 1
        self.cells = (
            self.first - np.flatnonzero(is_line_start)[line_idx],
            offset,
            line_idx,
        )
        first, end, self.labels = _segments_to_arrays(gold)
        self.true_spans = np.searchsorted(self.first, first) + end - first - 1
        is_adjacent = (end[:-1] == first[1:]) & ~is_line_start[first[1:]]
        self.true_steps = self.labels[:-1][is_adjacent], self.labels[1:][is_adjacent]
        is_outside = np.ones(len(sequence.reach), int)
        for segment in gold:
            is_outside[segment.first : segment.end] = 0
        outside_cumsum = np.append(0, is_outside.cumsum())
        self.margins = (
            _MARGIN
            * (outside_cumsum[self.last + 1] - outside_cumsum[self.first])[:, None]
        )

    def excesses(
        self, weights: Tables, transitions: np.ndarray
    ) -> tuple[tuple, np.ndarray]:
        """Return the gradients (expected minus gold counts) for each feature group and the transitions."""
        *token_scores, span_scores = map(_sum_weights, self.rows, weights)
        start_scores, end_scores = _boundary_scores(*token_scores)
        shape = *(np.max(self.cells, axis=1) + 1), len(transitions)
        lattice = np.full(shape, _IMPOSSIBLE_SCORE, span_scores.dtype)
        lattice[self.cells] = (
            start_scores[self.first]
            + end_scores[self.last]
            + span_scores
            + self.margins
        )
        marginals, transition_grad = expected_counts(lattice, transitions)

        span_grad = marginals[self.cells]
        span_grad[self.true_spans, self.labels] -= 1
        np.subtract.at(transition_grad, self.true_steps, 1)
        start_grad, end_grad = (
            _sum_by_row(idx, span_grad, len(start_scores))
            for idx in (self.first, self.last)
        )
        continuation_grad = (
            (start_grad - end_grad).cumsum(axis=0) - start_grad + end_grad
        )
        return (start_grad, continuation_grad, end_grad, span_grad), transition_grad


def _sum_by_row(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.column_stack([np.bincount(rows, column, size) for column in values.T])


def select_feature_keys(
    examples: Sequence[tuple[TokenSequence, Sequence[Segment]]],
) -> Tables:
    """Select the frequent token features and all span features of gold segments."""
    features = []
    for sequence, gold in examples:
        first, end, _ = _segments_to_arrays(gold)
        features.append(
            [*sequence.token_features(), sequence.span_features(first, end)]
        )

    def filter_by_count(min_count: int, keys: Sequence[np.ndarray]) -> np.ndarray:
        distinct, counts = np.unique(np.concatenate(keys), return_counts=True)
        return distinct[counts >= min_count]

    min_counts = (*[_MIN_FEATURE_COUNT] * 3, 1)
    return [
        [filter_by_count(n, keys) for keys in zip(*group)]
        for n, group in zip(min_counts, zip(*features))
    ]


def _score_upper_bounds(
    examples: Sequence[TrainingExample], span_weights: Sequence[np.ndarray]
) -> np.ndarray:
    """Return an upper bound on each outline's span score by summing the maximum weight per template."""
    rows = np.hstack(
        [np.array(example.rows[-1])[:, example.true_spans] for example in examples]
    )
    max_weights = np.zeros((len(span_weights), *span_weights[0].shape), np.int32)
    for max_by_outline, template_rows, table in zip(
        max_weights, rows, span_weights, strict=True
    ):
        np.maximum.at(max_by_outline, rows[0], table[template_rows])
    return max_weights.sum(axis=0).max(axis=1)


def train(
    examples: Sequence[tuple[TokenSequence, Sequence[Segment]]],
    num_labels: int,
    epochs: int,
    learning_rate: float = 1.0,
) -> SemiMarkovCRF:
    """Maximise the likelihood of the gold segments (given in order) with one AdaGrad step per sequence."""
    keys = select_feature_keys(examples)
    weights = [
        [np.zeros((len(vocab) + 1, num_labels), np.float32) for vocab in group]
        for group in keys
    ]
    squared_grads = deepcopy(weights)
    weights[0][0] += _SEGMENT_PRIOR
    weights[1][0] += _TOKEN_PRIOR
    transitions, transition_squared_grads = np.zeros(
        (2, num_labels, num_labels), np.float32
    )

    def apply_adagrad_step(
        table: np.ndarray, accumulator: np.ndarray, gradient: np.ndarray
    ) -> None:
        accumulator += gradient**2
        table -= learning_rate * gradient / np.sqrt(accumulator + 0.1)

    training_examples = [
        TrainingExample(sequence, gold, keys) for sequence, gold in examples
    ]
    for example in training_examples * epochs:
        group_grads, transition_grad = example.excesses(weights, transitions)
        apply_adagrad_step(transitions, transition_squared_grads, transition_grad)
        transitions.clip(max=0, out=transitions)
        for group_grad, *group_tables in zip(
            group_grads, example.rows, weights, squared_grads, strict=True
        ):
            active_idx = np.flatnonzero(np.abs(group_grad) @ np.ones(num_labels) > 1e-6)
            for rows, table, accumulator in zip(*group_tables, strict=True):
                gradient = _sum_by_row(
                    rows[active_idx], group_grad[active_idx], len(table)
                )
                apply_adagrad_step(table[:-1], accumulator[:-1], gradient[:-1])

    def quantize(table: np.ndarray) -> np.ndarray:
        return np.rint(table * _UNITS_PER_NAT).astype(np.int32)

    quantized = [list(map(quantize, group)) for group in weights]
    return SemiMarkovCRF(
        keys,
        quantized,
        quantize(transitions),
        _score_upper_bounds(training_examples, quantized[-1]),
    )

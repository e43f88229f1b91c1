"""Tests of semi-Markov CRF decoding and gradients against brute-force enumeration."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pytest

from tallywell.llm.semi_crf import TrainingExample, Segment, SemiMarkovCRF

NUM_LABELS = 2
SECOND_LINE_START = 5


class TwoLineDocument:
    """Seven-token stub with segments of up to three tokens and one feature per token and span."""

    reach = np.array([3, 3, 3, 2, 1, 2, 1])

    def token_features(self) -> tuple:
        return ([np.arange(7, dtype=np.uint64)],) * 3

    def span_features(self, first: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
        return [self.outlines(first, end)]

    def outlines(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (3 * first + end - first - 1).astype(np.uint64)


FEATURE_KEYS = [[np.arange(count, dtype=np.uint64)] for count in (7, 7, 7, 21)]


def enumerate_segmentations(offset: int = 0) -> Iterator[list[Segment]]:
    yield []
    for first in range(offset, 7):
        for end in range(first + 1, first + TwoLineDocument.reach[first] + 1):
            for rest in enumerate_segmentations(end):
                yield from (
                    [Segment(first, end, label), *rest] for label in range(NUM_LABELS)
                )


def score(segments: list[Segment], weights: list, transitions: np.ndarray) -> float:
    (begin_weights,), (inside_weights,), (end_weights,), (span_weights,) = weights
    label_pairs = (
        (a.label, b.label)
        for a, b in pairwise(segments)
        if a.end == b.first != SECOND_LINE_START
    )
    return sum(transitions[labels] for labels in label_pairs) + sum(
        begin_weights[s.first, s.label]
        + inside_weights[s.first + 1 : s.end, s.label].sum()
        + end_weights[s.end - 1, s.label]
        + span_weights[2 * s.first + s.end - 1, s.label]
        for s in segments
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    weights = [
        [rng.integers(-999, 900, (len(keys) + 1, NUM_LABELS), np.int32)]
        for (keys,) in FEATURE_KEYS
    ]
    transitions = rng.integers(-999, 1, (NUM_LABELS, NUM_LABELS))
    crf = SemiMarkovCRF(FEATURE_KEYS, weights, transitions, weights[-1][0].max(axis=1))
    expected = max(
        enumerate_segmentations(),
        key=lambda segments: score(segments, weights, transitions),
    )
    assert crf.best_labelling(crf.scored_segments(TwoLineDocument())) == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    gold = [Segment(0, 2, 1), Segment(2, 3, 0), Segment(5, 7, 0)]
    weights = [
        [rng.normal(size=(len(keys) + 1, NUM_LABELS))] for (keys,) in FEATURE_KEYS
    ]
    transitions = rng.normal(size=(NUM_LABELS, NUM_LABELS))
    example = TrainingExample(TwoLineDocument(), gold, FEATURE_KEYS)
    weight_grads, transition_grad = example.excesses(weights, transitions)

    def perturbed_loss(param: np.ndarray, delta: np.ndarray) -> float:
        param += delta
        # Tokens 3 and 4 are outside the gold segments; covering them adds a margin of 1 each.
        scores = [
            score(segments, weights, transitions)
            + sum(s.first <= token < s.end for s in segments for token in (3, 4))
            for segments in enumerate_segmentations()
        ]
        loss = np.logaddexp.reduce(scores) - score(gold, weights, transitions)
        param -= delta
        return loss

    param_grads = [
        (param, rows, grad)
        for (param,), (rows,), grad in zip(weights, example.rows, weight_grads)
    ]
    for param, rows, gradient in (
        *param_grads,
        (transitions, slice(None), transition_grad),
    ):
        delta = rng.normal(size=param.shape) * 1e-5
        central_diff = (
            perturbed_loss(param, delta) - perturbed_loss(param, -delta)
        ) / 2
        assert (gradient * delta[rows]).sum() == pytest.approx(central_diff, rel=1e-5)

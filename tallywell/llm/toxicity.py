"""Toxicity classification with bagged subword embeddings and linear softmax (Joulin et al., 2017).

A text is represented by the mean embedding of its words' character n-grams, so an unseen
misspelling shares most of its embeddings with the intended word. Each n-gram is hashed to an
embedding, and the embeddings and softmax layer are trained jointly in NumPy.

A few thousand labels cannot determine two million embeddings, so plain gradient descent would
overfit. Instead, embeddings are trained by mirror descent with the hyperbolic entropy (Ghai, Hazan
and Singer, 2020): those with consistent gradients across many texts grow exponentially, and the
rest stay small.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.llm.rows import null_to_empty
from tallywell.llm.subwords import BUCKET_BITS, SubwordBags
from tallywell.llm.workers import map_texts
from tallywell.workspace import materialize, collect_single_row

TOXICITY_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000
DIMENSIONS = 4

_SLICE_BYTES = 1 << 18

# Train on about this many samples in total, subject to the epoch limits below.
_TRAINING_SAMPLE_BUDGET = 20_000
_FEWEST_EPOCHS, _MOST_EPOCHS = 3, 20
_BATCHES_PER_EPOCH, _SMALLEST_BATCH = 50, 32

_EMBEDDING_RATE = 2.0
_OUTPUT_RATE = 0.02
_BIAS_RATE = 0.15

# An embedding's norm is _UNIT_LENGTH * sinh(r), where r is the norm of its dual vector (its
# accumulated updates), clipped to _FARTHEST_PUSH.
_UNIT_LENGTH, _FARTHEST_PUSH = 0.3, 12.0

# Gradients below this, such as from a single n-gram of a long text, take less than a full step.
_SMALL_GRADIENT = 2e-3

# The loss subtracts this margin from the true class's logit. Samples are weighted by n-gram count,
# up to a cap, because short texts are easily overfitted on incidental n-grams.
MARGIN = 2.0
WEIGHT_PER_SUBWORD, _GREATEST_WEIGHT = 1e-3, 3.0


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _scores(leanings: np.ndarray, bias: np.ndarray, texts: pa.Array) -> pa.Array:
    logits = SubwordBags(texts).means(leanings) * [0, 1] + bias
    return pa.array(_softmax(logits)[:, 1].round(9))


@dataclass(frozen=True)
class ToxicityModel:
    """One embedding per n-gram bucket, and a softmax layer over the clean and toxic classes."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @property
    def towards_toxic(self) -> np.ndarray:
        """The embedding direction that increases toxicity; no other affects the softmax."""
        return (self.output[:, 1] - self.output[:, 0]).astype(self.embeddings.dtype)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic, without truncating it.

        Identical texts get identical scores. Texts that are null, empty or without words have no
        n-grams and are scored by the bias alone. Only each embedding's dot product with
        ``towards_toxic`` is sent to the executors.
        """
        score_fn = partial(
            _scores, self.embeddings @ self.towards_toxic[:, None], self.bias
        )
        return map_texts(text, score_fn, "double", _SLICE_BYTES)

    def gradients(
        self, bags: SubwordBags, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the active buckets and the gradients of their embeddings, the output and bias."""
        hidden = bags.means(self.embeddings)
        one_hot = np.eye(2)[labels]
        errors = _softmax(hidden @ self.output + self.bias - MARGIN * one_hot) - one_hot
        errors *= np.minimum(WEIGHT_PER_SUBWORD * bags.sizes, _GREATEST_WEIGHT)[:, None]
        bucket_errors = np.zeros(len(self.embeddings), self.embeddings.dtype)
        bags.spread(errors[:, 1], bucket_errors)
        active = np.flatnonzero(bucket_errors != 0)
        embedding_grad = np.outer(bucket_errors[active], self.towards_toxic)
        return active, embedding_grad, hidden.T @ errors, errors.sum(axis=0)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def fit(
    batches: Iterable[tuple[pa.Array, np.ndarray]],
    toxic_prior: float,
    dimensions: int = DIMENSIONS,
) -> ToxicityModel:
    """Train all weights with AdaGrad on (texts, labels) batches, holding one batch in memory."""
    embeddings, duals = (
        np.zeros((1 << BUCKET_BITS, dimensions), np.float32) for _ in range(2)
    )
    output = np.random.default_rng(0).normal(size=(dimensions, 2))
    output /= np.linalg.norm(np.diff(output))
    model = ToxicityModel(embeddings, output, np.log([1 - toxic_prior, toxic_prior]))
    embedding_accum = np.full(len(embeddings), _SMALL_GRADIENT**2, np.float32)
    output_accum = np.ones_like(model.output)
    bias_accum = np.ones_like(model.bias)

    for texts, labels in batches:
        active, embedding_grad, output_grad, bias_grad = model.gradients(
            SubwordBags(texts), labels
        )
        embedding_accum[active] = active_accum = embedding_accum.take(
            active
        ) + _squared_norms(embedding_grad)
        steps = embedding_grad * (_EMBEDDING_RATE / np.sqrt(active_accum))[:, None]
        duals[active] = active_duals = duals.take(active, axis=0) - steps
        dual_norms = np.sqrt(_squared_norms(active_duals)).clip(1e-9)
        embedding_norms = _UNIT_LENGTH * np.sinh(dual_norms.clip(max=_FARTHEST_PUSH))
        embeddings[active] = active_duals * (embedding_norms / dual_norms)[:, None]
        output_accum += output_grad**2
        bias_accum += bias_grad**2
        model.output[:] -= _OUTPUT_RATE * output_grad / np.sqrt(output_accum)
        model.bias[:] -= _BIAS_RATE * bias_grad / np.sqrt(bias_accum)
    return model


def _cycle_batches(
    examples: DataFrame, num_rows: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield batches for several epochs, streaming from the executors one partition at a time."""
    epochs = np.clip(
        math.ceil(_TRAINING_SAMPLE_BUDGET / max(num_rows, 1)),
        _FEWEST_EPOCHS,
        _MOST_EPOCHS,
    )
    batch_size = max(math.ceil(num_rows / _BATCHES_PER_EPOCH), _SMALLEST_BATCH)
    for _ in range(epochs):
        for batch in batched(
            examples.toLocalIterator(prefetchPartitions=True), batch_size
        ):
            texts, labels = zip(*batch)
            yield pa.array(texts, pa.large_string()), np.array(labels)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    dimensions: int = DIMENSIONS,
) -> ToxicityModel:
    """Train on the full text of at most ``max_rows`` documents that have a ``toxic`` label.

    Documents are sampled by a hash of their id, and null ids and labels are ignored. Duplicate ids
    are collapsed to one example, which uses the lexicographically greatest text and is toxic if any
    of its labels is positive. With no labels every text scores 0.1; with only clean labels, lower.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg((F.max("toxic").cast("int") > 0).cast("int").alias("toxic"))
        .orderBy(sample_order)
        .limit(max_rows)
    )
    examples = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.make_valid_utf8(null_to_empty(F.max("text"))).alias("text"))
        .orderBy(sample_order)
        .select("text", "toxic")
    )
    num_rows, num_toxic = collect_single_row(
        examples.agg(F.count("*"), F.count_if(F.col("toxic") == 1))
    )
    # Smooth the prior with one 10%-toxic pseudo-observation so the bias is finite without labels.
    return fit(
        _cycle_batches(examples, num_rows),
        (num_toxic + 0.1) / (num_rows + 1),
        dimensions,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns and duplicates.

    Null text is scored as empty text. Empty input gives empty output.
    """
    return docs.filter(model.score("text") < threshold)

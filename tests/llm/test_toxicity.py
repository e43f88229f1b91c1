"""Tests of the toxicity model on unseen documents. The insults are made up for the tests."""

import random
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallywell.llm import jobs, subwords, toxicity
from tallywell.llm.subwords import BUCKET_BITS, MULTIPLIER, SubwordBags
from tallywell.llm.tables import in_fold, read_corpus_table
from tallywell.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    train_toxicity_model,
)
from tests.llm.odd_rows import LONG_TEXT, EDGE_CASE_DOCUMENTS, random_text

INSULTS = ["snargleblat", "grumbuckle", "flarnwiggle"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(insult: str, seed: int) -> str:
    return f"{random_text(15, seed)} {insult} {random_text(15, -seed - 1)}"


@pytest.fixture(scope="module")
def model(documents, table) -> ToxicityModel:
    rng = random.Random(0)
    labels = [(n, int(n % 4 == 0)) for n in range(100, 500)]
    rows = [
        (n, make_toxic_text(rng.choice(INSULTS), n) if toxic else random_text(30, n))
        for n, toxic in labels
    ]
    edge_case_labels = [
        (1, 0),
        (2, 0),
        (4, None),
        (10, 0),
        (13, 0),
        (13, 0),
        (None, 1),
        (9999, 1),
    ]
    return train_toxicity_model(
        documents([*rows, *EDGE_CASE_DOCUMENTS]),
        table(LABEL_SCHEMA, labels + edge_case_labels),
    )


def score_texts(documents, model: ToxicityModel, texts: list) -> list[float]:
    return [
        score
        for (score,) in documents(enumerate(texts))
        .select(model.score("text"))
        .collect()
    ]


def hash_buckets(text: str) -> list[int]:
    buckets = []
    for word in (f" {token} " for token in re.findall(r"[^\W_]+", text.lower())):
        for ngram in (
            word[i : i + n] for n in range(3, 9) for i in range(len(word) - n + 1)
        ):
            hashed = 0
            for character in ngram:
                hashed = (hashed ^ ord(character)) * MULTIPLIER % 2**32
            buckets.append(hashed >> 32 - BUCKET_BITS)
    return buckets


def reference_score(model: ToxicityModel, text: str) -> float:
    vectors = model.embeddings[hash_buckets(text)].astype(float)
    exp_logits = np.exp(
        vectors.sum(axis=0) / max(len(vectors), 1) @ model.output + model.bias
    )
    return exp_logits[1] / exp_logits.sum()


def test_scores_match_softmax_of_mean_ngram_embedding(documents, model):
    texts = [
        "",
        "a",
        "Ünï-ÇØDE 漢字 🌱_x",
        make_toxic_text("grumbuckle", 7),
        "b" * 40_000,
        random_text(9000, 8),
    ]
    expected = [reference_score(model, text) for text in texts]
    assert score_texts(documents, model, texts) == pytest.approx(expected, abs=1e-6)


def test_training_ngrams_have_nonzero_embeddings(model):
    assert model.embeddings[hash_buckets(random_text(30, 101))].all()


@pytest.mark.parametrize("kept_characters", [0, 1000])
def test_gradients_match_finite_differences(kept_characters):
    rng = np.random.default_rng(0)
    texts = ["an oaf an", "", "a loaf"]
    labels = np.array([1, 0, 0])
    weights = [rng.normal(size=shape) for shape in ((1 << BUCKET_BITS, 2), (2, 2), 2)]
    with patch.object(subwords, "_KEPT_CHARACTERS", kept_characters):
        buckets, *gradients = ToxicityModel(*weights).gradients(
            SubwordBags(pa.array(texts)), labels
        )
    assert set(buckets) == set(hash_buckets(" ".join(texts)))

    def perturbed_loss(weight: np.ndarray, index: tuple, delta: float) -> float:
        weight[index] += delta
        probs = np.array(
            [reference_score(ToxicityModel(*weights), text) for text in texts]
        )
        weight[index] -= delta
        odds_of_error = (1 / np.where(labels, probs, 1 - probs) - 1) * np.exp(
            toxicity.MARGIN
        )
        ngram_counts = [len(hash_buckets(text)) or 1 for text in texts]
        return np.log1p(odds_of_error) @ ngram_counts * toxicity.WEIGHT_PER_SUBWORD

    for weight, gradient, rows in zip(
        weights, gradients, (buckets, range(2), range(2))
    ):
        for (row, *column), derivative in np.ndenumerate(gradient):
            index = (rows[row], *column)
            loss_diff = perturbed_loss(weight, index, 1e-5) - perturbed_loss(
                weight, index, -1e-5
            )
            assert derivative == pytest.approx(loss_diff / 2e-5, abs=1e-9)


def test_detects_unseen_misspellings(documents, model):
    misspelt = ["SNARGLEBLATT", "grumbuckel", "flarnwigle!!"]
    assert (
        min(
            score_texts(
                documents, model, [make_toxic_text(f"{w} {w}", 900) for w in misspelt]
            )
        )
        > 0.5
    )
    assert (
        max(
            score_texts(
                documents, model, [random_text(30, seed) for seed in range(900, 950)]
            )
        )
        < TOXICITY_THRESHOLD
    )


def test_learns_many_distinct_insults(documents, table):
    insults = [random_text(3, seed).replace(" ", "") for seed in range(10_000, 10_040)]
    labels = [(n, int(n % 4 == 0)) for n in range(3200)]
    rows = [
        (n, make_toxic_text(insults[n // 4 % 40], n) if toxic else random_text(30, n))
        for n, toxic in labels
    ]
    model = train_toxicity_model(documents(rows), table(LABEL_SCHEMA, labels))
    unseen_texts = [
        make_toxic_text(insult, seed) for seed, insult in enumerate(insults, 5000)
    ]
    assert min(score_texts(documents, model, unseen_texts)) > TOXICITY_THRESHOLD
    assert (
        max(
            score_texts(
                documents, model, [random_text(30, n) for n in range(5000, 5100)]
            )
        )
        < TOXICITY_THRESHOLD
    )


def test_long_text_is_scored_without_truncation(documents, model):
    clean, toxic = score_texts(
        documents, model, [LONG_TEXT, LONG_TEXT + " grumbuckle" * 2000]
    )
    assert clean < TOXICITY_THRESHOLD < toxic


def test_drops_toxic_documents_and_keeps_edge_cases(documents, odd_docs, model):
    docs = documents(
        [*EDGE_CASE_DOCUMENTS, *[(None, make_toxic_text("flarnwiggle", 901))] * 2]
    )
    assert Counter(drop_toxic(docs, model).collect()) == Counter(odd_docs.collect())
    assert len(set(score_texts(documents, model, [None, "", " ?! "]))) == 1
    assert drop_toxic(documents([]), model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(13, 0), (14, 0)]], ids=["no labels", "all clean"]
)
def test_drops_nothing_without_toxic_training_examples(odd_docs, table, labels):
    model = train_toxicity_model(odd_docs, table(LABEL_SCHEMA, labels))
    assert drop_toxic(odd_docs, model).count() == len(EDGE_CASE_DOCUMENTS)


def test_held_out_accuracy_on_the_corpus(spark, test_data):
    scored = jobs.toxicity_scores(spark, str(test_data / "sf0.1")).toPandas()
    assert scored.score.between(0, 1).all()
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(test_data / "sf0.1/labels.parquet")
    )
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flipped = F.when(in_fold(2, 4), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read_corpus_table(spark, sample_dir, "labels").withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        jobs.toxicity_scores(spark, path) for path in (sample_dir, str(tmp_path))
    )
    assert sorted(before.collect()) == sorted(after.collect())

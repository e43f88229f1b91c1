"""Test cross-parsing against naive substring search, and language detection on held-out rows."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallywell.llm import jobs
from tallywell.llm.language import (
    LANE_BYTES,
    LanguageModel,
    build_reference_text,
    train_language_model,
)
from tallywell.llm.suffix_automaton import PADDING, SuffixAutomaton
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, random_text

# Synthetic languages, each defined by its alphabet.
ALPHABETS = {"front": "abcdefgh", "back": "efghijkl", "greek": "αβγδεζηθ"}
LABELLED_SCHEMA = "lang string, text string"


def count_phrases(text: str, reference: str) -> int:
    count = 0
    while text:
        match_length = next(
            (n for n in range(len(text)) if text[: n + 1] not in reference), len(text)
        )
        text, count = text[max(match_length, 1) :], count + 1
    return count


@given(st.text("abc", max_size=60), st.text("abcd", min_size=1, max_size=40))
def test_phrase_count_matches_greedy_longest_match(reference, text):
    lane = np.array([*text.encode(), PADDING, PADDING], np.uint8)[:, None]
    automaton = SuffixAutomaton.of(reference.encode())
    assert automaton.count_phrases(lane, np.array([False])).tolist() == [
        count_phrases(text, reference)
    ]
    assert len(automaton.arcs) <= 3 * len(reference)


def test_code_lengths_and_predictions_are_exact_across_lanes():
    # For the repetitive texts, parses that start at different offsets never converge.
    references = {
        "a": "a" * 7 + "ab" * 150,
        "b": random_text(300, 1, "abcd"),
        "c": random_text(900, 2, "abcd"),
    }
    texts = [
        random_text(900, 3, "abcd"),
        "a" * 5 * LANE_BYTES,
        "ab" * 2000,
        references["c"],
        "z" * 1025,
        "b",
    ]
    model = LanguageModel(
        {lang: SuffixAutomaton.of(ref.encode()) for lang, ref in references.items()}
    )
    expected_bits = [
        [count_phrases(t, ref) * np.log2(len(ref) + 256) for t in texts]
        for ref in references.values()
    ]
    assert model.code_lengths(pa.array(texts)).tolist() == expected_bits
    predictions = model.identify_texts(pa.array(texts)).field("lang").to_pylist()
    assert predictions == ["abc"[best] for best in np.argmin(expected_bits, axis=0)]


def test_reference_text_contains_only_complete_texts():
    assert (
        build_reference_text(pa.array(["One", "far too long", "two", "three"]), 8)
        == b"one two"
    )
    assert (
        build_reference_text(pa.array(["rare word at the end the end the"]), 8)
        == b"the end"
    )


@pytest.fixture(scope="module")
def model(table) -> LanguageModel:
    doc_counts = {"front": 2000, "back": 5, "greek": 1}
    rows = [
        (lang, random_text(60, n, ALPHABETS[lang]))
        for lang in doc_counts
        for n in range(doc_counts[lang])
    ]
    edge_case_rows = [
        (None, "unlabelled"),
        ("mute", None),
        ("mute", "123"),
        *[rows[-1]] * 50,
    ]
    conflicting_cols = dict.fromkeys(["turn", "arcs", "count"], F.lit(0))
    return train_language_model(
        table(LABELLED_SCHEMA, rows + edge_case_rows).withColumns(conflicting_cols)
    )


def identify_languages(documents, model: LanguageModel, texts: list) -> list[tuple]:
    return [
        prediction
        for (prediction,) in documents(enumerate(texts))
        .select(model.identify("text"))
        .collect()
    ]


def test_identifies_rare_languages_despite_class_imbalance(documents, model):
    assert model.automata.keys() == ALPHABETS.keys()
    predictions = identify_languages(
        documents,
        model,
        [random_text(40, 5000, alphabet).upper() for alphabet in ALPHABETS.values()],
    )
    assert [prediction.lang for prediction in predictions] == list(ALPHABETS)
    assert min(prediction.score for prediction in predictions) > 0.9


def test_long_text_is_scored_without_truncation(documents, model):
    text = f"{random_text(3000, 1, ALPHABETS['front'])} {random_text(30_000, 2, ALPHABETS['back'])}"
    assert identify_languages(documents, model, [text]) == [("back", 1.0)]


def test_handles_edge_case_documents(documents, model):
    assert (
        identify_languages(documents, model, [None, "", "12 ?! 🌱"])
        == [("und", 0.0)] * 3
    )
    texts = [text for _, text in EDGE_CASE_DOCUMENTS[3:]]
    predictions = identify_languages(documents, model, texts)
    assert all(
        prediction.lang in ALPHABETS and 0 < prediction.score <= 1
        for prediction in predictions
    )
    assert identify_languages(documents, model, texts[::-1]) == predictions[::-1]
    assert identify_languages(documents, model, []) == []


def test_ties_are_broken_alphabetically(table, documents):
    tied_model = train_language_model(
        table(LABELLED_SCHEMA, [("b", "xy"), ("a", "yx")])
    )
    assert identify_languages(documents, tied_model, ["x"]) == [("a", 0.5)]


def test_empty_training_set_predicts_undetermined(table, documents):
    assert identify_languages(
        documents, train_language_model(table(LABELLED_SCHEMA, [])), ["word"]
    ) == [("und", 0.0)]


def test_exceeding_max_languages_raises_instead_of_truncating(table):
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(
            table(LABELLED_SCHEMA, [("a", "x"), ("b", "y")]), max_languages=1
        )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions = jobs.document_languages(spark, sample_dir).toPandas()
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{sample_dir}/documents.parquet")
    )
    assert len(held_out) > 150 and (held_out.lang_pred == held_out.lang).mean() >= 0.98

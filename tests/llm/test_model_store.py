"""Test that a reloaded model predicts exactly like the original. All texts are synthetic."""

from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tallywell.llm import model_store, pii, toxicity
from tallywell.llm.language import LanguageModel
from tallywell.llm.model_store import load_model, save_model, load_or_train_model
from tallywell.llm.suffix_automaton import SuffixAutomaton


def languages(**specimens: bytes) -> LanguageModel:
    return LanguageModel(
        {lang: SuffixAutomaton.of(text) for lang, text in specimens.items()}
    )


def test_toxicity_model_weights_round_trip(spark, tmp_path):
    trained = toxicity.fit(
        [(pa.array(["grumbuckle you", "good day"]), np.array([1, 0]))], 0.5
    )
    save_model(spark, trained, str(tmp_path))
    loaded = load_model(spark, str(tmp_path), toxicity.ToxicityModel)
    assert trained.embeddings.any()
    for name, weights in vars(trained).items():
        np.testing.assert_array_equal(getattr(loaded, name), weights, strict=True)


def test_loaded_pii_model_finds_same_spans(spark, tmp_path):
    texts = [
        "Contact Maria Gonzalez today.",
        "password: correcthorsebattery",
        "",
        "no data",
    ]
    save_model(spark, pii.default_model(), str(tmp_path))
    spans = load_model(spark, str(tmp_path), pii.PiiModel).find_all(texts)
    assert spans == pii.default_model().find_all(texts) and all(spans[:2])


def test_loads_latest_complete_version_without_retraining(spark, tmp_path):
    path = f"{tmp_path}/language"
    latest = languages(zz="ünï ünï".encode(), aa=b"the cat", no=b"")
    assert (
        load_or_train_model(spark, str(tmp_path), LanguageModel, languages).automata
        == {}
    )
    save_model(spark, latest, path)
    Path(path, "table_version=000000003").mkdir()
    loaded = load_or_train_model(spark, str(tmp_path), LanguageModel, pytest.fail)
    texts = pa.array(["the cat", "ünï", "12"])
    assert list(loaded.automata) == ["zz", "aa", "no"]
    assert loaded.identify_texts(texts) == latest.identify_texts(texts)


def test_load_raises_on_missing_model_wrong_type_or_format_mismatch(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path), LanguageModel)
    save_model(spark, languages(en=b"text"), str(tmp_path))
    with pytest.raises(ValueError, match="not a PiiModel"):
        load_model(spark, str(tmp_path), pii.PiiModel)
    with patch.object(model_store, "FORMAT", 0), pytest.raises(
        ValueError, match="train it again"
    ):
        load_model(spark, str(tmp_path), LanguageModel)

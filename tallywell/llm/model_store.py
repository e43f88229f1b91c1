"""Persist trained models so that later runs and other corpora are scored with identical weights.

A model is stored as a Parquet table of its arrays. It can therefore live on any file system Spark
supports, a new version is visible only once fully written, and loading never executes stored code.
"""

import json
from collections.abc import Callable
from dataclasses import fields, is_dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tallywell.llm.language import LanguageModel
from tallywell.llm.pii import PiiModel
from tallywell.llm.semi_crf import SemiMarkovCRF
from tallywell.llm.suffix_automaton import SuffixAutomaton
from tallywell.llm.toxicity import ToxicityModel
from tallywell.sources.results import latest_version, read_result, save_result

# Increment whenever features or hashes change, since older weights would produce wrong scores.
FORMAT = 1

_CHUNK_BYTES = 1 << 18
_CLASSES = {
    cls.__name__: cls
    for cls in (LanguageModel, PiiModel, SemiMarkovCRF, SuffixAutomaton, ToxicityModel)
}

type Model = LanguageModel | PiiModel | ToxicityModel


def _serialize(value: object, blobs: list[bytes]) -> object:
    """Convert a value to a JSON-serializable form, appending its array bytes to ``blobs``."""
    if isinstance(value, np.ndarray):
        blobs.append(value.tobytes())
        return {"blob": len(blobs) - 1, "dtype": value.dtype.str, "shape": value.shape}
    if is_dataclass(value):
        attrs = {
            f.name: _serialize(getattr(value, f.name), blobs) for f in fields(value)
        }
        return {"class": type(value).__name__, "fields": attrs}
    if isinstance(value, dict):
        return {"dict": [[key, _serialize(item, blobs)] for key, item in value.items()]}
    if isinstance(value, (list, tuple)):
        return {type(value).__name__: [_serialize(item, blobs) for item in value]}
    return value


def _deserialize(serialized: object, blobs: list[bytes]) -> object:
    match serialized:
        case {"blob": blob_index, "dtype": dtype, "shape": shape}:
            return np.frombuffer(blobs[blob_index], dtype).reshape(shape)
        case {"class": name, "fields": attrs}:
            return _CLASSES[name](
                **{key: _deserialize(item, blobs) for key, item in attrs.items()}
            )
        case {"dict": entries}:
            return {key: _deserialize(item, blobs) for key, item in entries}
        case {"list": entries}:
            return [_deserialize(item, blobs) for item in entries]
        case {"tuple": entries}:
            return tuple(_deserialize(item, blobs) for item in entries)
    return serialized


def save_model(spark: SparkSession, model: Model, path: str) -> str:
    """Save the model as a new version of the table at ``path`` and return the version's directory.

    Each array is stored as a numbered blob, split into chunks. The last blob is the JSON metadata.
    """
    blobs = []
    serialized = _serialize(model, blobs)
    blobs.append(json.dumps({"format": FORMAT, "model": serialized}).encode())
    chunks = [
        {"blob": blob_index, "start": start, "data": blob[start : start + _CHUNK_BYTES]}
        for blob_index, blob in enumerate(blobs)
        for start in range(0, max(len(blob), 1), _CHUNK_BYTES)
    ]
    return save_result(spark.createDataFrame(pa.Table.from_pylist(chunks)), path)


def load_model[M: Model](spark: SparkSession, path: str, kind: type[M]) -> M:
    """Load the latest complete model at ``path``. Raise ValueError on a type or format mismatch."""
    chunks = read_result(spark, path).toArrow().sort_by("start")
    by_blob = chunks.group_by("blob", use_threads=False).aggregate([("data", "list")])
    *blobs, metadata_json = map(
        b"".join, by_blob.sort_by("blob")["data_list"].to_pylist()
    )
    metadata = json.loads(metadata_json)
    if metadata["format"] != FORMAT:
        raise ValueError(
            f"{path} has format {metadata['format']}, not {FORMAT}; train it again"
        )
    if metadata["model"]["class"] != kind.__name__:
        raise ValueError(
            f"{path} holds a {metadata['model']['class']}, not a {kind.__name__}"
        )
    return _deserialize(metadata["model"], blobs)


def load_or_train_model[M: Model](
    spark: SparkSession, models_dir: str | None, kind: type[M], train: Callable[[], M]
) -> M:
    """Load the model of type ``kind`` from ``models_dir``, training and saving it first if missing.

    If ``models_dir`` is None, the model is trained but not saved.
    """
    if models_dir is None:
        return train()
    path = f"{models_dir}/{kind.__name__.removesuffix('Model').lower()}"
    if latest_version(spark, path) is None:
        save_model(spark, train(), path)
    return load_model(spark, path, kind)

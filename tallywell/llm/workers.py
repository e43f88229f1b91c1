"""Utilities for running NumPy and Arrow code on executors in size-bounded batches."""

import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallywell.llm.rows import null_to_empty

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_PREFIX = f"{_PACKAGE_DIR.name}-code-"
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors, unless the session already has it as an archive."""
    context = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        _ARCHIVE_PREFIX in file for file in context.listFiles
    ):
        return
    archive = Path(
        SparkFiles.getRootDirectory(), f"{_ARCHIVE_PREFIX}{uuid.uuid4().hex}.zip"
    )
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    context.addPyFile(str(archive))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Each batch is copied several times off-heap, and neither the JVM nor Python releases that memory.
    Jobs call this at startup; operators do not modify the session configuration.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their start offsets plus the total length."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(n)`` for each run length n."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield slices of whole texts totalling at most ``max_bytes``; a longer text is yielded alone."""
    _, offsets = bytes_and_offsets(texts)
    start = 0
    while start < len(texts):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = max(max_end, start + 1)
        yield texts[start:end]
        start = end


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = 1 << 22,
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF, returning one value per text.

    Nulls are passed as empty strings and invalid UTF-8 bytes as U+FFFD. ``func`` is broadcast,
    so its size must be bounded, and anything it caches is reused across tasks.
    """
    spark = SparkSession.active()
    ship_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in slices(texts, slice_bytes):
                yield broadcast_func.value(text_slice)
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, result_type)(
        F.make_valid_utf8(null_to_empty(text))
    )

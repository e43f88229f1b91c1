"""Pack documents into training sequences with minimal padding and no unnecessary splits.

Pieces are never shuffled. Each of a bounded number of tasks reports a histogram of piece lengths.
A plan is built from the combined histogram and broadcast back. The n-th piece of a given length
takes the n-th slot of that length, with each partition continuing where the previous one ended.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallywell.llm.packing_plan import Layout, plan_sequences
from tallywell.llm.rows import wrap_rows, unwrap_rows
from tallywell.llm.words import WordCache, split_ids_by_word, join_words
from tallywell.llm.workers import (
    split_bytes,
    map_texts,
    lengths_to_offsets,
    positions_in_runs,
    ship_package,
)
from tallywell.workspace import materialize

CAPACITY = 2048

# Each task adds 8 bytes per possible length to the broadcast plan: at most 134 MB at these values.
MAX_TASKS = 8192

_ID_DTYPE = np.dtype("<u4")
_WORDS_PER_CHUNK = 32
_CHUNKS_PER_CALL = 8
_PIECES_TYPE = "array<struct<piece: int, start: long, length: long, ids: binary>>"
_POSITION_COLUMNS = ("sequence_id", "offset")


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` file.

    Special tokens are encoded as plain text.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if (
            config["normalizer"]
            or not required.items() <= {"use_regex": True, **pre_tokenizer}.items()
        ):
            raise ValueError(
                f"{path} is not a byte-level tokenizer that keeps its text unchanged"
            )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int32)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        token_ids = []
        for chunks in batched(join_words(words, _WORDS_PER_CHUNK), _CHUNKS_PER_CALL):
            (encoded,) = self._tokenizer.encode_batch_fast(
                [chunks], is_pretokenized=True, add_special_tokens=False
            )
            token_ids += encoded.ids
        return split_ids_by_word(token_ids, self._token_bytes, words)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return self._cache.encode_texts(texts)


def _tokenize_and_split(
    tokenizer: ByteLevelTokenizer, capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    encoded = tokenizer.encode_texts(texts)
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(_ID_DTYPE)
    doc_lengths = np.diff(offsets) + 1
    num_pieces = -(-doc_lengths // capacity)
    piece_index = positions_in_runs(num_pieces)
    end = (
        np.repeat(doc_lengths - (num_pieces - 1) * capacity, num_pieces)
        + piece_index * capacity
    )
    start = np.maximum(end - capacity, 0)
    fields = {
        "piece": piece_index.astype(np.int32),
        "start": start,
        "length": end - start,
        "ids": split_bytes(
            ids, lengths_to_offsets(end - start) * _ID_DTYPE.itemsize
        ).cast(pa.binary()),
    }
    pieces = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(num_pieces).astype(np.int32), pieces
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    end_id: int,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Tokenize and split documents, returning one row per piece.

    The columns are doc_id, piece, start, length and ids (little-endian uint32).

    Each document is its token ids followed by ``end_id``, so a null or empty text produces one
    piece of length 1. Only documents longer than ``capacity`` are split: the first piece may be
    shorter and the rest are full. Each row is split independently, including duplicates and rows
    with a null id. No other columns are read, and empty input produces no pieces.
    """
    pieces = map_texts(
        "text", partial(_tokenize_and_split, tokenizer, capacity, end_id), _PIECES_TYPE
    )
    # With a plain ``inline``, Spark would infer a filter that tokenizes every text a second time.
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.inline_outer("pieces")
    )


@dataclass(frozen=True)
class _Places:
    """An index of a plan's slots, numbered from 0 in length order, with one entry per layout run.

    Layouts split only when a length is exhausted, so the size of these arrays is bounded by the
    capacity regardless of data volume.
    """

    first_number: np.ndarray
    length: np.ndarray
    first_sequence: np.ndarray
    first_offset: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(cls, layouts: list[Layout]) -> "_Places":
        runs, sequence_id = [], 0
        for layout in layouts:
            offset = 0
            for length, copies in layout.runs:
                runs.append(
                    (length, sequence_id, offset, copies, layout.count * copies)
                )
                offset += length * copies
            sequence_id += layout.count
        *columns, slot_counts = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        return cls(lengths_to_offsets(slot_counts)[:-1], *columns)

    def positions(self, slot_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and offset of each slot."""
        run = np.searchsorted(self.first_number, slot_ids, "right") - 1
        sequence, copy = np.divmod(slot_ids - self.first_number[run], self.copies[run])
        return (
            self.first_sequence[run] + sequence,
            self.first_offset[run] + copy * self.length[run],
        )


def _length_histograms(rows: DataFrame, capacity: int) -> np.ndarray:
    """Count pieces by partition and length. Null or out-of-range lengths count as length 0."""

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            counts += np.bincount(batch["length"].to_numpy(), minlength=len(counts))
            partition_id = batch["part"][:1]
        if counts.any():
            yield pa.record_batch({"part": partition_id, "counts": [counts.tobytes()]})

    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    lengths = rows.select("part", length.alias("length"))
    partition_counts = dict(
        lengths.mapInArrow(count_lengths, "part int, counts binary").collect()
    )
    histograms = np.zeros(
        (max(partition_counts, default=0) + 1, capacity + 1), np.int64
    )
    for partition_id, counts in partition_counts.items():
        histograms[partition_id] = np.frombuffer(counts, np.int64)
    return histograms


def _assign_positions(
    batches: Iterator[pa.RecordBatch], slots: _Places, first_slot_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Assign positions to a partition's rows, starting at ``first_slot_ids`` for each length."""
    assigned = np.zeros(len(first_slot_ids), np.int64)
    for batch in batches:
        lengths = batch["length"].to_numpy()
        partition_ids = batch["part"].to_numpy()
        counts = np.bincount(lengths, minlength=len(assigned))
        slot_ids = first_slot_ids[lengths, partition_ids] + assigned[lengths]
        slot_ids[np.argsort(lengths, kind="stable")] += positions_in_runs(counts)
        assigned += counts
        yield pa.record_batch(
            [batch["row"], *slots.positions(slot_ids)], ["row", *_POSITION_COLUMNS]
        )


def pack(
    pieces: DataFrame, capacity: int = CAPACITY, max_tasks: int = MAX_TASKS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to rows that have a ``length``.

    Lengths must be from 1 to ``capacity``. Every row gets its own slot, including duplicates. Other
    columns are preserved, but existing columns with those two names are replaced. Empty input
    produces empty output.

    Rows stream through their input partition unsorted, so a frequent length causes no skew.
    Partitions are coalesced to ``max_tasks`` without a shuffle. They are materialized first so that
    a retried task sees the same rows in the same order.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    helper_cols = {
        "length": F.col("length").cast("long"),
        "part": F.spark_partition_id(),
    }
    rows = materialize(wrap_rows(pieces.coalesce(max_tasks), **helper_cols))
    histograms = _length_histograms(rows, capacity)
    length_counts = {
        length: n for length, n in enumerate(histograms.sum(axis=0).tolist()) if n
    }
    slots = _Places.of(plan_sequences(length_counts, capacity))
    first_slot_ids = lengths_to_offsets(histograms.T.ravel())[:-1].reshape(
        capacity + 1, -1
    )
    plan_bc = spark.sparkContext.broadcast((slots, first_slot_ids))

    schema = rows.select(
        "row", *(F.lit(None).cast("long").alias(n) for n in _POSITION_COLUMNS)
    ).schema
    packed = rows.mapInArrow(
        lambda batches: _assign_positions(batches, *plan_bc.value), schema
    )
    return unwrap_rows(packed, *_POSITION_COLUMNS)


def sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: sequence_id, ids and piece offsets."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )

"""Pack documents into sequences in a single pass, with a fixed number of windows open at a time.

This is bounded-space best-fit bin packing that closes the fullest bin (Csirik and Johnson, 2001).
Each task packs its own documents as it tokenizes them, so tokens are not shuffled and memory does
not grow with the input. Only the windows still open at the end are shuffled. They are merged
across small groups of tasks, leaving at most one underfilled sequence per group.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallywell.llm.packing import ByteLevelTokenizer
from tallywell.llm.rows import null_to_empty
from tallywell.llm.workers import ship_package, slices
from tallywell.workspace import materialize

# Number of tasks whose leftover open windows are merged as one group.
TASKS_PER_MERGE = 8

_ID_BYTES = 4
_SLICE_BYTES = 1 << 22

# Sequence id layout, high to low bits: partition (or merge group) id, merge flag, local counter.
_TASK_SHIFT = 33
_MERGED = 1 << 32

_PLACED = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "is_open": pa.bool_(),
    }
)
_ROOM = attrgetter("room")


@dataclass(frozen=True)
class WindowSpec:
    """Packing settings: the sequence ``capacity`` and the number of ``open_windows`` per task.

    A window that must close with more than ``max_padding`` free positions is first filled with a
    prefix of the piece that did not fit. A ``max_padding`` of 0 therefore leaves no padding, while
    one equal to ``capacity`` never splits a document that fits in a sequence.
    """

    capacity: int = 1024
    open_windows: int = 64
    max_padding: int = 8

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(f"no document can be packed with {self}")


class Piece(NamedTuple):
    """A contiguous span of one document's token ids, encoded as little-endian uint32."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // _ID_BYTES

    def part(self, first: int, end: int) -> "Piece":
        """Return the slice of tokens from ``first`` (inclusive) to ``end`` (exclusive)."""
        ids = self.ids[first * _ID_BYTES : end * _ID_BYTES]
        return Piece(self.doc_id, self.start + first, self.doc_tokens, ids)


@dataclass
class Window:
    """A sequence that is being filled with pieces."""

    sequence_id: int
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        """Append a piece and reduce the remaining capacity."""
        self.pieces.append(piece)
        self.room -= piece.length


class Packer:
    """An online best-fit packer that yields each window as it closes."""

    def __init__(self, spec: WindowSpec, first_id: int = 0):
        self._spec = spec
        self._limit = spec.open_windows
        self._ids = count(first_id)
        self.open: list[Window] = []

    def place(self, document: Piece) -> Iterator[Window]:
        """Pack a document of any length. Each full-capacity chunk gets its own window."""
        for start in range(0, document.length, self._spec.capacity):
            yield from self._place(document.part(start, start + self._spec.capacity))

    def _place(self, piece: Piece) -> Iterator[Window]:
        may_evict = len(self.open) >= self._limit and piece.length < self._spec.capacity
        if may_evict and piece.length > self.open[-1].room:
            fullest = self.open.pop(0)
            if (remaining := fullest.room) > self._spec.max_padding:
                fullest.add(piece.part(0, remaining))
                piece = piece.part(remaining, piece.length)
            yield fullest
        best_fit = bisect_left(self.open, piece.length, key=_ROOM)
        fits = best_fit < len(self.open)
        window = (
            self.open.pop(best_fit)
            if fits
            else Window(next(self._ids), self._spec.capacity)
        )
        window.add(piece)
        if window.room:
            insort(self.open, window, key=_ROOM)
        else:
            yield window

    def drain(self) -> Iterator[Window]:
        """Close all windows, repacking the emptiest into the others until at most one remains."""
        while len(self.open) > 1:
            emptiest = self.open.pop()
            self._limit = len(self.open)
            for piece in emptiest.pieces:
                yield from self._place(piece)
        while self.open:
            yield self.open.pop()


def _to_record_batch(
    windows: Iterable[Window], is_open: bool = False
) -> pa.RecordBatch:
    rows = []
    for window in windows:
        offset = 0
        for piece in window.pieces:
            rows.append((*piece, piece.length, window.sequence_id, offset, is_open))
            offset += piece.length
    return pa.record_batch(list(zip(*rows)) or [()] * len(_PLACED), _PLACED)


def _tokenize_batch(
    batch: pa.RecordBatch, tokenizer: ByteLevelTokenizer, end_id: int
) -> Iterator[list[Piece]]:
    """Tokenize the batch in slices of bounded size and yield the documents of each slice."""
    doc_ids = iter(batch["doc_id"].to_pylist())
    eos = end_id.to_bytes(_ID_BYTES, "little")
    for texts in slices(batch["text"], _SLICE_BYTES):
        encoded = tokenizer.encode_texts(texts)
        id_arrays = np.split(
            encoded.values.to_numpy().astype("<u4"), encoded.offsets.to_numpy()[1:-1]
        )
        yield [
            Piece(next(doc_ids), 0, len(ids) + 1, ids.tobytes() + eos)
            for ids in id_arrays
        ]
        pa.default_memory_pool().release_unused()


def _repack_leftovers(leftovers: DataFrame, spec: WindowSpec) -> DataFrame:
    """Repack the pieces of open windows, longest first, in groups of bounded size."""

    def repack_group(key: tuple, rows: pa.Table) -> pa.Table:
        packer = Packer(spec, key[0].as_py() << _TASK_SHIFT | _MERGED)
        order = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        pieces = [
            Piece(**row)
            for row in rows.sort_by(order).select(Piece._fields).to_pylist()
        ]
        closed = [window for piece in pieces for window in packer.place(piece)]
        return pa.table(_to_record_batch([*closed, *packer.drain()]))

    group_key = F.floor(F.shiftright("sequence_id", _TASK_SHIFT) / TASKS_PER_MERGE)
    return leftovers.groupBy(group_key).applyInArrow(
        repack_group, from_arrow_schema(_PLACED)
    )


def pack_online(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    end_id: int,
    spec: WindowSpec = WindowSpec(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece.

    The columns are doc_id, start, doc_tokens, ids, length, sequence_id and offset.

    Each document is its token ids followed by ``end_id``, and every token is in exactly one piece.
    Offsets are contiguous from 0; sequence ids are unique but not consecutive. Every sequence is
    within ``max_padding`` of capacity, except at most one per merge group. Which documents share a
    sequence depends on input order and partitioning, and is fixed once this function returns.

    Texts may be of any length, and a null or empty text produces one piece of length 1. Each row is
    packed as a separate document, including duplicates and rows with a null id. No other columns
    are read, and empty input produces no pieces.
    """
    ship_package(docs.sparkSession)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(spec, TaskContext.get().partitionId() << _TASK_SHIFT)
        for batch in batches:
            for documents in _tokenize_batch(batch, tokenizer_bc.value, end_id):
                yield _to_record_batch(
                    window for doc in documents for window in packer.place(doc)
                )
        yield _to_record_batch(packer.open, is_open=True)

    text = F.make_valid_utf8(null_to_empty("text")).alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text)
    packed = materialize(texts.mapInArrow(pack_partition, from_arrow_schema(_PLACED)))
    repacked = _repack_leftovers(packed.where("is_open"), spec)
    return packed.where("NOT is_open").unionByName(repacked).drop("is_open")


def padded_length(tokens: Column, capacity: int) -> Column:
    """Return a sequence's padded length: ``tokens`` if a power of two, otherwise ``capacity``."""
    return F.when(F.bit_count(tokens) == 1, tokens).otherwise(capacity)


def padding_report(packed: DataFrame, capacity: int) -> DataFrame:
    """Return a single row with the total number of ``sequences``, ``tokens`` and ``padding``."""
    token_counts = packed.groupBy("sequence_id").agg(F.sum("length").alias("tokens"))
    padding = padded_length(F.col("tokens"), capacity) - F.col("tokens")
    return token_counts.agg(
        F.count("*").alias("sequences"),
        F.zeroifnull(F.sum("tokens")).alias("tokens"),
        F.zeroifnull(F.sum(padding)).alias("padding"),
    )

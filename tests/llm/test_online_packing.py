"""Test that online packing limits open windows, preserves all tokens and keeps padding low."""

import zlib
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywell.llm import jobs, online_packing, packing
from tallywell.llm.online_packing import (
    Packer,
    Piece,
    WindowSpec,
    pack_online,
    padding_report,
)
from tallywell.llm.vocabularies import load_packing_tokenizer
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS


def make_piece(doc_id: int, length: int) -> Piece:
    return Piece(doc_id, 0, length, np.arange(length, dtype="<u4").tobytes())


def piece_lengths(windows) -> list[list[int]]:
    return [[piece.length for piece in window.pieces] for window in windows]


def sequence_token_counts(rows) -> list[int]:
    """Assert that each sequence is contiguous and return the token counts in ascending order."""
    token_counts = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id] and row.length > 0
        token_counts[row.sequence_id] += row.length
    return sorted(token_counts.values())


def test_selects_best_fit_window_and_closes_fullest():
    packer = Packer(WindowSpec(capacity=10, open_windows=2, max_padding=1))
    closed = [
        piece_lengths(packer.place(make_piece(n, size)))
        for n, size in enumerate([6, 7, 2, 8, 25])
    ]
    # The 2-token piece is packed with the 7, and that window closes to make room for the 8.
    # Part of the 25-token piece's remainder then fills the window holding the 8.
    assert closed == [[], [], [], [[7, 2]], [[10], [10], [8, 2]]]
    assert piece_lengths(packer.open) == [[6, 3]]


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(st.integers(1, 40), max_size=60), st.integers(1, 6), st.integers(0, 16))
def test_packing_is_lossless_with_bounded_open_windows(
    sizes, open_windows, max_padding
):
    packer, closed = Packer(WindowSpec(16, open_windows, max_padding)), []
    for doc_id, size in enumerate(sizes):
        closed += packer.place(make_piece(doc_id, size))
        assert len(packer.open) <= open_windows
    closed += packer.drain()

    assert len({window.sequence_id for window in closed}) == len(closed)
    assert all(
        16 - max_padding <= sum(lengths) <= 16 for lengths in piece_lengths(closed[:-1])
    )
    pieces = sorted(piece for window in closed for piece in window.pieces)
    for doc_id, size in enumerate(sizes):
        doc_pieces = [piece for piece in pieces if piece.doc_id == doc_id]
        assert (
            b"".join(piece.ids for piece in doc_pieces) == make_piece(doc_id, size).ids
        )
        assert max_padding < 16 or len(doc_pieces) == -(-size // 16)


def test_preserves_token_ids_of_edge_case_documents(odd_docs, library):
    expected = Counter()
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 7]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )

    with patch.object(online_packing, "TASKS_PER_MERGE", 4):
        packed_df = pack_online(
            odd_docs.repartition(8), load_packing_tokenizer(), 7, WindowSpec(100, 3, 2)
        )
    rows = packed_df.collect()
    assert expected == Counter(
        (row.doc_id, row.doc_tokens, *indexed_token)
        for row in rows
        for indexed_token in enumerate(
            np.frombuffer(row.ids, "<u4").tolist(), row.start
        )
    )
    # Each of the two merges may leave one sequence partially filled.
    assert set(sequence_token_counts(rows)[2:]) <= {98, 99, 100}
    assert sorted(
        len(row.ids) // 4 for row in packing.sequences(packed_df).collect()
    ) == sequence_token_counts(rows)


def test_handles_empty_input(documents):
    packed_df = pack_online(documents([]), load_packing_tokenizer(), 0)
    assert packed_df.collect() == [] and padding_report(packed_df, 1024).collect() == [
        (0, 0, 0)
    ]


def test_power_of_two_length_needs_no_padding(table):
    packed_df = table(
        "sequence_id long, length long", [(1, 3), (1, 5), (2, 16), (3, 5)]
    )
    assert padding_report(packed_df, 16).collect() == [(3, 29, 11)]


def test_rejects_zero_open_windows():
    with pytest.raises(ValueError, match="no document"):
        WindowSpec(open_windows=0)


def test_job_packs_sample_data_with_low_padding(spark, sample_dir, library):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    encodings = library.encode_batch(
        [text or "" for text in docs["text"]], add_special_tokens=False
    )
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(docs["doc_id"], encodings)
    }
    rows = sorted(jobs.streamed_sequences(spark, sample_dir).collect())
    tokens_seen = Counter()
    for row in rows:
        assert (row.start, row.doc_tokens) == (
            tokens_seen[row.doc_id],
            len(ids_by_doc[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            ids_by_doc[row.doc_id][row.start : row.start + row.length]
        )
        tokens_seen[row.doc_id] += row.length
    assert tokens_seen == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        max(sequence_token_counts(rows)) == 1024
        and np.mean(sequence_token_counts(rows)) > 0.995 * 1024
    )

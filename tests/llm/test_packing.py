"""Tests that packing preserves all tokens, respects capacity and is close to optimal."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywell.llm import jobs, packing
from tallywell.llm.packing_plan import (
    fit_pattern_counts,
    length_patterns,
    plan_sequences,
)
from tallywell.llm.vocabularies import load_packing_tokenizer
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, EDGE_CASE_TEXTS
from tests.support.plans import (
    get_max_partition_share,
    get_physical_plan,
    watching_plans,
)
from tests.support.settings import settings as session_settings


def sequence_count(rows, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None, max_examples=150, derandomize=True)
@given(st.data(), st.sampled_from([1, 7, 50, 333, 2048]))
def test_plan_assigns_each_piece_exactly_once(data, capacity):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 10**12))
    )
    assigned = Counter()
    for layout in plan_sequences(histogram, capacity, classes=32):
        assert 0 < sum(length * copies for length, copies in layout.runs) <= capacity
        for length, copies in layout.runs:
            assigned[length] += copies * layout.count
    assert assigned == histogram


def min_sequence_count(
    lengths: list[int], free_space: tuple[int, ...], capacity: int
) -> int:
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    placements = [
        (*free_space[:i], free - first, *free_space[i + 1 :])
        for i, free in enumerate(free_space)
    ]
    states = {
        tuple(sorted(state))
        for state in (*placements, (*free_space, capacity - first))
        if min(state) >= 0
    }
    return min(min_sequence_count(rest, state, capacity) for state in states)


def test_plans_are_close_to_brute_force_optimum():
    cases = np.random.default_rng(0).integers(4, 20, (60, 8)).tolist()
    planned = [
        sum(layout.count for layout in plan_sequences(Counter(case), 30))
        for case in cases
    ]
    excess = Counter(
        count - min_sequence_count(case, (), 30) for case, count in zip(cases, planned)
    )
    assert excess.keys() <= {0, 1} and excess[0] >= 54


def test_pattern_counts_satisfy_nnls_optimality_conditions():
    patterns = np.array(list(length_patterns(24, 3, 24)))
    demand = np.random.default_rng(0).integers(0, 1000, 25).astype(float)
    counts = fit_pattern_counts(patterns, demand)
    packing_matrix = np.eye(25)[patterns].sum(axis=1)[:, 1:]
    neg_gradient = packing_matrix @ (demand[1:] - counts @ packing_matrix)
    assert (counts >= 0).all() and np.count_nonzero(counts) <= 24
    assert neg_gradient.max() < 0.01 and np.allclose(
        neg_gradient[counts > 0], 0, atol=1e-6
    )


def test_plan_beats_best_fit_decreasing_on_its_worst_case():
    # Best-fit decreasing needs 11/9 of the optimal number of sequences on this input.
    histogram = {1040: 6000, 544: 6000, 528: 6000, 480: 12_000}
    assert sum(layout.count for layout in plan_sequences(histogram, 2048)) == 9000


@pytest.fixture(scope="module")
def tokenizer() -> packing.ByteLevelTokenizer:
    return load_packing_tokenizer()


@settings(deadline=None, max_examples=300, derandomize=True)
@given(texts=st.lists(EDGE_CASE_TEXTS, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(library, tokenizer, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encode_texts(pa.array(texts, pa.string())).to_pylist() == expected


def test_edge_case_pieces_match_reference_token_ids(odd_docs, library):
    expected = Counter()
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        ids = np.array(
            [*library.encode(text or "", add_special_tokens=False).ids, 7], "<u4"
        )
        ends = range(len(ids), 0, -100)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[doc_id, piece, start, end - start, ids[start:end].tobytes()] += 1

    packed = packing.pack(
        packing.split_into_pieces(odd_docs, load_packing_tokenizer(), 7, 100), 100
    )
    rows = packed.collect()
    assert Counter(row[:5] for row in rows) == expected
    sequences_by_id = {
        row.sequence_id: row for row in packing.sequences(packed).collect()
    }
    assert len(sequences_by_id) == sequence_count(rows, 100)
    for row in rows:
        assert (
            sequences_by_id[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        )
        assert row.offset in sequences_by_id[row.sequence_id].offsets


def test_each_text_is_tokenized_once(odd_docs):
    pieces = packing.split_into_pieces(odd_docs, load_packing_tokenizer(), 0)
    assert get_physical_plan(pieces).count("ArrowEvalPython") == 1


def test_pack_preserves_extra_columns_and_overwrites_conflicting_ones(odd_docs):
    rows = packing.pack(odd_docs.selectExpr("*", "3 AS length"), 10).collect()
    assert sequence_count(rows, 10) == -(-len(EDGE_CASE_DOCUMENTS) // 3)
    assert {(row["rank"], row["part"], row["with.dot"]) for row in rows} == {
        ("extra",) * 3
    }


def test_empty_input_returns_no_sequences(documents):
    pieces = packing.split_into_pieces(documents([]), load_packing_tokenizer(), 0)
    assert packing.sequences(packing.pack(pieces)).collect() == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_plan_rejects_invalid_length(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        plan_sequences({length: 1}, 10)


def test_only_byte_level_tokenizers_are_accepted(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        packing.ByteLevelTokenizer(tokenizer_dir / "word_bpe_49k.json")


def test_identical_lengths_do_not_cause_partition_skew(spark, as_if_large):
    pieces = spark.range(8000, numPartitions=40).selectExpr("id", "2048 AS length")
    assert get_max_partition_share(packing.pack(pieces)) < 0.3


@pytest.mark.parametrize("max_tasks", [3, packing.MAX_TASKS])
def test_packs_across_batches_and_tasks_without_shuffle(spark, max_tasks):
    # The filter leaves the first, the last and some middle partitions empty.
    ids = spark.range(5000, numPartitions=20).filter("id % 2500 BETWEEN 300 AND 2100")
    pieces = ids.selectExpr("id", "1 + pmod(xxhash64(id), 50) AS length")
    plans = []
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        with watching_plans(spark, plans.append):
            packed = packing.pack(pieces, 50, max_tasks)
            rows = packed.collect()
    assert not any("Exchange" in plan or "Sort" in plan for plan in plans)
    assert [row[:2] for row in rows] == pieces.collect()
    planned = plan_sequences(Counter(row.length for row in rows), 50)
    assert sequence_count(rows, 50) == sum(layout.count for layout in planned)
    assert packed.filter("id % 7 = 0").coalesce(1).collect() == [
        r for r in rows if r.id % 7 == 0
    ]


@pytest.mark.parametrize("length", [None, -1, 11])
def test_pack_rejects_invalid_length(table, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack(table("length int", [(3,), (length,)]), 10)


def test_corpus_sequence_count_is_close_to_lower_bound(spark, sample_dir):
    rows = jobs.packed_documents(spark, sample_dir).collect()
    assert (
        sequence_count(rows, 2048) <= 1.002 * sum(row.length for row in rows) / 2048 + 1
    )

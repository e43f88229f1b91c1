"""Tests of SimHash and BK-tree search against brute-force pairwise fingerprint comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import regex
import xxhash

from tallywell.llm import jobs, simhash
from tallywell.llm.bk_tree import BKForest
from tallywell.operators.components import connected_components
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, random_text
from tests.support.plans import get_physical_plan

ORIGINAL_TEXT = random_text(1500, seed=20)
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((100 + n, f"{ORIGINAL_TEXT} {random_text(n, seed=21)}") for n in range(12)),
]


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    lowered = regex.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = regex.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words][
        : len(words)
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def reference_component_ids(fingerprints, radius: int = 3) -> dict[int, int]:
    component_ids = {fp: fp for fp in fingerprints}
    for a, b in combinations(component_ids, 2):
        if component_ids[a] != component_ids[b] and distance(a, b) <= radius:
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                fp: low if root == high else root for fp, root in component_ids.items()
            }
    return component_ids


def clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints with chains, gaps and dense clusters by random walks of 1-5 bit flips."""
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(map(signed, fingerprints)))


@pytest.fixture(scope="module")
def components() -> list[list[tuple]]:
    fingerprints = [fingerprint(text) for _, text in ROWS]
    component_ids = reference_component_ids(fingerprints)
    members = defaultdict(list)
    for (doc_id, _), fp in zip(ROWS, fingerprints):
        members[component_ids[fp]].append((doc_id, fp))
    return list(members.values())


def smallest_id(members: list[tuple]) -> int | None:
    return min((doc_id for doc_id, _ in members if doc_id is not None), default=None)


@pytest.mark.parametrize(
    ("mask", "radius"), [(0, 0), (0, 3), (0, 64), (0xFF, 3), (-(2**60), 6)]
)
def test_bk_forest_matches_brute_force_within_each_key(mask, radius):
    nodes = clustered_fingerprints(600)[::2]
    probes = clustered_fingerprints(600)
    batches = BKForest.grow(mask, np.array(nodes)).within(np.array(probes), radius)
    actual = [(probes[p], nodes[n]) for batch in batches for p, n in zip(*batch)]
    assert sorted(actual) == [
        (p, n)
        for p in probes
        for n in nodes
        if distance(p, n) <= radius and not (p ^ n) & mask
    ]


@pytest.mark.parametrize(
    ("count", "masks"), [(0, 4), (10**6, 4), (10**9, 10), (10**11, 20)]
)
def test_any_three_bit_flips_leave_a_shard_key_unchanged(count, masks):
    shard_masks = simhash.shard_masks(3, count)
    assert len(shard_masks) == masks
    for bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in shard_masks)


def test_splitting_oversized_shards_preserves_components(spark, table, any_scale):
    fingerprints = clustered_fingerprints(500)
    links = simhash.find_hamming_links(
        table("fingerprint bigint", zip(fingerprints)), shard_size=16
    )
    broadcast_enabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    assert ("Broadcast" in get_physical_plan(links)) == broadcast_enabled
    expected = {
        fp: root
        for fp, root in reference_component_ids(fingerprints).items()
        if fp != root
    }
    assert dict(connected_components(links, "a", "b").collect()) == expected


def test_dense_cluster_yields_few_links(table):
    all_within_two_bits = [(signed(1 << bit),) for bit in range(64)]
    assert (
        simhash.find_hamming_links(
            table("fingerprint bigint", all_within_two_bits)
        ).count()
        < 4 * 64
    )


def test_components_match_reference_on_edge_cases(documents, components):
    assert max(len({fp for _, fp in members}) for members in components) > 2
    assert Counter(simhash.find_near_duplicates(documents(ROWS)).collect()) == Counter(
        (*doc, smallest_id(members), len(members))
        for members in components
        for doc in members
    )


def test_deduplication_keeps_one_input_row_per_component(documents, components):
    docs = documents(ROWS)
    deduplicated = simhash.drop_near_duplicates(docs).collect()
    assert set(deduplicated) <= set(docs.collect())
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        map(smallest_id, components)
    )


def test_empty_input_returns_no_rows(documents):
    assert simhash.find_near_duplicates(documents([])).collect() == []
    assert simhash.drop_near_duplicates(documents([])).collect() == []


def test_job_formats_fingerprints_as_unsigned_hex(spark, documents, tmp_path):
    documents(ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    actual = jobs.near_duplicate_components(spark, str(tmp_path)).select(
        "doc_id", "fingerprint"
    )
    expected = Counter(
        (doc_id, f"{fingerprint(text) % 2**64:016x}") for doc_id, text in ROWS
    )
    assert Counter(map(tuple, actual.collect())) == expected

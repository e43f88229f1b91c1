"""Test spelling variants against an all-pairs comparison. The misspelt names are synthetic."""

import random
from collections import Counter

import pytest

from tallywell.operators.components import connected_components
from tallywell.operators.spelling import (
    BLOCK_SIZE,
    cluster_spellings,
    find_spelling_variants,
)

RNG = random.Random(1)
LONG_NAME = "".join(RNG.choices("xyzя", k=2 * BLOCK_SIZE))
BLOCK_BOUNDARIES = (
    0,
    BLOCK_SIZE - 1,
    BLOCK_SIZE,
    BLOCK_SIZE + 1,
    2 * BLOCK_SIZE - 1,
    2 * BLOCK_SIZE,
)
NAMES = [
    *("".join(RNG.choices("abя𝐀", k=RNG.randint(3, 7))) for _ in range(260)),
    *("a", "a", "b", "ab", "ba", "a b", "кафе", "кафе", "каеф"),
    *[LONG_NAME] * 9,
    *(
        LONG_NAME[:pos] + inserted + LONG_NAME[pos + num_deleted :]
        for pos in BLOCK_BOUNDARIES
        for num_deleted, inserted in ((0, "q"), (1, "q"), (1, ""), (2, "ww"))
    ),
]
NAME_COUNTS = Counter(NAMES)


def within_one_edit(a: str, b: str) -> bool:
    prefix_len = next(
        (n for n, pair in enumerate(zip(a, b)) if pair[0] != pair[1]),
        min(len(a), len(b)),
    )
    a, b = a[prefix_len:], b[prefix_len:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


NEIGHBOURS = {a: {b for b in NAME_COUNTS if within_one_edit(a, b)} for a in NAME_COUNTS}


def most_frequent(labels) -> str:
    return min(labels, key=lambda label: (-NAME_COUNTS[label], label))


def reachable(start, neighbours) -> set:
    visited, frontier = {start}, [start]
    while frontier:
        unvisited = neighbours[frontier.pop()] - visited
        visited |= unvisited
        frontier += unvisited
    return visited


@pytest.fixture
def venues(table):
    return table("name string", [(name,) for name in (*NAMES, None, "", "?!")])


def test_variants(venues, any_scale):
    canonical = {
        label: most_frequent(neighbours) for label, neighbours in NEIGHBOURS.items()
    }
    expected = [
        (label, NAME_COUNTS[label], canonical[label], NAME_COUNTS[canonical[label]])
        for label in NAME_COUNTS
    ]
    assert sorted(find_spelling_variants(venues, "name").collect()) == sorted(expected)


def test_clusters(venues, any_scale):
    clusters = {label: reachable(label, NEIGHBOURS) for label in NAME_COUNTS}
    expected = [
        (
            label,
            most_frequent(members),
            len(members),
            sum(NAME_COUNTS[member] for member in members),
        )
        for label, members in clusters.items()
    ]
    assert sorted(cluster_spellings(venues, "name").collect()) == sorted(expected)


def test_detects_typo_inside_very_long_name(table):
    long_name = LONG_NAME * 200
    names = table(
        "name string",
        [(long_name,), (long_name,), (long_name[:70_001] + long_name[70_002:],)],
    )
    assert [
        row.canonical_uses for row in find_spelling_variants(names, "name").collect()
    ] == [2, 2]


def test_connected_components_of_path_and_star_graphs(table):
    path_nodes = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2000, leaf) for leaf in range(1000, 1400)),
        (5000, 5000),
    ]
    roots = dict(
        connected_components(table("a bigint, b bigint", edges), "a", "b").collect()
    )
    star_nodes = [*range(1001, 1400), 2000]
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(star_nodes, 1000)

"""Near-duplicate detection with SimHash (Charikar, 2002) and BK-tree search.

Fingerprints within Hamming distance r differ in at most r bit blocks. They are therefore sharded by
each combination of the remaining blocks (Manku et al., 2007), and a fingerprint only probes the
trees of its own shards. No link is missed regardless of shard size: an oversized shard is split
into pieces, and each piece's trees are joined to every piece that probes them.

Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
size has one shingle. Null and blank texts have fingerprint 0 and are linked like any other.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.llm.bk_tree import BKForest
from tallywell.llm.bloom import build_key_filter
from tallywell.llm.rows import wrap_rows, unwrap_rows
from tallywell.llm.workers import map_texts, ship_package
from tallywell.operators.components import connected_components
from tallywell.operators.joins import (
    get_broadcast_threshold,
    join_dimension,
    find_hot_keys,
    salted_join,
)
from tallywell.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 4096

_BITS = 64
_SEED = 42
_HASH_BATCH_SIZE = 1 << 15
_BYTES_PER_NODE = 16

# Target node count for a tree of unrelated fingerprints; determines the shard key length.
_NODES_PER_TREE = 64


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    hashes = np.fromiter(digests, "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [_compute_fingerprint(text, shingle_words) for text in raw_texts], pa.int64()
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the fingerprint as a long: the bitwise strict majority of the XXH64 shingle hashes."""
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def shard_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return signed masks such that fingerprints within the distance match under at least one."""
    if not 0 <= max_distance < _BITS // 4:
        raise ValueError(
            f"max_distance must be from 0 to {_BITS // 4 - 1}, not {max_distance}"
        )
    key_bits = math.log2(max(num_fingerprints / _NODES_PER_TREE, 2))
    blocks_per_key = max(1, math.ceil(max_distance * key_bits / (_BITS - key_bits)))
    bounds = (
        np.linspace(0, _BITS, blocks_per_key + max_distance + 1)
        .round()
        .astype(int)
        .tolist()
    )
    blocks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, blocks_per_key)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_forests(masks: pa.Array, shards: pa.Array) -> pa.Array:
    forests = (
        BKForest.grow(mask.as_py(), nodes.values.to_numpy())
        for mask, nodes in zip(masks, shards)
    )
    return pa.array([forest.edges for forest in forests], pa.list_(pa.int64()))


def _build_shard_trees(
    fingerprints: DataFrame, masks: list[int], shards: int, shard_size: int
) -> DataFrame:
    """Build one row of BK-trees per shard piece, each with at most about ``shard_size`` nodes."""
    keyed = fingerprints.withColumn(
        "mask", F.explode(F.lit(masks).cast("array<bigint>"))
    )
    shard = F.pmod(
        F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask"))), F.lit(shards)
    )
    sharded = keyed.withColumn("shard", shard)
    piece_counts = sharded.groupBy("mask", "shard").agg(
        F.ceil(F.count("*") / shard_size).alias("pieces")
    )
    piece = F.pmod(F.xxhash64("shard", "fingerprint"), F.col("pieces")).alias("piece")
    return (
        join_dimension(sharded, materialize(piece_counts), ["mask", "shard"], "inner")
        .groupBy("mask", "shard", "pieces", piece)
        .agg(F.collect_list("fingerprint").alias("nodes"))
        .withColumn(
            "edges", F.arrow_udf(_build_forests, "array<bigint>")("mask", "nodes")
        )
    )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each pair ``a[i]``, ``b[i]`` and return the lowest index in each item's component."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for mask, *lists in zip(
            *(batch[name] for name in ("mask", "nodes", "edges", "probes"))
        ):
            nodes, edges, probes = (values.values.to_numpy() for values in lists)
            items, inverse = np.unique(
                np.concatenate((probes, nodes)), return_inverse=True
            )
            roots = np.arange(len(items))
            for probe, node in BKForest(mask.as_py(), nodes, edges).within(
                probes, radius
            ):
                roots = _union_components(
                    roots, inverse[probe], inverse[len(probes) + node]
                )
            non_root = items != items[roots]
            yield pa.record_batch({"a": items[non_root], "b": items[roots[non_root]]})


def find_hamming_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connectivity as all pairs within ``max_distance``.

    Each search emits at most one edge per fingerprint, so a dense cluster never expands into all
    its pairs. The trees are broadcast if their exact size is within the session's broadcast
    threshold. Otherwise they are shuffled to the tasks that probe them and are never collected.
    """
    spark = fingerprints.sparkSession
    ship_package(spark)
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    count = distinct.count()
    masks = shard_masks(max_distance, count)
    shards = 2 * count // shard_size + 1
    trees = materialize(_build_shard_trees(distinct, masks, shards, shard_size))

    target_pieces = F.explode(F.sequence("piece", F.col("pieces") - 1)).alias("piece")
    probes = trees.select(
        "mask", "shard", target_pieces, F.col("nodes").alias("probes")
    )
    if count * len(masks) * _BYTES_PER_NODE <= get_broadcast_threshold(spark):
        trees = F.broadcast(trees)
    else:
        trees = trees.hint("merge")
    joined = probes.join(trees, ["mask", "shard", "piece"])
    return joined.mapInArrow(partial(_search_trees, max_distance), "a long, b long")


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return ``find_near_duplicates`` output plus ``root``, the component's lowest fingerprint."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select("doc_id", fingerprint))
    roots = connected_components(
        find_hamming_links(fingerprints, max_distance, shard_size), "a", "b"
    )
    roots = roots.withColumnRenamed("node", "fingerprint")
    with_roots = salted_join(fingerprints, roots, ["fingerprint"], "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return salted_join(with_roots, components, ["root"])


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return doc_id, fingerprint, component_id and component_size for each input row.

    ``component_id`` is the smallest id reachable through edges of at most ``max_distance`` bits,
    and is null only if every id in the component is null. Texts are never truncated, and duplicate
    rows are counted separately. Other columns are ignored, and empty input gives empty output.
    """
    components = _find_components(docs, shingle_words, max_distance, shard_size)
    return components.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row per component with all columns unchanged, even with duplicate rows.

    The row with the smallest ``doc_id`` is kept, with nulls last and ties broken arbitrarily. A
    Bloom filter lets documents without a near-duplicate skip the shuffle. Empty input gives empty
    output.
    """
    components = _find_components(docs, shingle_words, max_distance, shard_size)
    duplicates = materialize(components.filter(F.col("component_size") > 1))
    duplicate_filter = build_key_filter(duplicates, F.xxhash64("doc_id"))
    unique_docs, candidates = duplicate_filter.split(
        wrap_rows(docs), F.xxhash64("row.doc_id")
    )

    # Ids may be null or duplicated, so join candidates to their components by text fingerprint.
    candidates = candidates.withColumn(
        "fingerprint", simhash("row.text", shingle_words)
    )
    roots = duplicates.select("fingerprint", "root").distinct()
    hot_keys = find_hot_keys(duplicates, ["fingerprint"])
    deduplicated = (
        salted_join(candidates, roots, ["fingerprint"], "left", hot_keys)
        .groupBy(F.coalesce("root", "fingerprint"))
        .agg(
            F.min_by("row", F.struct(F.isnull("row.doc_id"), "row.doc_id")).alias("row")
        )
    )
    return unwrap_rows(unique_docs.union(deduplicated.select("row")))

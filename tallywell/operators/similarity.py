"""Cluster records by token set similarity, using an exact join with prefix and length filtering.

When tokens are globally ordered, rarest first, two similar sets must share a prefix token
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). A record's blocking
keys combine prefix tokens from all its sets, and only records that share a key are compared.

No match is missed, yet the cost of a large duplicate cluster is roughly linear in its size. Exact
duplicates are merged first. The records in each block are then compared with a single leader, which
connects most duplicates. Finally, they are compared pairwise, but only across the resulting groups.
"""

from collections.abc import Mapping
from fractions import Fraction
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.numeric import has_multiple_values
from tallywell.operators.components import connected_components
from tallywell.operators.joins import (
    force_repartition,
    join_dimension,
    find_hot_keys,
    salted_join,
)
from tallywell.operators.reshape import stack
from tallywell.operators.tiles import join_across_groups
from tallywell.workspace import materialize

# Minimum Jaccard similarity for each token set column.
Thresholds = Mapping[str, Fraction]

# Up to this size, the first set is keyed by token pairs, which are far more selective than single tokens.
LARGEST_PAIRED_SET = 12


def _ceil_fraction(size: Column, share: Fraction) -> Column:
    """Return ``ceil(size * share)`` using exact integer arithmetic."""
    dividend = size * share.numerator + share.denominator - 1
    return F.call_function("div", dividend, F.lit(share.denominator)).cast("int")


def _meets_thresholds(thresholds: Thresholds) -> Column:
    """Return whether the ``left`` and ``right`` records match. Length filters are evaluated first."""
    length_filters, overlap_filters = [], []
    for name, threshold in thresholds.items():
        sets = F.col("left")[name], F.col("right")[name]
        sizes = [F.size(tokens) for tokens in sets]
        overlap = F.size(F.array_intersect(*sets))
        length_filters.append(
            F.least(*sizes) >= _ceil_fraction(F.greatest(*sizes), threshold)
        )
        overlap_filters.append(
            overlap >= _ceil_fraction(sizes[0] + sizes[1], threshold / (1 + threshold))
        )
    return reduce(and_, length_filters + overlap_filters)


def _sort_tokens_by_frequency(records: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Sort each record's token sets by ascending token frequency."""
    tokens = stack(records, ["id"], list(thresholds), "set", "tokens").select(
        "id", "set", F.explode("tokens").alias("token")
    )
    with_counts = join_dimension(
        tokens, materialize(tokens.groupBy("set", "token").count()), ["set", "token"]
    )

    def collect_sorted_tokens(name: str) -> Column:
        set_tokens = F.collect_list(
            F.when(F.col("set") == name, F.struct("count", "token"))
        )
        return F.sort_array(set_tokens)["token"].alias(name)

    return with_counts.groupBy("id").agg(*map(collect_sorted_tokens, thresholds))


def _build_blocking_keys(records: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Build each record's blocking keys. Two matching records share a key that ``is_early`` in at least one.

    A key is early if it covers candidates whose first set is at least as large. Those need a larger
    overlap, so early keys use only the rarest tokens. A block with no early record can be skipped.
    """
    (name, threshold), *other_thresholds = thresholds.items()
    size = F.size(name)
    first_pos = F.col("_first")
    second_pos = F.col("_second")
    min_overlap, min_overlap_larger = (
        _ceil_fraction(size, t) for t in (threshold, 2 * threshold / (1 + threshold))
    )

    def uses_pair_keys(set_size: Column) -> Column:
        return (set_size <= LARGEST_PAIRED_SET) & (
            _ceil_fraction(set_size, 2 * threshold / (1 + threshold)) > 1
        )

    # If two sets share n tokens, the first two shared tokens are followed by at least n - 1 and n - 2 more.
    is_pair = first_pos < second_pos
    suffix_size = size - 1 - second_pos + is_pair.cast("int")
    is_early = (is_pair == uses_pair_keys(size)) & (
        suffix_size >= min_overlap_larger - 1
    )
    # Smaller candidates have at least ``min_overlap`` tokens, and their size determines if pair keys are used.
    is_needed = (is_pair | ~(uses_pair_keys(size) & uses_pair_keys(min_overlap))) & (
        suffix_size >= min_overlap - 1
    )

    max_second_pos = F.least(size - min_overlap + 1, size - 1)
    min_first_pos = F.when(min_overlap <= LARGEST_PAIRED_SET, 0).otherwise(second_pos)
    keys = (
        records.withColumn("_second", F.explode(F.sequence(F.lit(0), max_second_pos)))
        .withColumn("_first", F.explode(F.sequence(min_first_pos, second_pos)))
        .filter(is_needed)
        .withColumn("key", F.xxhash64(F.col(name)[first_pos], F.col(name)[second_pos]))
    )
    for other_col, other_threshold in other_thresholds:
        prefix = F.slice(
            other_col,
            1,
            F.size(other_col) - _ceil_fraction(F.size(other_col), other_threshold) + 1,
        )
        keys = keys.withColumn("_token", F.explode(prefix))
        keys = keys.withColumn("key", F.xxhash64("key", "_token"))
    return keys.select("key", "id", is_early.alias("is_early"))


def _with_leaders(keys: DataFrame) -> DataFrame:
    """Add each block's lowest early ``id`` as ``leader`` and drop the leader's own row."""
    leader = F.min(F.when(F.col("is_early"), F.col("id"))).alias("leader")
    shared_keys = (
        keys.groupBy("key")
        .agg(leader, F.count("*").alias("records"))
        .filter("records > 1")
    )
    keys_with_leaders = salted_join(keys, shared_keys.drop("records"), ["key"])
    return keys_with_leaders.filter(F.col("id") != F.col("leader"))


def _link_to_leaders(
    keys_with_leaders: DataFrame, records: DataFrame, thresholds: Thresholds
) -> DataFrame:
    pairs = materialize(keys_with_leaders.select("id", "leader").distinct())
    token_sets = records.select("id", F.struct(*thresholds))
    members = pairs.join(token_sets.toDF("id", "left"), "id")
    hot_keys = find_hot_keys(pairs, ["leader"])
    candidates = salted_join(
        members, token_sets.toDF("leader", "right"), ["leader"], hot=hot_keys
    )
    return candidates.filter(_meets_thresholds(thresholds)).select("id", "leader")


def _with_group_id(rows: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = join_dimension(rows, roots.withColumnRenamed("node", "id"), ["id"])
    return with_roots.withColumn("group", F.coalesce("root", "id")).drop("root")


def _find_component_roots(records: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Map each non-root ``node`` to the lowest id in its connected component. Expects distinct records."""
    keys_with_leaders = materialize(
        _with_leaders(_build_blocking_keys(records, thresholds))
    )
    roots = connected_components(
        _link_to_leaders(keys_with_leaders, records, thresholds), "id", "leader"
    )

    members = materialize(_with_group_id(keys_with_leaders.drop("leader"), roots))
    is_unresolved = (has_multiple_values("group") & F.bool_or("is_early")).alias(
        "is_open"
    )
    unresolved_keys = (
        members.groupBy("key").agg(is_unresolved).filter("is_open").select("key")
    )
    unresolved = materialize(
        salted_join(members, unresolved_keys, ["key"], "left_semi").join(records, "id")
    )
    pairs = join_across_groups(unresolved.filter("is_early"), unresolved)
    is_canonical_pair = ~F.col("right.is_early") | (
        F.col("left.id") < F.col("right.id")
    )
    edges = pairs.filter(is_canonical_pair & _meets_thresholds(thresholds)).select(
        "left.group", "right.group"
    )
    return connected_components(roots.union(edges), "node", "root")


def cluster_similar_records(
    records: DataFrame, row_id: str, thresholds: Thresholds
) -> DataFrame:
    """Return each unique ``row_id`` with its cluster's lowest id (``kept_id``) and size (``copies``).

    Two records match if their arrays of distinct tokens meet the Jaccard threshold in every column
    of ``thresholds``. Clusters are the connected components of these matches. A record with a null
    or empty array never matches. List the most selective column first.
    """
    if not all(0 < threshold <= 1 for threshold in thresholds.values()):
        raise ValueError(
            f"a similarity lies above 0 and is at most 1, unlike in {thresholds}"
        )
    set_cols = list(thresholds)
    has_empty_set = reduce(
        or_, (F.zeroifnull(F.array_size(name)) == 0 for name in set_cols)
    )
    sorted_sets = records.select(
        row_id, *(F.sort_array(name).alias(name) for name in set_cols)
    )
    rows = materialize(
        sorted_sets.withColumn("_alone", F.when(has_empty_set, F.col(row_id)))
    )
    dedup_keys = ["_alone", *set_cols]
    deduplicated = materialize(
        rows.groupBy(*dedup_keys).agg(
            F.min(row_id).alias("id"), F.count("*").alias("copies")
        )
    )
    frequency_sorted = _sort_tokens_by_frequency(
        deduplicated.filter(F.isnull("_alone")), thresholds
    )
    roots = _find_component_roots(
        materialize(force_repartition(frequency_sorted, "id")), thresholds
    )
    clustered = materialize(_with_group_id(deduplicated, roots).drop("id"))
    cluster_sizes = clustered.groupBy("group").agg(F.sum("copies").alias("copies"))
    clusters = materialize(
        salted_join(clustered.drop("copies"), cluster_sizes, ["group"])
    )
    return join_dimension(rows, clusters, dedup_keys).select(
        row_id, F.col("group").alias("kept_id"), "copies"
    )

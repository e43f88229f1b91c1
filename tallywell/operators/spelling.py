"""Group spelling variants by edit distance, without pairwise comparisons.

Two labels are at most one edit apart if and only if both match a pattern "prefix, one optional
character, suffix". A label of n characters matches 2n + 1 such patterns, and all labels that share
a pattern are within one edit of each other. Grouping by pattern therefore finds every neighbour,
and group size is bounded by the size of the alphabet.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.text import has_words, normalized
from tallywell.operators.components import connected_components
from tallywell.operators.joins import salted_join
from tallywell.workspace import materialize

# Long labels are processed in blocks of this many characters; see ``_build_edit_patterns``.
BLOCK_SIZE = 256


def _count_labels(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``uses`` of each normalised label and assign an ``id``; lower ids are more frequent."""
    counts = (
        df.filter(has_words(column))
        .groupBy(*by, normalized(column).alias("label"))
        .agg(F.count("*").alias("uses"))
    )
    sorted_counts = counts.orderBy(F.desc("uses"), "label", *by)
    return materialize(sorted_counts.withColumn("id", F.monotonically_increasing_id()))


def _hash_pattern(prefix: Column, suffix: Column, *context_cols: str) -> list[Column]:
    """Hash a pattern's prefix and suffix into a 128-bit digest, returned as two 64-bit columns."""
    return [
        F.xxhash64(*context_cols, prefix, suffix).alias("digest_high"),
        F.xxhash64(F.length(prefix), suffix, prefix, *context_cols).alias("digest_low"),
    ]


def _build_edit_patterns(labels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return a digest per ``id`` and pattern. The wildcard replaces a character or is inserted (``added``).

    The text outside the wildcard's block is hashed once per block rather than once per pattern,
    which keeps even very long labels cheap. A typical name fits in a single block.
    """
    inserted = F.col("added")
    block_start = F.col("start")
    wildcard_pos = F.col("gap")
    block_starts = F.sequence(
        F.lit(0), F.length("label") + inserted - 1, F.lit(BLOCK_SIZE)
    )
    blocks = (
        labels.withColumn("added", F.explode(F.lit([0, 1])))
        .withColumn("start", F.explode(block_starts))
        .select(
            "id",
            "added",
            F.substr("label", block_start + 1, BLOCK_SIZE - inserted).alias("block"),
            *_hash_pattern(
                F.left("label", block_start),
                F.substr("label", block_start + 1 + BLOCK_SIZE - inserted),
                *by,
            ),
        )
    )
    patterns = blocks.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.length("block") + inserted - 1))
    )
    prefix_and_suffix = F.left("block", wildcard_pos), F.substr(
        "block", wildcard_pos + 2 - inserted
    )
    return patterns.select(
        "id", *_hash_pattern(*prefix_and_suffix, "digest_high", "digest_low")
    )


def _link_labels(labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Link each ``id`` to the most frequent label (``best``) of each of its patterns, excluding itself."""
    best_id = F.min("id").over(Window.partitionBy("digest_high", "digest_low"))
    edges = _build_edit_patterns(labels, by).select("id", best_id.alias("best"))
    return edges.filter(F.col("best") < F.col("id"))


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Build an alias table mapping each normalised ``label`` to the most frequent label within one edit.

    Ties go to the label that sorts first. The mapping is not transitive; use ``cluster_spellings``
    to follow chains of edits.
    """
    labels = _count_labels(df, column)
    canonical_labels = labels.select(
        F.col("id").alias("best"),
        F.col("label").alias("canonical"),
        F.col("uses").alias("canonical_uses"),
    )
    best_matches = (
        _link_labels(labels)
        .groupBy("id")
        .agg(F.min("best").alias("best"))
        .join(canonical_labels, "best")
    )
    return labels.join(best_matches, "id", "left").select(
        "label",
        "uses",
        F.coalesce("canonical", "label").alias("canonical"),
        F.coalesce("canonical_uses", "uses").alias("canonical_uses"),
    )


def cluster_spellings(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Assign each normalised ``label`` to a cluster of labels connected by chains of single edits.

    A cluster is named after its most frequent label; ties go to the label that sorts first. Each
    ``by`` group, such as an address, is clustered independently, so chains never cross groups.
    """
    labels = _count_labels(df, column, by)
    roots = connected_components(
        _link_labels(labels, by), "id", "best"
    ).withColumnRenamed("node", "id")
    members = materialize(
        labels.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    )
    clusters = members.groupBy("root").agg(
        F.min_by("label", "id").alias("cluster_name"),
        F.count("*").alias("cluster_labels"),
        F.sum("uses").alias("cluster_uses"),
    )
    return salted_join(members.select("root", *by, "label"), clusters, ["root"]).drop(
        "root"
    )

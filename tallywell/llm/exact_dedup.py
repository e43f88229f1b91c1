"""Exact duplicates by two-pass Bloom filtering, in SQL functions only.

The first pass finds the hashes that may be repeated. In the second, only the rows with such a hash
are shuffled and compared by SHA-256; all others pass straight through.

Texts are equal if they are identical after lower-casing A-Z, and null counts as empty. Of equal
texts the largest ``doc_id`` stays; a null id is smaller than any other.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.llm.bloom import MAX_BLOCKS, build_duplicate_key_filter
from tallywell.llm.rows import wrap_rows, null_to_empty, unwrap_rows
from tallywell.operators.joins import salted_join
from tallywell.workspace import materialize


def _normalise_text(text: str) -> Column:
    return F.translate(null_to_empty(text), ascii_uppercase, ascii_lowercase)


def find_exact_duplicates(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept and text_sha256.

    Texts of any length are read once and never shuffled. Every repeat of a row counts towards
    ``group_size``, and repeats of the row that stays are all ``kept``, since they share its id.
    Other columns are ignored, and an empty table gives an empty result.
    """
    digests = materialize(
        docs.select("doc_id", F.sha2(_normalise_text("text"), 256).alias("digest"))
    )
    key = F.xxhash64("digest")
    unique, suspects = build_duplicate_key_filter(digests, key, max_blocks).split(
        digests, key
    )
    groups = suspects.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    alone = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    return alone.unionByName(salted_join(suspects, groups, ["digest"])).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Exactly one row for each text, unchanged and with all its columns, even if rows repeat.

    Each task reduces its own copies to one before the shuffle, so a huge group costs no more than
    a small one. Of rows that tie on ``doc_id`` any one stays. An empty table stays empty.
    """
    rows = wrap_rows(docs, key=F.xxhash64(_normalise_text("text")))
    repeats = build_duplicate_key_filter(
        materialize(rows.select("key")), F.col("key"), max_blocks
    )
    unique, suspects = repeats.split(rows, F.col("key"))
    survivors = suspects.groupBy(F.sha2(_normalise_text("row.text"), 256)).agg(
        F.max_by("row", F.struct("row.doc_id")).alias("row")
    )
    return unwrap_rows(unique.select("row").union(survivors.select("row")))

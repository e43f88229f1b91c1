"""Persistent state whose update cost scales with the batch size rather than the full history.

Both state classes take a ``combine`` function that reduces rows to one per key. It must be
order-independent and idempotent, like min, max and OR, so that replaying a batch has no effect.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallywell.sources import results
from tallywell.sources.results import WriteMode

# Fewer fragments than this are not worth compacting.
FRAGMENTS_PER_COMPACTION = 4


def _read_affected_partitions(
    df: DataFrame, partition_by: str, path: str, schema: str
) -> DataFrame:
    partition_names = results.collect_partition_names(df, partition_by)
    return results.read_partitions(df.sparkSession, path, schema, partition_names)


@dataclass(frozen=True)
class PartitionedState:
    """State for batches affecting few partitions (e.g. days). Only those are read and rewritten."""

    schema: str
    partition_by: str
    combine: Callable[[DataFrame], DataFrame]

    def merge(self, df: DataFrame, path: str) -> DataFrame:
        """Merge ``df``, which is evaluated twice, and return the updated partitions."""
        existing = _read_affected_partitions(df, self.partition_by, path, self.schema)
        merged = self.combine(existing.unionByName(df))
        version = results.save_result(
            merged, path, self.partition_by, WriteMode.REPLACE_PARTITIONS
        )
        return results.read_folders(df.sparkSession, path, [version], self.schema)


@dataclass(frozen=True)
class DeltaState:
    """Merge-on-read state for batches with scattered keys, such as user ids.

    Each batch is stored as a fragment. The newest fragments are compacted once their total size
    reaches that of the preceding one, so write amplification and the fragment count grow only
    logarithmically. With ``partition_by``, each fragment is partitioned so lookups can be pruned.
    """

    schema: str
    combine: Callable[[DataFrame], DataFrame]
    partition_by: str | None = None

    def merge(self, df: DataFrame, path: str) -> None:
        """Write a fragment with one row per key in ``df``, then compact if needed."""
        spark = df.sparkSession
        results.save_result(
            self.combine(df), path, self.partition_by, WriteMode.REPLACE_FOLDERS
        )
        fragments = results.current_folders(spark, path)
        sizes = [results.folder_size_bytes(spark, fragment) for fragment in fragments]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        to_compact = fragments[next(start_indices, len(fragments)) :]
        if len(to_compact) >= FRAGMENTS_PER_COMPACTION:
            compacted = self.combine(
                results.read_folders(spark, path, to_compact, self.schema)
            )
            results.save_result(
                compacted,
                path,
                self.partition_by,
                WriteMode.REPLACE_FOLDERS,
                to_compact,
            )

    def fragments(self, spark: SparkSession, path: str) -> DataFrame:
        """Return the stored rows without combining them. A key may appear once per fragment."""
        return results.read_result(spark, path, self.schema)

    def touched_by(self, df: DataFrame, path: str) -> DataFrame:
        """Return the rows of ``fragments``, pruned to the partitions present in ``df``."""
        return _read_affected_partitions(df, self.partition_by, path, self.schema)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Return one row per key, combined across all batches."""
        return self.combine(self.fragments(spark, path))

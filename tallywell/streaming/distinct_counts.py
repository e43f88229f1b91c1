"""Incremental exact distinct counts that tolerate out-of-order, late and duplicate rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywell.operators.distinct import (
    BITMAP_SCHEMA,
    count_distinct_from_bitmaps,
    build_id_bitmaps,
    merge_bitmaps,
)
from tallywell.sources.results import WriteMode, read_result, save_result
from tallywell.streaming.state import PartitionedState
from tallywell.workspace import materialize


@dataclass(frozen=True)
class DistinctCountTable:
    """A table of distinct ``counts`` (output name to id column) grouped by ``keys`` (a DDL schema).

    Distinct counts are not additive, so the underlying ids are also stored, as bitmaps. They are
    kept in files rather than in streaming state, which could never be evicted without a watermark.
    The count and bitmap tables are both partitioned by the key column named in ``period``.
    """

    keys: str
    period: str
    counts: Mapping[str, str]

    def merge(self, df: DataFrame, output_dir: str) -> None:
        """Merge the ids in ``df`` and recount, reading and writing only the affected periods."""
        keys = StructType.fromDDL(self.keys).names
        schema = f"{self.keys}, {BITMAP_SCHEMA}"
        bitmap_state = PartitionedState(
            schema, self.period, partial(merge_bitmaps, by=keys)
        )
        updated_bitmaps = bitmap_state.merge(
            materialize(build_id_bitmaps(df, keys, self.counts)), f"{output_dir}/ids"
        )
        if updated_bitmaps.inputFiles():
            counts = count_distinct_from_bitmaps(
                updated_bitmaps, keys, list(self.counts)
            )
            save_result(
                counts,
                f"{output_dir}/counts",
                self.period,
                WriteMode.REPLACE_PARTITIONS,
            )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Return the current counts."""
        schema = ", ".join([self.keys, *(f"{name} bigint" for name in self.counts)])
        return read_result(spark, f"{output_dir}/counts", schema)

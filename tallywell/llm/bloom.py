"""Split-block Bloom filters built with SQL aggregates, used to prefilter rows before a shuffle.

A key is a 64-bit hash. It selects one 64-bit block and one bit in each of the block's four lanes,
so a lookup is a single join. Empty blocks are not stored.

Filters are sized by key count, which keeps the false positive rate below 3% at any scale. A filter
too large to broadcast is partitioned by hash into slices, which are probed sequentially.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.sources.results import literal_path
from tallywell.workspace import materialize, new_run_folder, collect_single_row

# Maximum number of blocks per broadcast: 32 MB of bits, enough for 16 million keys.
MAX_BLOCKS = 1 << 22

_MAX_KEYS_PER_BLOCK = 4
_LANES = 4
_LANE_WIDTH = 16
_BITS_PER_HASH = 4


def _block(key: Column, num_blocks: int) -> Column:
    return F.shiftrightunsigned(key, _LANES * _BITS_PER_HASH) % num_blocks


def _bits(key: Column) -> Column:
    def lane_mask(lane: int) -> Column:
        bit_index = F.shiftright(key, lane * _BITS_PER_HASH).bitwiseAND(_LANE_WIDTH - 1)
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), bit_index + lane * _LANE_WIDTH
        )

    return reduce(lambda acc, mask: acc.bitwiseOR(mask), map(lane_mask, range(_LANES)))


def _probe_filter(
    df: DataFrame, key: Column, filter_df: DataFrame, num_blocks: int
) -> DataFrame:
    """Broadcast-join the filter and add ``_present``, true if all of the key's bits are set."""
    joined_df = df.join(
        F.broadcast(filter_df), _block(key, num_blocks) == F.col("_block"), "left"
    )
    is_present = F.bit_count(F.col("_bits").bitwiseAND(_bits(key))).eqNullSafe(_LANES)
    return joined_df.select(*df.columns, is_present.alias("_present"))


def _write_by_slice(df: DataFrame, slice_id: Column, path: str) -> DataFrame:
    """Write Parquet partitioned by ``_slice``, without a shuffle, and read it back."""
    sliced_df = df.withColumn("_slice", slice_id)
    sliced_df.write.parquet(path, partitionBy="_slice")
    return df.sparkSession.read.schema(sliced_df.schema).parquet(literal_path(path))


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic key set with possible false positives but no false negatives.

    ``table`` has at most ``blocks`` rows in total and at most ``blocks / slices`` rows per slice.
    """

    table: DataFrame
    blocks: int
    slices: int = 1

    def _probed_in_turn(self, df: DataFrame, key: Column) -> DataFrame:
        """Probe each slice in a separate job, so that no job needs the whole filter."""
        spark = df.sparkSession
        run_dir = new_run_folder(spark, "bloom")
        rows_df = _write_by_slice(df, _block(key, self.slices), f"{run_dir}/rows")
        filter_df = _write_by_slice(
            self.table, F.col("_block") % self.slices, f"{run_dir}/blocks"
        )
        for slice_id in range(self.slices):
            in_slice = F.col("_slice") == slice_id
            slice_rows, slice_filter = (
                side.filter(in_slice).drop("_slice") for side in (rows_df, filter_df)
            )
            probed_df = _probe_filter(slice_rows, key, slice_filter, self.blocks)
            probed_df.write.parquet(
                f"{run_dir}/probed/_slice={slice_id}", partitionBy="_present"
            )
        return spark.read.schema(probed_df.schema).parquet(
            literal_path(f"{run_dir}/probed")
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows by key into (definitely absent, possibly present), without a shuffle.

        With more than one slice, the rows are written to shared storage twice, as Parquet.
        """
        if self.slices == 1:
            probed_df = _probe_filter(df, key, self.table, self.blocks)
        else:
            probed_df = self._probed_in_turn(df, key)
        is_present = F.col("_present")
        return probed_df.filter(~is_present).select(df.columns), probed_df.filter(
            is_present
        ).select(df.columns)


def _validate_max_blocks(max_blocks: int) -> None:
    if max_blocks < 1 or max_blocks.bit_count() != 1:
        raise ValueError(f"max_blocks must be a power of two, not {max_blocks}")


def _required_blocks(num_keys: int, max_blocks: int) -> int:
    """Return the smallest power-of-two block count for ``num_keys``, at least one full slice."""
    return max(
        1 << (max(num_keys - 1, 0) // _MAX_KEYS_PER_BLOCK).bit_length(), max_blocks
    )


def _merge_blocks(df: DataFrame, block: Column, bits: Column) -> DataFrame:
    return materialize(
        df.groupBy(block.alias("_block")).agg(F.bit_or(bits).alias("_bits"))
    )


def build_key_filter(
    df: DataFrame, key: Column, max_blocks: int = MAX_BLOCKS
) -> BloomFilter:
    """Build a filter of all keys in ``df``, in slices of ``max_blocks`` (a power of two)."""
    _validate_max_blocks(max_blocks)
    num_blocks = _required_blocks(df.count(), max_blocks)
    return BloomFilter(
        _merge_blocks(df, _block(key, num_blocks), _bits(key)),
        num_blocks,
        num_blocks // max_blocks,
    )


def build_duplicate_key_filter(
    df: DataFrame, key: Column, max_blocks: int = MAX_BLOCKS
) -> BloomFilter:
    """Build a filter containing every key that occurs more than once. Scans ``df`` twice.

    All keys are inserted into a distributed filter with one block per row, partially aggregated in
    each task and then merged. A repeated key sets no new bits, so a block can contain a duplicate
    only if every lane has fewer set bits than insertions. Only those blocks are kept. If there are
    more than ``max_blocks`` (a power of two), they are merged into a filter with as many slices as
    their keys require.
    """
    _validate_max_blocks(max_blocks)
    num_blocks = 1 << df.count().bit_length()
    blocks_df = (
        df.select(key.alias("key"))
        .groupBy(_block(F.col("key"), num_blocks).alias("_block"))
        .agg(
            F.bit_or(_bits(F.col("key"))).alias("_bits"),
            F.count("*").alias("insertions"),
        )
    )
    lanes = [
        F.shiftright("_bits", lane * _LANE_WIDTH).bitwiseAND((1 << _LANE_WIDTH) - 1)
        for lane in range(_LANES)
    ]
    min_distinct_keys = F.greatest(*map(F.bit_count, lanes))
    candidates_df = materialize(
        blocks_df.filter(min_distinct_keys < F.col("insertions")).drop("insertions")
    )
    num_candidates, num_keys = collect_single_row(
        candidates_df.agg(F.count("*"), F.sum(min_distinct_keys))
    )
    if num_candidates <= max_blocks:
        return BloomFilter(candidates_df, num_blocks)
    num_merged_blocks = _required_blocks(num_keys, max_blocks)
    filter_df = _merge_blocks(
        candidates_df, F.col("_block") % num_merged_blocks, F.col("_bits")
    )
    return BloomFilter(filter_df, num_merged_blocks, num_merged_blocks // max_blocks)

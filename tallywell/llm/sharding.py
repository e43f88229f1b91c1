"""Split a corpus into shards that minimise the largest shard size, using only SQL functions.

Rows are ordered by group, and shards are split only at group boundaries. The smallest feasible
capacity is found by binary search with a greedy feasibility check. The search needs only the few
boundaries near its cut points, so it fetches those on demand instead of collecting them all.
"""

from bisect import bisect_right
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.llm.rows import wrap_rows, null_to_empty, unwrap_rows
from tallywell.operators.ordering import with_running_stats
from tallywell.workspace import materialize, collect_single_row

# Refining one cell returns at most 2 ** REFINEMENT_BITS rows.
REFINEMENT_BITS = 10

# The range of offsets p with p >> level == cell_id, as (level, cell_id).
type _Cell = tuple[int, int]


class _Boundaries:
    """A lazily loaded index of the offsets at which groups start.

    Between two adjacent known boundaries lies either a single group or an unrefined cell.
    """

    def __init__(
        self, group_starts: DataFrame, total: int, rows: int, refinement_bits: int
    ):
        self._starts = group_starts
        self._zoom_bits = refinement_bits
        self.total = total
        self.rows_before = {0: 0, total: rows}
        self._known = sorted(self.rows_before)
        self._cell_after: dict[int, _Cell] = {0: (total.bit_length(), 0)}

    def _known_up_to(self, offset: int) -> int:
        return self._known[bisect_right(self._known, offset) - 1]

    def greedy_cuts(self, capacity: int, num_shards: int) -> list[int]:
        """Return greedy shard end offsets, assuming unrefined cells can be split anywhere."""
        cuts = [0]
        for _ in range(num_shards):
            max_end = cuts[-1] + capacity
            boundary = self._known_up_to(max_end)
            cuts.append(max_end if boundary in self._cell_after else boundary)
        return cuts[1:]

    def look_around(self, offsets: list[int]) -> None:
        """Refine the cells at these offsets, fetching each subcell's first and last boundary."""
        ids_by_level = defaultdict(list)
        for boundary in set(map(self._known_up_to, offsets)):
            level, cell_id = self._cell_after.pop(boundary)
            ids_by_level[level].append(cell_id)
        subcells = reduce(
            DataFrame.union, (self._parts(*cells) for cells in ids_by_level.items())
        )
        for (
            level,
            cell_id,
            count,
            first,
            first_row,
            last,
            last_row,
        ) in subcells.collect():
            self.rows_before |= {first: first_row, last: last_row}
            if count > 2:
                self._cell_after[first] = (level, cell_id)
        self._known = sorted(self.rows_before)

    def _parts(self, level: int, cell_ids: list[int]) -> DataFrame:
        child_level = max(level - self._zoom_bits, 0)
        bounds = [
            agg(name)
            for agg in (F.min, F.max)
            for name in ("size_before", "rows_before")
        ]
        return (
            self._starts.filter(F.shiftright("size_before", level).isin(cell_ids))
            .groupBy(F.shiftright("size_before", child_level).alias("number"))
            .agg(F.count("*"), *bounds)
            .select(F.lit(child_level), "*")
        )


def _minimax_cuts(boundaries: _Boundaries, num_shards: int) -> list[int]:
    """Return the shard end offsets at the smallest feasible capacity.

    The feasibility check is optimistic and never rejects a feasible capacity, so each search gives
    a lower bound. The bound is attained once every cut is an actual group boundary.
    """
    low = 0
    while True:
        high = boundaries.total
        while low < high:
            middle = (low + high) // 2
            if boundaries.greedy_cuts(middle, num_shards)[-1] == boundaries.total:
                high = middle
            else:
                low = middle + 1
        cuts = boundaries.greedy_cuts(low, num_shards)
        unverified_cuts = [cut for cut in cuts if cut not in boundaries.rows_before]
        if not unverified_cuts:
            return cuts
        boundaries.look_around(unverified_cuts)


def assign_shards(
    df: DataFrame,
    group: Column,
    size: Column,
    num_shards: int,
    refinement_bits: int = REFINEMENT_BITS,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns, keeping each ``group`` in a single shard.

    The split of the ordered groups minimises the largest per-shard sum of ``size``. Shards fill in
    order, so trailing shards may be empty if groups are few or heavily skewed. Slots are ordered by
    group and ``doc_id``; tied and duplicate rows get distinct slots. Null is a regular group key.
    Sizes that are null or below 1 count as 1. Existing ``shard`` and ``slot`` columns are replaced
    and all others are preserved. Empty input gives empty output. Rows of a very large group are
    numbered in parallel across tasks.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    keyed = wrap_rows(
        df,
        group=group,
        doc_id=F.col("doc_id"),
        serial=F.monotonically_increasing_id(),
        size=F.greatest(size.cast("long"), F.lit(1)),
        rows=F.lit(1),
    )
    keyed = materialize(keyed)
    total, rows = collect_single_row(
        keyed.agg(F.zeroifnull(F.sum("size")), F.count("*"))
    )
    with_offsets = with_running_stats(
        keyed, [], ["group", "doc_id", "serial"], ["size", "rows"], ["group"]
    )
    is_group_start = (F.col("rows_before") == 0) | ~F.col("group").eqNullSafe(
        F.col("group_previous")
    )
    with_offsets = with_offsets.withColumn("opens", is_group_start)
    with_offsets = materialize(
        with_offsets.select("row", "size_before", "rows_before", "opens")
    )

    boundaries = _Boundaries(with_offsets.filter("opens"), total, rows, refinement_bits)
    cuts = _minimax_cuts(boundaries, num_shards)
    first_rows = F.lit([boundaries.rows_before[cut] for cut in [0, *cuts]]).cast(
        "array<bigint>"
    )
    preceding_cuts = F.filter(
        F.lit(cuts).cast("array<bigint>"), lambda cut: cut <= F.col("size_before")
    )
    assigned = with_offsets.withColumn("shard", F.size(preceding_cuts))
    assigned = assigned.withColumn(
        "slot", F.col("rows_before") - first_rows[F.col("shard")]
    )
    return unwrap_rows(assigned, "shard", "slot")


def build_shard_manifest(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return doc_id, size, text_crc32, shard and slot for each row, without shuffling the text.

    A document's size is its UTF-8 byte length plus one for a separator. Identical texts share a
    shard, and null text is treated as empty. Other columns are ignored, and empty input gives empty
    output.
    """
    text = null_to_empty("text")
    metadata = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    return assign_shards(metadata, F.col("digest"), F.col("size"), num_shards).drop(
        "digest"
    )

"""Pair each document with the next one in id order, shuffling the texts only once."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.columns import constant_array
from tallywell.llm.rows import wrap_rows, unwrap_rows
from tallywell.operators.joins import get_shuffle_partitions

ROWS_PER_RANGE = 5000

# Caps the list of range bounds sent to tasks. Once the cap is reached, each range holds more rows.
_MOST_RANGES = 200_000


def _find_range_index(bounds: Sequence[int]) -> Column:
    """Count the ascending bounds below ``doc_id`` using binary search. A null id maps to 0."""
    bounds_col = constant_array(bounds, "bigint")
    steps = constant_array(
        (1 << bit for bit in reversed(range(len(bounds).bit_length()))), "int"
    )

    def advance(acc: Column, step: Column) -> Column:
        return acc + F.when(
            F.get(bounds_col, acc + step - 1) < F.col("doc_id"), step
        ).otherwise(0)

    return F.aggregate(steps, F.lit(0), advance)


def _range_upper_bounds(docs: DataFrame) -> list[int]:
    """Split the ids into ranges of similar row count and return each range's max id, ascending."""
    target = max(
        math.ceil(docs.count() / ROWS_PER_RANGE),
        get_shuffle_partitions(docs.sparkSession),
    )
    num_ranges = min(target, _MOST_RANGES)
    quantiles = docs.approxQuantile(
        "doc_id", [n / num_ranges for n in range(1, num_ranges)], 0.1 / num_ranges
    )
    range_index = _find_range_index(sorted({min(int(q), 2**63 - 1) for q in quantiles}))
    max_ids = docs.groupBy(range_index.alias("range")).agg(F.max("doc_id")).collect()
    return sorted(max_id for _, max_id in max_ids if max_id is not None)


def with_next_doc(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``next_<column>`` from the next lower ``doc_id``, wrapping from lowest to highest.

    Each id range is a separate partition, and its highest row is replicated to the range above.

    Null ids sort last and duplicate ids are ordered by the values of ``columns``, so the result is
    deterministic. Every row is returned once with all its columns, though existing columns with the
    new names are replaced. If all ids are null, the last row has no successor. Empty input produces
    empty output.
    """
    upper_bounds = _range_upper_bounds(docs)
    num_ranges = max(len(upper_bounds), 1)
    range_id = F.col("home")
    rows = wrap_rows(docs, doc_id=F.col("doc_id"), home=_find_range_index(upper_bounds))
    is_boundary = F.col("doc_id") == F.get(
        constant_array(upper_bounds, "bigint"), range_id
    )
    targets = F.when(
        is_boundary, F.array(range_id, (range_id + 1) % num_ranges)
    ).otherwise(F.array(range_id))
    exploded = rows.select(
        "row", "doc_id", F.posexplode_outer(targets).alias("is_guest", "range")
    )

    source_cols = {f"next_{name}": F.col("row")[name] for name in columns}
    window = Window.partitionBy("range").orderBy(
        "is_guest", F.desc("doc_id"), *source_cols.values()
    )
    lead_cols = {
        name: F.lead(value).over(window) for name, value in source_cols.items()
    }
    paired = exploded.repartitionById(num_ranges, "range").withColumns(lead_cols)
    return unwrap_rows(paired.filter("is_guest = 0"), *source_cols)

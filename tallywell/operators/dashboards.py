"""Aggregate tables for an interactions dashboard, built from events with ``event_id``, ``ts`` and
``reader_id``. Rows with the same ``event_id`` are duplicates and are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.dates import date_of, period_start
from tallywell.functions.numeric import safe_divide
from tallywell.operators.distinct import (
    SKETCH_BITS,
    count_bits,
    count_distinct_ids,
    build_id_bitmaps,
    merge_partitioned_bitmaps,
)
from tallywell.operators.grouping import repartition_by_keys
from tallywell.operators.joins import null_safe_join
from tallywell.operators.ordering import with_ranks
from tallywell.operators.reshape import stack_periods
from tallywell.operators.summaries import share_of_total
from tallywell.workspace import materialize


def daily_interactions(
    events: DataFrame, dims: Sequence[str], rows: int | None = None
) -> DataFrame:
    """Count interactions and readers per ``event_date`` and ``dims``, with daily interaction share.

    ``rows`` is an optional row count for ``events``; it saves a scan and never affects the result.
    """
    counts = count_distinct_ids(
        events.withColumn("event_date", date_of("ts")),
        ["event_date", *dims],
        {"interactions": "event_id", "readers": "reader_id"},
        rows,
    )
    return counts.withColumn(
        "day_share", share_of_total("interactions", ["event_date"])
    )


def card_engagement(
    events: DataFrame, dims: Sequence[str], grain: str = "week"
) -> DataFrame:
    """Count shows, clicks and reads per card, ranked by engaged readers per period and ``dims``.

    An engaged reader has a click or a read. Clicks can occur without a show, so rates may exceed 1.
    """
    event_type = F.col("event_type")
    event_id = F.col("event_id")
    id_cols = {
        f"{name}s": F.when(event_type == name, event_id)
        for name in ("show", "click", "read")
    }
    id_cols["engaged_readers"] = F.when(
        event_type.isin("click", "read"), F.col("reader_id")
    )
    dated_df = events.withColumns(
        {"period_start": period_start("ts", grain), **id_cols}
    )
    group_keys = ["period_start", *dims]
    cards = materialize(
        count_distinct_ids(
            dated_df, [*group_keys, "card_id"], dict(zip(id_cols, id_cols))
        )
    )
    rates = {
        "click_rate": safe_divide("clicks", "shows"),
        "read_rate": safe_divide("reads", "clicks"),
    }
    return with_ranks(
        cards.withColumns(rates), ["engaged_readers"], group_keys, "leaderboard"
    )


def _explode_grouping_sets(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    grouping_ids = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dims) - 1)))
    masked_dims = {
        name: F.when(F.getbit("rolled_up", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(dims))
    }
    return df.withColumn("rolled_up", grouping_ids).withColumns(masked_dims)


def dashboard_cube(
    events: DataFrame, dims: Sequence[str], grain: str = "week"
) -> DataFrame:
    """Count interactions and exact distinct readers per period for every grouping set of ``dims``.

    Distinct readers are not additive, so a dashboard needs them precomputed. A rolled-up dimension
    is null and has its bit set in ``rolled_up``; the last of ``dims`` is the least significant bit.
    """
    dated_df = events.withColumn("period_start", period_start("ts", grain))
    base_keys = ["period_start", *dims]
    cube_keys = ["period_start", "rolled_up", *dims]
    row_count = events.count()
    counts = count_distinct_ids(
        dated_df, base_keys, {"interactions": "event_id"}, row_count
    )
    interactions = (
        _explode_grouping_sets(counts, dims)
        .groupBy(*cube_keys)
        .agg(F.sum("interactions").alias("interactions"))
    )
    bitmaps = build_id_bitmaps(dated_df, base_keys, {"readers": "reader_id"}, row_count)
    # Partition by bitmap word (64 readers) so every grouping set is merged within a partition:
    # rows are exploded after the shuffle instead of before it.
    partitioned_bitmaps = repartition_by_keys(
        bitmaps, ["period_start", "word"], row_count * 2 ** len(dims)
    )
    cube_bitmaps = merge_partitioned_bitmaps(
        _explode_grouping_sets(partitioned_bitmaps, dims), cube_keys
    )
    return null_safe_join(
        interactions, count_bits(cube_bitmaps, cube_keys, ["readers"]), cube_keys
    )


def build_daily_reach_sketches(events: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Build exact interaction counts and a fixed-size HLL reader sketch per day and ``dims``."""
    group_keys = ["event_date", *dims]
    dated_df = events.withColumn("event_date", date_of("ts"))
    counts = count_distinct_ids(dated_df, group_keys, {"interactions": "event_id"})
    sketch = F.hll_sketch_agg("reader_id", SKETCH_BITS).alias("reader_sketch")
    return null_safe_join(counts, dated_df.groupBy(*group_keys).agg(sketch), group_keys)


def reach_by_period(
    daily_sketches: DataFrame,
    dims: Sequence[str],
    grains: Sequence[str] = ("day", "week", "month"),
) -> DataFrame:
    """Roll up ``build_daily_reach_sketches`` output to interactions and estimated readers per period."""
    return (
        stack_periods(
            daily_sketches,
            [*dims, "interactions", "reader_sketch"],
            "event_date",
            grains,
        )
        .groupBy("grain", "period_start", *dims)
        .agg(
            F.sum("interactions").alias("interactions"),
            F.hll_sketch_estimate(F.hll_union_agg("reader_sketch")).alias("readers"),
        )
    )

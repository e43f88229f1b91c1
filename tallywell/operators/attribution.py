"""Multi-touch conversion attribution using an absorbing Markov chain.

Each user's visits are split into paths after every visit that is followed by a purchase. The path
transitions define a chain from the start state, through channels, to conversion or drop-off. A
channel's removal effect is the fraction of conversions lost if entering that channel always led to
drop-off (Anderl et al., 2016).

Paths are never collected: each transition needs only the previous row, and rows are sorted in
ranges, so a user can have any number of them. Only counts per channel pair reach the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.numeric import total
from tallywell.operators.acquisition import deduplicate_orders
from tallywell.operators.cleaning import drop_duplicate_rows
from tallywell.operators.ordering import with_running_stats
from tallywell.workspace import materialize

# The chain is solved as a dense matrix, which takes 32 MB at this number of channels.
MAX_CHANNELS = 2000

_EFFECT_TOLERANCE = 1e-12


def count_path_steps(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count transitions by ``step`` (start, move or conversion), ``from_channel`` and ``channel``.

    Each purchase is matched to the latest visit at or before it, and ignored if there is none.
    ``converting`` counts the steps on paths that end in a purchase. Conversion rows hold ``revenue``.
    """
    touchpoints = drop_duplicate_rows(visits, "visit_id", ["user_id", "ts", "channel"])
    orders = deduplicate_orders(purchases)
    events = touchpoints.unionByName(orders, allowMissingColumns=True).withColumns(
        {
            "visits": F.isnotnull("visit_id").cast("int"),
            "orders": F.isnotnull("order_id").cast("int"),
        }
    )
    sort_keys = ["ts", "orders", "visit_id", "order_id"]
    sequenced_events = with_running_stats(
        events, ["user_id"], sort_keys, ["visits", "orders"], ["visit_id", "channel"]
    )
    is_visit = F.isnotnull("visit_id")
    follows_visit = F.isnotnull("visit_id_previous")
    step_type = (
        F.when(~is_visit, "conversion").when(follows_visit, "move").otherwise("start")
    )
    # Additional purchases after the same visit contribute revenue but do not count as transitions.
    is_transition = is_visit | follows_visit
    leads_to_order = F.expr("orders_before < orders_total")
    return (
        sequenced_events.filter(is_visit | (F.col("visits_before") > 0))
        .groupBy(
            step_type.alias("step"),
            F.col("channel_previous").alias("from_channel"),
            "channel",
        )
        .agg(
            F.count_if(is_transition).alias("steps"),
            F.count_if(is_transition & leads_to_order).alias("converting"),
            total("revenue").alias("revenue"),
        )
    )


def removal_effects(
    starts: np.ndarray, transitions: np.ndarray, conversions: np.ndarray
) -> np.ndarray:
    """Compute each channel's removal effect from step counts.

    Visits followed by neither a transition nor a conversion are drop-offs. Removing a channel loses
    the probability of reaching it times the probability of converting from it. Both come from the
    chain's fundamental matrix, so a single inversion covers all channels.
    """
    visits = starts + transitions.sum(axis=0)
    fundamental_matrix = np.linalg.inv(
        np.eye(len(visits)) - transitions / visits[:, None]
    )
    conversion_probs = fundamental_matrix @ (conversions / visits)
    paths_reaching = starts @ fundamental_matrix / fundamental_matrix.diagonal()
    effects = paths_reaching * conversion_probs / (starts @ conversion_probs)
    return np.where(effects < _EFFECT_TOLERANCE, 0.0, effects.clip(max=1))


def attribute_paths(steps: DataFrame, max_channels: int = MAX_CHANNELS) -> DataFrame:
    """Compute first-touch, last-touch and Markov attribution from ``count_path_steps`` output.

    Returns one row per channel, including the null channel. ``first_touch`` and ``last_touch`` count
    the converting paths that start and end with it. ``credited_conversions`` and ``credited_revenue``
    allocate the totals in proportion to ``removal_effect``; all three are null if there are no
    conversions. Raises ``ValueError`` if there are more than ``max_channels`` channels.
    """
    steps = materialize(steps)
    channels_df = (
        steps.filter("step <> 'conversion'")
        .select("channel")
        .distinct()
        .orderBy("channel")
    )
    channels = [channel for (channel,) in channels_df.take(max_channels + 1)]
    if len(channels) > max_channels:
        raise ValueError(f"there are more than max_channels={max_channels} channels")

    channel_index = {channel: i for i, channel in enumerate(channels)}
    starts, first_touch, last_touch = np.zeros((3, len(channels)), np.int64)
    transitions = np.zeros((len(channels), len(channels)))
    revenue = 0
    for row in steps.toLocalIterator():
        revenue += row.revenue
        if row.step == "start":
            starts[channel_index[row.channel]] = row.steps
            first_touch[channel_index[row.channel]] = row.converting
        elif row.step == "move":
            transitions[channel_index[row.from_channel], channel_index[row.channel]] = (
                row.steps
            )
        elif row.steps:
            last_touch[channel_index[row.from_channel]] = row.steps

    markov_arrays = [pa.nulls(len(channels), pa.float64())] * 3
    if last_touch.any():
        effects = removal_effects(starts, transitions, last_touch)
        markov_arrays = [
            effects,
            *np.outer([last_touch.sum(), float(revenue)], effects / effects.sum()),
        ]
    columns = {
        "channel": pa.array(channels, pa.string()),
        "first_touch": first_touch,
        "last_touch": last_touch,
        **dict(
            zip(
                ("removal_effect", "credited_conversions", "credited_revenue"),
                markov_arrays,
            )
        ),
    }
    return steps.sparkSession.createDataFrame(pa.table(columns))

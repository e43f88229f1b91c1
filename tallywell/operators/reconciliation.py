"""Reconcile two sources with no shared id, such as orders and logged events, by user and timestamp.

Only the lowest id among a user's rows with the same timestamp can match, so rows are first
deduplicated by user and timestamp. They are then partitioned into overlapping time slots, which
avoids both loading a skewed user's whole history into one task and joining all nearby row pairs.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.dates import date_of, time_slot
from tallywell.functions.numeric import sum_money, safe_divide
from tallywell.workspace import materialize

_TOLERANCES_PER_SLOT = 12
_ID_COLUMNS = ("order_id", "event_id")


def _nearest_in_slot(id_col: str) -> Column:
    """Return the ``gap``, ``id`` and ``ts`` of the slot's nearest row with a non-null ``id_col``."""
    record = F.when(F.isnotnull(id_col), F.struct(F.col(id_col).alias("id"), "ts"))
    candidates = []
    for sort_order in (F.asc("ts"), F.desc("ts")):
        neighbour = F.last(record, True).over(
            Window.partitionBy("user_id", "slot").orderBy(sort_order)
        )
        gap = F.abs(F.col("ts") - neighbour["ts"]).alias("gap")
        candidate = F.struct(
            gap, neighbour["id"].alias("id"), neighbour["ts"].alias("ts")
        )
        candidates.append(F.when(neighbour.isNotNull(), candidate))
    return F.least(*candidates)


def match_mutual_nearest(
    orders: DataFrame, events: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Match each user's orders and events that are mutual nearest neighbours in time.

    Returns ``order_id``, ``event_id`` and ``event_ts`` for pairs at most ``tolerance`` apart. Ties
    are broken by the lowest id, and rows with a null ``user_id`` never match.
    """
    timeline = (
        orders.unionByName(events, allowMissingColumns=True)
        .filter(F.isnotnull("user_id"))
        .groupBy("user_id", "ts")
        .agg(*(F.min(name).alias(name) for name in _ID_COLUMNS))
    )
    # Pad slots by two tolerances: an order's matching event is within one tolerance of the order,
    # and that event's nearest order is within two.
    slot_seconds = max(int(tolerance.total_seconds()), 1) * _TOLERANCES_PER_SLOT
    slot_bounds = (
        time_slot(F.col("ts") + offset * tolerance, slot_seconds) for offset in (-2, 2)
    )
    with_nearest = timeline.withColumn(
        "slot", F.explode(F.sequence(*slot_bounds))
    ).withColumns(
        {"order": _nearest_in_slot("order_id"), "event": _nearest_in_slot("event_id")}
    )
    # Mutual nearest neighbours have no rows between them, so only adjacent rows need checking.
    adjacent_window = (
        Window.partitionBy("user_id", "slot").orderBy(F.desc("ts")).rowsBetween(-1, 1)
    )
    reverse_matches = F.collect_list(F.array("event_id", "order.id")).over(
        adjacent_window
    )
    is_mutual = F.array_contains(reverse_matches, F.array("event.id", "order_id"))
    return (
        with_nearest.withColumn("is_mutual", is_mutual)
        .filter(
            F.isnotnull("order_id") & (F.col("slot") == time_slot("ts", slot_seconds))
        )
        .filter(F.col("is_mutual") & (F.col("event.gap") <= tolerance))
        .select("order_id", "event.id", "event.ts")
        .toDF("order_id", "event_id", "event_ts")
    )


def reconcile(orders: DataFrame, events: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return every order and event once, with a ``status`` of matched, not_logged or no_order.

    ``orders`` needs a unique ``order_id`` plus ``user_id``, ``ts`` and ``revenue``. ``events`` needs
    a unique ``event_id`` plus ``user_id`` and ``ts``. Rows left unmatched by
    ``match_mutual_nearest`` do not get a second matching pass.
    """
    orders = materialize(orders.select("order_id", "user_id", "ts", "revenue"))
    events = materialize(events.select("event_id", "user_id", "ts"))
    matches = materialize(match_mutual_nearest(orders, events, tolerance))
    joined_orders = orders.withColumnRenamed("ts", "order_ts").join(
        matches, "order_id", "left"
    )
    unmatched_events = events.withColumnRenamed("ts", "event_ts").join(
        matches, "event_id", "left_anti"
    )
    status = F.when(F.isnull("order_id"), "no_order").when(
        F.isnull("event_id"), "not_logged"
    )
    return joined_orders.unionByName(unmatched_events, allowMissingColumns=True).select(
        *_ID_COLUMNS,
        "user_id",
        "order_ts",
        "event_ts",
        "revenue",
        status.otherwise("matched").alias("status"),
    )


def daily_coverage(reconciled: DataFrame) -> DataFrame:
    """Compute order counts, logging coverage, unlogged revenue and unmatched events per ``dt``."""
    status = F.col("status")
    daily = reconciled.groupBy(
        date_of(F.coalesce("order_ts", "event_ts")).alias("dt")
    ).agg(
        F.count("order_id").alias("orders"),
        F.count_if(status == "matched").alias("logged_orders"),
        sum_money(F.when(status == "not_logged", F.col("revenue"))).alias(
            "unlogged_revenue"
        ),
        F.count_if(status == "no_order").alias("events_without_order"),
    )
    return daily.withColumn("coverage", safe_divide("logged_orders", "orders"))

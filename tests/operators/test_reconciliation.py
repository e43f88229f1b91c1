"""Test reconciliation of orders and logged events against a brute-force reference."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallywell.operators.reconciliation import daily_coverage, reconcile

ORDER_SCHEMA = "order_id long, user_id long, ts timestamp_ntz, revenue decimal(18,2)"
EVENT_SCHEMA = "event_id long, user_id long, ts timestamp_ntz"


def run_reconciliation(
    table, orders: list[tuple], events: list[tuple], tolerance_minutes: int
):
    """Reconcile orders and events given as (user, minute) tuples, using list indexes as IDs."""
    order_rows, event_rows = (
        [
            (n, user, datetime(2024, 1, 1) + timedelta(minutes=m))
            for n, (user, m) in enumerate(rows)
        ]
        for rows in (orders, events)
    )
    orders_df = table(ORDER_SCHEMA, [(*row, Decimal(5)) for row in order_rows])
    return reconcile(
        orders_df, table(EVENT_SCHEMA, event_rows), timedelta(minutes=tolerance_minutes)
    )


def test_unmatched_rows_get_no_second_matching_pass(table):
    orders = [(1, 0), (1, 10), (2, 0), (3, 1430)]
    events = [(1, 9), (1, 20), (None, 0), (3, 1460)]
    reconciled = run_reconciliation(table, orders, events, 30)
    assert {
        (row.order_id, row.event_id, row.status) for row in reconciled.collect()
    } == {
        *((1, 0, "matched"), (3, 3, "matched")),
        *((0, None, "not_logged"), (2, None, "not_logged")),
        *((None, 1, "no_order"), (None, 2, "no_order")),
    }
    assert daily_coverage(reconciled).collect() == [
        (date(2024, 1, 1), 4, 2, 10, 2, 0.5)
    ]


def test_dense_rows_with_ties_across_time_buckets(table, any_scale):
    rng = random.Random(0)
    user_minutes = [(rng.choice([1, 1, 2]), rng.randrange(900)) for _ in range(800)]
    orders = user_minutes[:400]
    events = user_minutes[400:]

    def find_nearest(rows: list[tuple], candidates: list[tuple]) -> list[int | None]:
        gaps = (
            [
                (abs(minute - row_minute), n)
                for n, (user, minute) in enumerate(candidates)
                if user == row_user
            ]
            for row_user, row_minute in rows
        )
        return [n if gap <= 3 else None for gap, n in map(min, gaps)]

    nearest_events = find_nearest(orders, events)
    nearest_orders = find_nearest(events, orders)
    matches = {
        (o, e)
        for o, e in enumerate(nearest_events)
        if e is not None and nearest_orders[e] == o
    }
    rows = run_reconciliation(table, orders, events, 3).collect()
    assert {row[:2] for row in rows if row.status == "matched"} == matches
    assert len(rows) == len(orders) + len(events) - len(matches)

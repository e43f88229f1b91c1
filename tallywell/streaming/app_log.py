"""Ingest raw app log files into a typed, deduplicated event table.

Loads are append-only. Valid events go to ``events``, partitioned by date, and the rest to
``quarantine``. If a load contains an earlier-received copy of a stored event, the stored row gets
a tombstone in ``withdrawn``, and the readers in this module filter it out.

Deduplication never scans the history of those tables. A load reads a narrow ``index``, pruned to
the id ranges in its input, and indexes only the events it writes.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.functions.dates import date_of
from tallywell.operators.cleaning import dedup_exact
from tallywell.operators.joins import join_dimension, null_safe_join
from tallywell.sources import results
from tallywell.sources.event_log import scan_event_log
from tallywell.sources.results import WriteMode, read_folders, read_result, save_result
from tallywell.streaming.state import DeltaState
from tallywell.workspace import materialize

# The top-level keys of ``props`` that become columns, with their types.
SHOP_PROPERTIES = {"sku": "string", "amount": "double"}

# A longer delay between event time and receipt is treated as a client clock error.
MAX_EVENT_DELAY = timedelta(hours=720)

# Malformed lines have no event id, so they are deduplicated by their raw text.
_DEDUP_KEYS = ["event_id", "unreadable_line"]

# The index is partitioned by ranges of 2**22 ids. Ranges wrap around to cap the partition count.
_ID_RANGE_BITS = 22
_NUM_ID_RANGES = 1 << 14

_RECEIPT_SCHEMA = "event_id bigint, unreadable_line string, received_at timestamp_ntz"
_INDEXED = "_INDEXED"
_DEDUP_INDEX = DeltaState(
    schema=f"{_RECEIPT_SCHEMA}, id_range bigint",
    partition_by="id_range",
    combine=lambda df: df.groupBy(*_DEDUP_KEYS, "id_range").agg(
        F.min("received_at").alias("received_at")
    ),
)


def _validation_status() -> Column:
    delay = F.col("received_at") - F.col("ts")
    return (
        F.when(F.col("unreadable_line").isNotNull(), "unreadable")
        .when(F.col("user_id").isNull(), "no_user")
        .when(F.col("event_type").isNull(), "no_type")
        .when(~delay.between(timedelta(0), MAX_EVENT_DELAY), "bad_clock")
        .otherwise("ok")
    )


def _read_current_rows(
    spark: SparkSession, output_dir: str, table: str, properties: Mapping[str, str]
) -> DataFrame:
    columns = [
        "event_id bigint, user_id bigint, ts timestamp_ntz, received_at timestamp_ntz",
        "event_type string, platform string",
        *(f"`{key}` {data_type}" for key, data_type in properties.items()),
        "unreadable_line string, status string, event_date date",
    ]
    df = read_result(spark, f"{output_dir}/{table}", ", ".join(columns))
    tombstones = read_result(
        spark, f"{output_dir}/withdrawn", "event_id bigint, received_at timestamp_ntz"
    )
    return df.join(tombstones, tombstones.columns, "left_anti").select(*df.columns)


def read_events(
    spark: SparkSession,
    output_dir: str,
    properties: Mapping[str, str] = SHOP_PROPERTIES,
) -> DataFrame:
    """Return the valid events. Filtering on ``event_date`` enables partition pruning."""
    return _read_current_rows(spark, output_dir, "events", properties)


def read_quarantine(
    spark: SparkSession,
    output_dir: str,
    properties: Mapping[str, str] = SHOP_PROPERTIES,
) -> DataFrame:
    """Return the invalid events and malformed lines, with the reason in ``status``."""
    return _read_current_rows(spark, output_dir, "quarantine", properties)


def _with_id_range(df: DataFrame) -> DataFrame:
    id_range = F.pmod(F.shiftright("event_id", _ID_RANGE_BITS), F.lit(_NUM_ID_RANGES))
    return df.withColumn("id_range", F.coalesce(id_range, F.lit(-1)))


def _update_index(spark: SparkSession, output_dir: str) -> None:
    """Index the rows committed by the last load, unless they are already marked as indexed.

    This runs at both the start and the end of a load, so a failure at any point is recoverable.
    """
    pending = {
        version: read_folders(spark, path, [version], _RECEIPT_SCHEMA)
        for path in (f"{output_dir}/events", f"{output_dir}/quarantine")
        if (version := results.latest_version(spark, path))
        and not results.has_mark(spark, version, _INDEXED)
    }
    if pending:
        _DEDUP_INDEX.merge(
            _with_id_range(reduce(DataFrame.union, pending.values())),
            f"{output_dir}/index",
        )
    for version in pending:
        results.write_marker(spark, version, _INDEXED)


def _find_stored_duplicates(incoming: DataFrame, output_dir: str) -> DataFrame:
    """Return the keys and stored ``received_at`` of incoming events that are already stored.

    ``stands`` is false if the incoming copy was received earlier and supersedes the stored row.
    """
    candidates = _DEDUP_INDEX.touched_by(
        _with_id_range(incoming), f"{output_dir}/index"
    )
    incoming_keys = incoming.select(
        *_DEDUP_KEYS, F.col("received_at").alias("received_again")
    )
    is_superseded = F.coalesce(
        F.col("received_again") < F.col("received_at"), F.lit(False)
    )
    matches = (
        null_safe_join(candidates, incoming_keys, _DEDUP_KEYS, "inner")
        .groupBy(*incoming_keys.columns)
        .agg(F.min("received_at").alias("received_at"))
    )
    return matches.select(*_DEDUP_KEYS, "received_at", (~is_superseded).alias("stands"))


def ingest_app_log(
    spark: SparkSession,
    files: Sequence[str],
    output_dir: str,
    properties: Mapping[str, str] = SHOP_PROPERTIES,
) -> None:
    """Load JSON Lines files or folders, keeping the earliest-received copy of each event.

    Files may be loaded in any order and any number of times.
    """
    _update_index(spark, output_dir)
    raw_events = scan_event_log(spark, files, properties)
    incoming = materialize(
        dedup_exact(raw_events, _DEDUP_KEYS, ["received_at"]).drop("copies")
    )
    duplicates = materialize(_find_stored_duplicates(incoming, output_dir))

    # Write tombstones first, so a failure leaves missing rows for the retry, never duplicates.
    superseded = duplicates.filter("NOT stands").select("event_id", "received_at")
    if not superseded.isEmpty():
        save_result(superseded, f"{output_dir}/withdrawn", mode=WriteMode.APPEND)

    new_events = join_dimension(
        incoming,
        duplicates.filter("stands").select(*_DEDUP_KEYS),
        _DEDUP_KEYS,
        "left_anti",
    )
    validated = new_events.withColumns(
        {"status": _validation_status(), "event_date": date_of("ts")}
    )
    valid = validated.filter("status = 'ok'")
    invalid = validated.filter("status <> 'ok'")
    save_result(valid, f"{output_dir}/events", "event_date", WriteMode.APPEND)
    save_result(
        invalid.hint("rebalance"), f"{output_dir}/quarantine", mode=WriteMode.APPEND
    )
    _update_index(spark, output_dir)

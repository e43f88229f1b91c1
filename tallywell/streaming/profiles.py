"""User profiles, updated incrementally from batches of visits and purchases in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.operators.acquisition import FIRST_TOUCH_ATTRIBUTES, touch_struct
from tallywell.streaming.state import DeltaState


def _aggregate_by_user(facts: DataFrame) -> DataFrame:
    return facts.groupBy("user_id").agg(
        F.min("first").alias("first"),
        F.max("last_ts").alias("last_ts"),
        F.bool_or("is_payer").alias("is_payer"),
    )


# Buyers with no recorded visit are also stored, with a null first visit until one arrives.
_PROFILE_STATE = DeltaState(
    schema="""
        user_id bigint,
        first struct<ts: timestamp_ntz, visit_id: bigint,
                     channel: string, device: string, country: string>,
        last_ts timestamp_ntz, is_payer boolean""",
    combine=_aggregate_by_user,
)


def merge_profile_delivery(
    visits: DataFrame, purchases: DataFrame, output_dir: str
) -> None:
    """Upsert user profiles from a batch. A late-arriving visit may become a user's first visit.

    One row is written per user in the batch, regardless of how many users are already stored.
    """
    visit_updates = visits.select(
        "user_id", touch_struct().alias("first"), F.col("ts").alias("last_ts")
    )
    payer_updates = purchases.select("user_id", F.lit(True).alias("is_payer"))
    _PROFILE_STATE.merge(
        visit_updates.unionByName(payer_updates, allowMissingColumns=True),
        f"{output_dir}/users",
    )


def read_profiles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each visitor's first-touch attributes, first and last visit times, and payer flag."""
    visitors = _PROFILE_STATE.read(spark, f"{output_dir}/users").filter(
        F.col("first").isNotNull()
    )
    return visitors.select(
        "user_id",
        F.col("first.ts").alias("first_ts"),
        *(f"first.{name}" for name in FIRST_TOUCH_ATTRIBUTES),
        "last_ts",
        F.col("is_payer").isNotNull().alias("is_payer"),
    )

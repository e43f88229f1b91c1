"""Startup funding history and co-investment between funds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.numeric import MONEY_TOTAL_TYPE, money, safe_divide
from tallywell.operators.joins import join_dimension, salted_join
from tallywell.operators.ordering import with_running_stats
from tallywell.operators.pairs import pair_within_groups
from tallywell.workspace import materialize

_ROUND_KEYS = ["company_id", "round_id"]
_ROUND_ORDER = ["is_undated", "funded_on", "round_id"]


def funding_history(investments: DataFrame) -> DataFrame:
    """Return one row per startup funding round, numbered by date with undated rounds last.

    Each row has the number of funds, how many of them are new to the startup, the amount raised in
    the round and to date, and the days since the previous round.
    """
    stakes = materialize(
        investments.groupBy(*_ROUND_KEYS, "fund_id").agg(
            F.min("funded_on").alias("funded_on"), F.sum("amount").alias("amount")
        )
    )
    rounds = materialize(
        stakes.groupBy(*_ROUND_KEYS).agg(
            F.min("funded_on").alias("funded_on"),
            F.min("funded_on").isNull().alias("is_undated"),
            F.count("*").alias("funds"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("raised"),
        )
    )
    dated_stakes = salted_join(
        stakes.select(*_ROUND_KEYS, "fund_id"), rounds, _ROUND_KEYS
    )
    new_fund_counts = (
        dated_stakes.groupBy("company_id", "fund_id")
        .agg(F.min(F.struct(*_ROUND_ORDER))["round_id"].alias("round_id"))
        .groupBy(*_ROUND_KEYS)
        .agg(F.count("*").alias("new_funds"))
    )
    history = with_running_stats(
        rounds.join(new_fund_counts, _ROUND_KEYS, "left").withColumn(
            "fundings", F.lit(1)
        ),
        by=["company_id"],
        order=_ROUND_ORDER,
        sums=["fundings", "raised"],
        previous=["funded_on"],
    )
    return history.select(
        *_ROUND_KEYS,
        (F.col("fundings_before") + 1).cast("int").alias("round_no"),
        "funded_on",
        "funds",
        F.zeroifnull("new_funds").alias("new_funds"),
        "raised",
        money(money("raised_before") + money("raised")).alias("raised_to_date"),
        F.datediff("funded_on", "funded_on_previous").alias("days_since_previous"),
    )


def coinvestment(investments: DataFrame) -> DataFrame:
    """Return shared round and startup counts and the date range for each co-investing fund pair.

    ``overlap`` is the Jaccard similarity of the two funds' rounds. Pairs from a large syndicate are
    generated across many tasks and partially aggregated before the shuffle.
    """
    stakes = materialize(
        investments.groupBy(*_ROUND_KEYS, F.col("fund_id").alias("fund")).agg(
            F.min("funded_on").alias("paid_on")
        )
    )
    round_dates = stakes.groupBy(*_ROUND_KEYS).agg(F.min("paid_on").alias("funded_on"))
    dated_stakes = salted_join(stakes.drop("paid_on"), round_dates, _ROUND_KEYS)
    pair_stats = materialize(
        pair_within_groups(dated_stakes, ["fund"], [*_ROUND_KEYS, "funded_on"])
        .groupBy("fund_a", "fund_b")
        .agg(
            F.count("*").alias("shared_rounds"),
            F.count_distinct("company_id").alias("shared_startups"),
            F.min("funded_on").alias("first_shared"),
            F.max("funded_on").alias("last_shared"),
        )
    )
    round_counts = materialize(stakes.groupBy("fund").count())
    pairs = pair_stats
    for fund_col in ("fund_a", "fund_b"):
        pairs = join_dimension(
            pairs,
            round_counts.toDF(fund_col, f"of_{fund_col}"),
            [fund_col],
            skew_like=pair_stats,
        )
    overlap = safe_divide(
        "shared_rounds", F.expr("of_fund_a + of_fund_b - shared_rounds")
    )
    return pairs.select(*pair_stats.columns, overlap.alias("overlap"))

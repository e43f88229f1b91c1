"""Customer churn analysis. ``churn_col`` names a boolean column that is true for churned customers."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.numeric import safe_divide
from tallywell.operators.joins import null_safe_join, with_scalars
from tallywell.operators.quantiles import MEDIAN, summarize
from tallywell.operators.reshape import (
    NamedColumns,
    to_aliased_columns,
    ensure_groups,
    explode_structs,
    make_struct,
    stack,
    stack_labels,
    stack_measures,
)
from tallywell.operators.significance import mann_whitney, t_test
from tallywell.operators.summaries import share_of_total


def segment_users(
    df: DataFrame, rules: Mapping[str, str], default: str = "other"
) -> DataFrame:
    """Add a ``segment`` column with the name of the first rule whose SQL condition matches the row."""
    matches = (F.when(F.expr(condition), name) for name, condition in rules.items())
    return df.withColumn("segment", F.coalesce(*matches, F.lit(default)))


def _churn_count_aggs(churn_col: str) -> list[Column]:
    return [F.count("*").alias("clients"), F.count_if(churn_col).alias("leavers")]


def _rank_by_churn_rate(
    segments: DataFrame, overall_rate: Column, min_size: int
) -> DataFrame:
    rate = safe_divide("leavers", "clients")
    rates = segments.withColumns(
        {"churn_rate": rate, "rate_ratio": safe_divide(rate, overall_rate)}
    )
    rank = F.rank().over(Window.orderBy(F.desc("churn_rate")))
    return rates.filter(F.col("clients") >= min_size).withColumn("churn_rank", rank)


def _overall_churn_rate(df: DataFrame, churn_col: str) -> Column:
    return df.agg(safe_divide(F.count_if(churn_col), F.count("*"))).scalar()


def churn_rate(
    df: DataFrame, churn_col: str, dims: Sequence[str], min_size: int = 1
) -> DataFrame:
    """Compute and rank the churn rate per combination of ``dims``, with its ratio to the overall rate."""
    segments = df.groupBy(*dims).agg(*_churn_count_aggs(churn_col))
    return _rank_by_churn_rate(segments, _overall_churn_rate(df, churn_col), min_size)


def rank_risk_segments(
    df: DataFrame, churn_col: str, attributes: NamedColumns, min_size: int = 30
) -> DataFrame:
    """Compute ``churn_rate`` for every segment defined by the values of one or two attributes."""
    counts = df.groupBy(*to_aliased_columns(attributes)).agg(
        *_churn_count_aggs(churn_col)
    )
    string_cols = {name: F.col(name).cast("string") for name in attributes}
    null_string = F.lit(None).cast("string")
    single_structs = [
        make_struct(
            attribute_a=a,
            value_a=string_cols[a],
            attribute_b=null_string,
            value_b=null_string,
        )
        for a in string_cols
    ]
    pair_structs = [
        make_struct(
            attribute_a=a, value_a=string_cols[a], attribute_b=b, value_b=string_cols[b]
        )
        for a, b in combinations(string_cols, 2)
    ]
    has_values = F.isnotnull("value_a") & (
        F.isnull("attribute_b") | F.isnotnull("value_b")
    )
    segments = (
        counts.select(
            "clients", "leavers", explode_structs([*single_structs, *pair_structs])
        )
        .filter(has_values)
        .groupBy("attribute_a", "value_a", "attribute_b", "value_b")
        .agg(F.sum("clients").alias("clients"), F.sum("leavers").alias("leavers"))
    )
    return _rank_by_churn_rate(segments, _overall_churn_rate(df, churn_col), min_size)


def _stack_feature_values(
    df: DataFrame, churn_col: str, features: Sequence[str]
) -> DataFrame:
    values = stack_measures(df, [churn_col], features, "feature")
    return ensure_groups(values, ({"feature": name} for name in features))


def build_churn_profile(
    df: DataFrame,
    churn_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compare churned (``leavers``) and retained (``stayers``) customers on each feature.

    Reports the mean and median of numeric features and the category shares of categorical features.
    """
    is_churned = F.col(churn_col)
    is_retained = ~F.col(churn_col)
    group_keys = ["feature", churn_col]
    summary = summarize(
        _stack_feature_values(df, churn_col, numeric_cols), "value", group_keys, MEDIAN
    )
    numeric_stats = (
        stack(summary, group_keys, ["mean", "median"], "statistic", "value")
        .groupBy("feature", "statistic")
        .agg(
            F.max(F.when(is_churned, F.col("value"))).alias("leavers"),
            F.max(F.when(is_retained, F.col("value"))).alias("stayers"),
        )
    )
    category_shares = (
        stack_labels(df, [churn_col], categorical_cols, "feature", "category")
        .groupBy("feature", "category")
        .agg(
            F.count_if(is_churned).alias("leavers"),
            F.count_if(is_retained).alias("stayers"),
        )
        .select(
            "feature",
            F.lit("share").alias("statistic"),
            "category",
            *(
                share_of_total(name, ["feature"]).alias(name)
                for name in ("leavers", "stayers")
            ),
        )
    )
    return category_shares.unionByName(numeric_stats, allowMissingColumns=True)


def _explode_populations(segmented: DataFrame, churn_col: str) -> DataFrame:
    """Emit each row once per population: ``in_segment``, ``in_all`` and, if churned, ``in_leavers``."""
    null_segment = F.lit(None).cast("string")
    memberships = [
        make_struct(population="in_segment", of=F.col("segment")),
        make_struct(population="in_leavers", of=F.col("segment")),
        make_struct(population="in_all", of=null_segment),
    ]
    exploded = segmented.select("*", explode_structs(memberships))
    members = exploded.filter(F.col(churn_col) | (F.col("population") != "in_leavers"))
    return members.drop("segment").withColumnRenamed("of", "segment")


def build_segment_profiles(
    df: DataFrame,
    churn_col: str,
    rules: Mapping[str, str],
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    default: str = "other",
) -> DataFrame:
    """Compute the ``build_churn_profile`` statistics for each non-empty ``segment_users`` segment.

    Statistics are reported for the segment (``in_segment``), its churned customers (``in_leavers``)
    and all rows (``in_all``). A segment is ``churn_prone`` if its churn rate exceeds the overall rate.
    """
    segmented = segment_users(df, rules, default)
    members = _explode_populations(segmented, churn_col)
    group_keys = ["segment", "population"]
    values = stack_measures(members, group_keys, numeric_cols, "feature")
    summary = summarize(values, "value", [*group_keys, "feature"], MEDIAN)
    numeric_stats = stack(
        summary, [*group_keys, "feature"], ["mean", "median"], "statistic", "value"
    )
    category_counts = (
        stack_labels(members, group_keys, categorical_cols, "feature", "category")
        .groupBy(*group_keys, "feature", F.lit("share").alias("statistic"), "category")
        .agg(F.count("*").alias("value"))
    )
    # Replicate the overall statistics to every segment, so each segment has a row for every category.
    target_segments = F.when(F.isnull("segment"), F.lit([*rules, default])).otherwise(
        F.array("segment")
    )
    pivoted_stats = (
        category_counts.unionByName(numeric_stats, allowMissingColumns=True)
        .withColumn("segment", F.explode(target_segments))
        .groupBy("segment", "feature", "statistic", "category")
        .pivot("population", ["in_segment", "in_leavers", "in_all"])
        .max("value")
    )
    segment_counts = segmented.groupBy("segment").agg(*_churn_count_aggs(churn_col))
    overall_counts = df.agg(*_churn_count_aggs(churn_col)).toDF(
        "all_clients", "all_leavers"
    )

    def build_stat_column(population: str, size_col: str) -> Column:
        share = F.when(
            F.col("statistic") == "share",
            safe_divide(F.zeroifnull(population), size_col),
        )
        return share.otherwise(F.col(population)).alias(population)

    return with_scalars(
        pivoted_stats.join(segment_counts, "segment"), overall_counts
    ).select(
        "segment",
        "feature",
        "statistic",
        "category",
        build_stat_column("in_segment", "clients"),
        build_stat_column("in_leavers", "leavers"),
        build_stat_column("in_all", "all_clients"),
        (
            safe_divide("leavers", "clients")
            > safe_divide("all_leavers", "all_clients")
        ).alias("churn_prone"),
    )


def run_churn_hypothesis_tests(
    df: DataFrame, churn_col: str, features: Sequence[str]
) -> DataFrame:
    """Run Student's t and Mann-Whitney U tests of churned vs. retained customers per ``feature``."""
    test_args = (
        _stack_feature_values(df, churn_col, features),
        "value",
        churn_col,
        True,
        False,
        ["feature"],
    )
    t_test_df = t_test(*test_args).select(
        "feature",
        F.col("n_a").alias("n_leavers"),
        F.col("n_b").alias("n_stayers"),
        F.col("mean_a").alias("mean_leavers"),
        F.col("mean_b").alias("mean_stayers"),
        "t",
        F.col("p_value").alias("t_p_value"),
    )
    u_test_df = mann_whitney(*test_args).select(
        "feature", "u", F.col("p_value").alias("u_p_value")
    )
    return null_safe_join(t_test_df, u_test_df, ["feature"])

"""Churn analyses for a bank's clients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.functions.numeric import floor_to, safe_divide
from tallywell.models.clusters import assign_clusters
from tallywell.models.propensity import (
    fit_propensity_model,
    with_holdout_flag,
    evaluate_ranking,
)
from tallywell.operators import churn, dependence, rules
from tallywell.operators.joins import join_dimension
from tallywell.operators.reshape import stack_measures
from tallywell.operators.significance import choose_test
from tallywell.sources.catalog import read_table
from tallywell.sources.results import publish, publish_all
from tallywell.workspace import materialize, new_run_folder

MEASUREMENTS = ("age", "credit_score", "balance", "salary")
NUMBERS = (*MEASUREMENTS, "n_products")
FLAGS = ("has_card", "is_active")
LABELS = ("city", "gender")
CATEGORIES = (*LABELS, *FLAGS)

# Rules are evaluated in order; each client is assigned to the first matching segment.
SEGMENT_RULES = {
    "inactive_multi_product": "NOT is_active AND n_products >= 3",
    "inactive_wealthy": "NOT is_active AND balance >= 500000",
    "men_in_fifties": "gender = 'M' AND age BETWEEN 50 AND 59",
    "no_card": "NOT has_card",
}

# Columns binned into quartiles for rule mining, mapped to their band column names.
QUARTILE_BANDS = {
    "credit_score": "score_band",
    "balance": "balance_band",
    "salary": "salary_band",
}

_UNBINNED = (*CATEGORIES, "n_products", "churned")


def _read_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_clients")


def churn_portrait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feature profiles of churned and retained clients."""
    return churn.build_churn_profile(
        _read_clients(spark, data_dir), "churned", NUMBERS, CATEGORIES
    )


def churn_segment_portraits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each segment and its churned clients against the bank; flag churn-prone segments."""
    clients = _read_clients(spark, data_dir)
    profiles = churn.build_segment_profiles(
        clients, "churned", SEGMENT_RULES, NUMBERS, CATEGORIES
    )
    return profiles.withColumnRenamed("in_all", "in_bank")


def churn_hypothesis_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churned and retained clients per feature with Student's t and Mann–Whitney U tests."""
    return churn.run_churn_hypothesis_tests(
        _read_clients(spark, data_dir), "churned", NUMBERS
    )


def churn_risk_segments(
    spark: SparkSession, data_dir: str, *, min_size: int = 30
) -> DataFrame:
    """Rank all segments defined by one or two client attributes by churn rate."""
    attributes = {
        "age_band": floor_to("age", 10),
        **{name: F.col(name) for name in (*CATEGORIES, "n_products")},
    }
    return churn.rank_risk_segments(
        _read_clients(spark, data_dir), "churned", attributes, min_size
    )


def churn_rule_search(
    spark: SparkSession, data_dir: str, *, min_size: int = 30, min_share: float = 0.005
) -> DataFrame:
    """Mine rules of any length, with no redundant conditions, that identify churn-prone clients.

    Rules are mined on 80% of the clients and validated on a holdout set of those whose ID is
    divisible by 5. Age is binned by decade; credit score, balance and salary by quartile.
    """
    clients = _read_clients(spark, data_dir)
    is_holdout = F.col("client_id") % 5 == 0
    quartiles = rules.quartile_bands(clients.filter(~is_holdout), list(QUARTILE_BANDS))
    bands = {
        "age_band": floor_to("age", 10).try_cast("int"),
        **{QUARTILE_BANDS[name]: band for name, band in quartiles.items()},
    }
    attributes = [*LABELS, "n_products", *FLAGS, *bands]
    mined_rules = rules.search_rules(
        clients.withColumns(bands),
        "churned",
        attributes,
        is_holdout,
        min_size,
        min_share,
    )
    metric_columns = (
        "clients",
        "leavers",
        "churn_rate",
        "held_clients",
        "held_leavers",
    )
    return mined_rules.toDF(*attributes, *metric_columns, "confirmed")


def hypothesis_test_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a statistical test for comparing churned and retained clients per city and feature."""
    clients = _read_clients(spark, data_dir)
    feature_values = stack_measures(
        clients, ["city", "churned"], (*NUMBERS, *FLAGS), "feature"
    )
    selected_tests = choose_test(
        feature_values, "value", "churned", True, False, ["city", "feature"]
    )
    return selected_tests.withColumnsRenamed({"n_a": "n_leavers", "n_b": "n_stayers"})


def client_contingency_chi2(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Run Pearson's chi-squared test of independence for every pair of client attributes."""
    return dependence.contingency_chi2(
        _read_clients(spark, data_dir), _UNBINNED, MEASUREMENTS, bins
    )


def client_phik_matrix(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute the φK correlation for every pair of client attributes, including churn."""
    return dependence.phik_matrix(
        _read_clients(spark, data_dir), _UNBINNED, MEASUREMENTS, bins
    )


def client_clusters(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Cluster clients by numeric features and attach each cluster's size and churn rate."""
    clients = assign_clusters(_read_clients(spark, data_dir), NUMBERS, k)
    assignments = materialize(clients.select("client_id", "cluster", "churned"))
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*").alias("cluster_clients"),
        safe_divide(F.count_if("churned"), F.count("*")).alias("cluster_churn_rate"),
    )
    return join_dimension(
        assignments.drop("churned"), materialize(cluster_stats), ["cluster"]
    )


def churn_propensity_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a churn propensity model on 80% of the clients and score every client.

    Writes ``scores``, which is also returned, and ``quality`` metrics for the 20% holdout set.
    """
    output_dir = output_dir or new_run_folder(spark, "churn_propensity_model")
    clients = with_holdout_flag(_read_clients(spark, data_dir), "client_id", share=0.2)
    train_df = clients.filter(~F.col("held_out"))
    model = fit_propensity_model(train_df, "churned", (*NUMBERS, *FLAGS), LABELS)
    predictions = model.predict(clients, "churn_probability")
    scores = publish(
        predictions.select("client_id", "churned", "held_out", "churn_probability"),
        f"{output_dir}/scores",
    )
    metrics = evaluate_ranking(
        scores.filter("held_out"), "churn_probability", "churned"
    )
    publish(metrics, f"{output_dir}/quality")
    return scores


def bank_churn_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign clients to rule-based segments and compute each segment's churn rate.

    Writes ``client_segments`` (for a dashboard), ``portrait``, ``hypothesis_tests`` and
    ``segments``, and returns ``segments``.
    """
    output_dir = output_dir or new_run_folder(spark, "bank_churn_study")
    segmented = churn.segment_users(_read_clients(spark, data_dir), SEGMENT_RULES)
    reports = {
        "client_segments": segmented,
        "portrait": lambda: churn_portrait(spark, data_dir),
        "hypothesis_tests": lambda: churn_hypothesis_tests(spark, data_dir),
        "segments": churn.churn_rate(segmented, "churned", ["segment"]),
    }
    return publish_all(spark, reports, output_dir)["segments"]

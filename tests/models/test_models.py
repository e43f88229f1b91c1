"""Evaluate models on holdout data and check that they handle edge-case feature values."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallywell.models.propensity import fit_propensity_model
from tallywell.plans.bank import NUMBERS, churn_propensity_model, client_clusters
from tallywell.plans.flats import flat_price_model
from tallywell.sources.catalog import read_table
from tallywell.sources.results import read_result
from tests.support.awkward_tables import write_edge_case_tables

HOLDOUT_START = date(2023, 4, 1)


@pytest.fixture(scope="module", params=[0, 2, 300], ids=["empty", "tiny", "awkward"])
def odd_dir(request, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), size=request.param)


def test_price_model_beats_baseline_without_holdout_leakage(
    spark, sample_dir, tmp_path
):
    predictions = flat_price_model(spark, sample_dir, f"{tmp_path}/output").toPandas()
    flats = predictions.merge(pd.read_parquet(f"{sample_dir}/listings.parquet")).astype(
        {"price": float}
    )
    assert (flats.held_out == (flats.listed_on >= HOLDOUT_START)).all()
    train = flats[~flats.held_out]
    holdout = flats[flats.held_out]
    baseline = holdout.total_area * (train.price / train.total_area).median()
    errors = {
        "model": (holdout.predicted_price / holdout.price - 1).abs().median(),
        "baseline": (baseline / holdout.price - 1).abs().median(),
    }
    assert errors["model"] <= 0.4 * errors["baseline"]
    quality_df = read_result(spark, f"{tmp_path}/output/quality").select(
        "method", "median_error"
    )
    assert dict(quality_df.collect()) == pytest.approx(errors)

    factor = F.when(F.col("listed_on") >= HOLDOUT_START, 3).otherwise(1)
    scaled_price = (F.col("price") * factor).cast("decimal(18,2)")
    modified_df = read_table(spark, sample_dir, "listings").withColumn(
        "price", scaled_price
    )
    modified_df.write.parquet(f"{tmp_path}/listings.parquet")
    rerun_df = flat_price_model(spark, str(tmp_path)).select(
        "listing_id", "predicted_price"
    )
    expected = dict(zip(predictions.listing_id, predictions.predicted_price))
    assert dict(rerun_df.collect()) == pytest.approx(expected, rel=1e-12)


def test_price_model_stays_accurate_for_expensive_locality(spark, sample_dir, tmp_path):
    is_expensive = F.col("listing_id") % 10 == 0
    overrides = {
        "locality": F.when(is_expensive, "Gold Coast").otherwise(F.col("locality")),
        "price": (F.col("price") * F.when(is_expensive, 20).otherwise(1)).cast(
            "decimal(18,2)"
        ),
    }
    listings = read_table(spark, sample_dir, "listings").withColumns(overrides)
    listings.write.parquet(f"{tmp_path}/listings.parquet")
    holdout_df = flat_price_model(spark, str(tmp_path)).where("held_out")
    median_error = F.median(F.abs(F.col("predicted_price") / F.col("price") - 1))
    errors = dict(holdout_df.groupBy(is_expensive).agg(median_error).collect())
    assert errors[True] < 0.2 and errors[True] < 1.6 * errors[False]


def test_every_valid_listing_gets_a_positive_finite_price(spark, odd_dir):
    prices = flat_price_model(spark, odd_dir).toPandas().predicted_price
    listings = pd.read_parquet(f"{odd_dir}/listings.parquet").astype({"price": float})
    is_valid = (
        (listings.price > 0)
        & (listings.total_area > 0)
        & np.isfinite(listings.total_area)
    )
    assert len(prices) == is_valid.sum()
    assert ((prices > 0) & np.isfinite(prices)).all()


@pytest.mark.parametrize(("scale", "least_auc"), [("sf0.01", 0.65), ("sf0.1", 0.72)])
def test_churn_scores_meet_min_auc_and_are_calibrated(
    spark, test_data, tmp_path, scale, least_auc
):
    scores = churn_propensity_model(
        spark, str(test_data / scale), str(tmp_path)
    ).toPandas()
    assert scores.held_out.mean() == pytest.approx(0.2, abs=0.03)
    assert scores.churn_probability.mean() == pytest.approx(
        scores.churned.mean(), abs=0.02
    )
    holdout = scores[scores.held_out]
    churned_scores = holdout.churn_probability[holdout.churned].to_numpy()
    retained_scores = holdout.churn_probability[~holdout.churned].to_numpy()
    auc = (np.sign(churned_scores[:, None] - retained_scores).mean() + 1) / 2
    assert auc >= least_auc
    quality = read_result(spark, f"{tmp_path}/quality").first()
    assert quality == pytest.approx(
        (len(holdout), auc, holdout.churned.mean(), holdout.churn_probability.mean())
    )


def test_propensity_model_learns_high_churn_in_rare_category(spark):
    clients = spark.range(12_000).selectExpr(
        "id",
        "id % 50 AS age",
        "if(id < 200, 'smallest', string(id % 30)) AS city",
        "pmod(hash(id), 10) < if(id < 200, 8, 1) AS churned",
    )
    scores = fit_propensity_model(clients, "churned", ["age"], ["city"]).predict(
        clients, "score"
    )
    means = dict(scores.groupBy(F.col("city") == "smallest").avg("score").collect())
    assert means[True] > 0.55 and means[False] < 0.12


def test_holdout_labels_do_not_affect_churn_scores(spark, sample_dir, tmp_path):
    scores = churn_propensity_model(spark, sample_dir).collect()
    is_held_out = F.col("client_id").isin(
        [row.client_id for row in scores if row.held_out]
    )
    clients = read_table(spark, sample_dir, "bank_clients")
    flipped_df = clients.withColumn("churned", F.col("churned") != is_held_out)
    flipped_df.write.parquet(f"{tmp_path}/bank_clients.parquet")
    rerun_df = churn_propensity_model(spark, str(tmp_path)).select(
        "client_id", "churn_probability"
    )
    assert dict(rerun_df.collect()) == {
        row.client_id: row.churn_probability for row in scores
    }


def test_every_client_gets_a_probability_and_a_cluster(spark, odd_dir):
    client_count = read_table(spark, odd_dir, "bank_clients").count()
    scores = churn_propensity_model(spark, odd_dir)
    assert scores.where("churn_probability BETWEEN 0 AND 1").count() == client_count
    assert (
        client_clusters(spark, odd_dir).where("cluster BETWEEN 0 AND 4").count()
        == client_count
    )


def test_clusters_are_compact_with_correct_summary_stats(spark, sample_dir):
    assignments = client_clusters(spark, sample_dir).toPandas()
    clients = assignments.merge(pd.read_parquet(f"{sample_dir}/bank_clients.parquet"))
    by_cluster = clients.groupby("cluster").churned
    assert (clients.cluster_clients == by_cluster.transform("size")).all()
    assert np.allclose(clients.cluster_churn_rate, by_cluster.transform("mean"))

    values = clients[list(NUMBERS)].astype(float)
    points = ((values - values.mean()) / values.std()).fillna(0)
    centroids = points.groupby(clients.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == clients.cluster).mean() >= 0.97
    inertia = squared_distances[np.arange(len(clients)), clients.cluster].sum()
    assert inertia <= 0.62 * (points.to_numpy() ** 2).sum()

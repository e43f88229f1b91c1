"""Results do not change when partitions are recomputed after executor loss."""

import pytest

from tallywell.plans import (
    catering,
    catering_sql,
    flats,
    flats_sql,
    ventures,
    ventures_sql,
)
from tests.support.definitions import assert_matches_sql
from tests.support.failures import simulate_executor_loss, losses_after_checkpoints


@pytest.mark.parametrize(
    ("analysis", "sql"),
    [
        pytest.param(
            ventures.fund_coinvestment,
            ventures_sql.FUND_COINVESTMENT,
            id="salted joins",
        ),
        pytest.param(
            flats.listing_correlations, flats_sql.LISTING_CORRELATIONS, id="ranges"
        ),
        pytest.param(
            catering.venue_spelling_variants,
            catering_sql.VENUE_SPELLING_VARIANTS,
            id="row ids",
        ),
    ],
)
def test_results_are_consistent_after_executor_loss(
    spark, awkward_dir, as_if_large, analysis, sql
):
    with losses_after_checkpoints(spark):
        result = analysis(spark, awkward_dir)
    result.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result, sql, awkward_dir)

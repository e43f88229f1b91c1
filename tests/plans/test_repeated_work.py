"""Query plans avoid redundant scans and shuffles of the largest tables."""

import re

import pytest

from tallywell.plans import catering, experiments, flats, marketing
from tallywell.sources.results import read_result
from tests.support.plans import watching_plans


@pytest.mark.parametrize(
    ("analysis", "tables_read"),
    [
        (flats.flat_sale_survival, 1),
        (marketing.channel_path_attribution, 2),
        (experiments.experiment_stopping_monitor, 2),
    ],
)
def test_each_table_is_scanned_once(spark, sample_dir, analysis, tables_read):
    plans = []
    with watching_plans(spark, plans.append):
        analysis(spark, sample_dir).collect()
    assert sum(plan.count("FileScan") for plan in plans) == tables_read


def test_catering_study_drops_free_text_column(spark, awkward_dir, tmp_path):
    catering.catering_market_study(spark, awkward_dir, str(tmp_path))
    assert "about" not in read_result(spark, f"{tmp_path}/venues").columns

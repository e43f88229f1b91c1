"""Test running sums, ranks, quantiles and distinct counts against NumPy and pandas."""

import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tallywell.operators.distinct import (
    count_distinct_from_bitmaps,
    count_distinct_ids,
    build_id_bitmaps,
)
from tallywell.operators.ordering import with_running_stats, with_ranks
from tallywell.operators.quantiles import order_statistics, summarize
from tests.support.plans import get_max_partition_share

RNG = np.random.default_rng(1)
SAMPLES = {
    "wide": RNG.lognormal(5, 6, 900) * RNG.choice([-1, 1], 900),
    "one bucket": 1e9 + RNG.random(700),
    "around zero": RNG.normal(0, 1e-9, 300),
    "tied": RNG.integers(0, 4, 501).astype(float),
    "constant": np.full(7, 0.1),
    None: np.array([3.0, 5.0]),
}
QUANTILES = {"q0": 0, "q1": 0.25, "third": 1 / 3, "median": 0.5, "p99": 0.99, "q4": 1}


@pytest.fixture
def samples(table):
    rows = [(name, float(x)) for name, values in SAMPLES.items() for x in values]
    invalid_rows = [
        (name, x) for name in ("wide", "no values") for x in (None, math.nan, math.inf)
    ]
    return table("name string, x double", rows + invalid_rows)


def test_exact_summaries(samples, any_scale):
    summary = {
        row.name: row for row in summarize(samples, "x", ["name"], QUANTILES).collect()
    }
    assert summary.pop("no values")[1:] == (3, 0, *[None] * 10)
    assert summary.keys() == SAMPLES.keys()
    assert summary["constant"].variance == 0
    for name, values in SAMPLES.items():
        row = summary[name]
        assert (row.n, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.mean == pytest.approx(values.mean(), rel=1e-9, abs=0)
        assert row.variance == pytest.approx(values.var(ddof=1), rel=1e-5, abs=1e-30)
        expected = np.quantile(values, list(QUANTILES.values()))
        assert [row[q] for q in QUANTILES] == pytest.approx(expected, rel=1e-12, abs=0)


def test_approx_summaries_have_same_schema_and_small_rank_error(samples):
    approx_df = summarize(samples, "x", ["name"], approx=True)
    assert approx_df.dtypes == summarize(samples, "x", ["name"]).dtypes
    median = approx_df.where("name = 'wide'").first()["median"]
    assert (SAMPLES["wide"] <= median).mean() == pytest.approx(0.5, abs=0.002)


def test_decimal_quantiles_preserve_precision(table, any_scale):
    base = Decimal("9000000000000000.00")
    prices = table(
        "price decimal(18,2)", [(base + Decimal(n) / 100,) for n in (0, 1, 1, 2)]
    )
    row = order_statistics(prices, "price", [], {"q1": 0.25, "median": 0.5}).first()
    assert row.q1 == (base + Decimal("0.0075"), base, 1, 3)
    assert row["median"] == (base + Decimal("0.01"), base + Decimal("0.01"), 1, 1)


def test_input_columns_do_not_collide_with_internal_columns(table):
    df = table("size string, bucket int, low int", [("S", 1, 1000), ("S", 1, 1001)])
    medians = summarize(df, "low", ["size", "bucket"]).select(
        "size", "bucket", "median"
    )
    assert medians.collect() == [("S", 1, 1000.5)]


def test_rejects_quantile_outside_unit_interval(samples):
    with pytest.raises(ValueError, match="between 0 and 1"):
        summarize(samples, "x", quantiles={"p95": 95})


def test_running_sums_carry_across_range_partitions(table, any_scale):
    rows = [
        (
            None if n % 2 else f"g{n % 14}",
            n,
            None if n % 5 == 0 else n,
            None if n % 3 == 0 else -n,
        )
        for n in range(400)
    ]
    df = table("name string, position int, amount bigint, note int", rows)
    result = with_running_stats(
        df, ["name"], ["position"], sums=["amount"], previous=["note"]
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        group = [other for other in rows if other[0] == row.name]
        preceding = [other for other in group if other[1] < row.position]
        assert row.amount_before == sum(other[2] or 0 for other in preceding)
        assert row.amount_total == sum(other[2] or 0 for other in group)
        assert row.note_previous == (preceding[-1][3] if preceding else None)


def test_running_sum_spreads_large_group_across_partitions(spark, as_if_large):
    sums = with_running_stats(spark.range(8000), [], ["id"], sums=["id"])
    assert get_max_partition_share(sums.where("id_before = id * (id - 1) / 2")) < 0.45


def test_ranks(table, any_scale):
    values = pd.Series([3.0, 1.0, 3.0, None, -0.0, 0.0, 7.5, 3.0])
    df = table("id int, x double", enumerate(values))
    for method, expected in {
        "average": values.rank(),
        "leaderboard": values.rank(method="min", ascending=False),
    }.items():
        ranks = with_ranks(df, ["x"], method=method).dropna(subset="x_rank")
        assert (
            dict(ranks.select("id", "x_rank").collect()) == expected.dropna().to_dict()
        )


def test_bitmap_distinct_count_is_exact_for_boundary_ids(table):
    ids = [None, 0, 0, 1, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), 2**40]
    df = table("name string, id bigint", [*(("a", id_) for id_ in ids), (None, None)])
    assert dict(count_distinct_ids(df, ["name"], {"ids": "id"}).collect()) == {
        "a": 10,
        None: 0,
    }


def test_bitmaps_compress_sequential_ids_and_merge_without_double_counting(spark):
    first, second = (
        build_id_bitmaps(spark.range(n, n + 6400), [], {"ids": "id"}) for n in (0, 100)
    )
    assert first.count() == 100
    assert count_distinct_from_bitmaps(
        first.union(second).union(first), [], ["ids"]
    ).collect() == [(6500,)]

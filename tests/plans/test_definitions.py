"""Test that every analysis with an exact result matches its reference SQL.

Query planning dominates Spark's runtime on small tables, so the selected analyses run concurrently
in a thread pool and each test waits for its own result.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack
from importlib import import_module

import pytest

from tallywell.cli import ANALYSIS_MODULES, get_commands
from tests.support.definitions import assert_matches_sql
from tests.support.plans import watching_plans
from tests.support.settings import CODEGEN_ENABLED_CONF, large_table_paths, settings

ANALYSES = {
    name: (
        analysis,
        getattr(import_module(f"{module.__name__}_sql"), name.upper(), None),
    )
    for module in ANALYSIS_MODULES
    for name, analysis in get_commands(module).items()
}
ANALYSES_WITH_SQL = [name for name, (_, sql) in ANALYSES.items() if sql is not None]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "Broadcast",
    "EvalPython",
    "partial_percentile(",
)


def enforce_scalable_plans(spark) -> AbstractContextManager[None]:
    """Fail any checkpoint, write or collect whose physical plan has an unscalable operator."""

    def assert_scalable(plan: str) -> None:
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in plan
        ], plan

    return watching_plans(spark, assert_scalable)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    selected = [
        case["name"] for case in cases if case.get("comparisons") == request.param
    ]

    def compare(name: str) -> None:
        analysis, sql = ANALYSES[name]
        assert_matches_sql(analysis(spark, data_dir), sql, data_dir)

    with ExitStack() as stack:
        if request.param == "sample":
            stack.enter_context(settings(spark, CODEGEN_ENABLED_CONF))
        if request.param == "awkward":
            stack.enter_context(large_table_paths(spark))
            stack.enter_context(enforce_scalable_plans(spark))
        pool = ThreadPoolExecutor(6)
        stack.callback(pool.shutdown, cancel_futures=True)
        yield {name: pool.submit(compare, name) for name in selected}


@pytest.mark.parametrize("name", ANALYSES_WITH_SQL)
def test_result_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_detects_unscalable_plans(spark):
    df = spark.range(3)
    for unscalable_df in (df.join(df.toDF("other")), df.selectExpr("median(id)")):
        with enforce_scalable_plans(spark), pytest.raises(
            AssertionError, match="Physical Plan"
        ):
            unscalable_df.collect()

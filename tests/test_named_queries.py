"""Test each named query against its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from beatbook.plans.catalog import QUERIES, get_reference_sql
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    rows,
    run_sql,
    settings,
    write_tables,
    written_plans,
)

UNSCALABLE_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def results(request, spark):
    """Return the data directory, query futures and write plans. Small queries mostly wait, so run them concurrently."""
    data_dir = request.getfixturevalue(request.param)

    def run_query(query):
        result = query(spark, data_dir)
        return result, rows(result)

    conf_overrides = FORCE_SHUFFLE_CONF if request.param == "awkward_dir" else {}
    with settings(spark, conf_overrides), written_plans(
        spark
    ) as plans, ThreadPoolExecutor(6) as pool:
        return (
            data_dir,
            {name: pool.submit(run_query, query) for name, query in QUERIES.items()},
            plans,
        )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(results, name):
    data_dir, futures, _ = results
    result, actual = futures[name].result()
    columns, expected = run_sql(data_dir, get_reference_sql(name))
    assert result.columns == columns
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_plan_has_no_cross_joins_or_python_udfs(results, name, capsys):
    result, _ = results[1][name].result()
    result.explain()
    plan = capsys.readouterr().out
    assert not [node for node in UNSCALABLE_PLAN_NODES if node in plan]


def test_write_plans_have_no_cross_joins_or_python_udfs(results):
    *_, plans = results
    assert len(plans) > len(QUERIES)
    assert not [
        plan for plan in plans if any(node in plan for node in UNSCALABLE_PLAN_NODES)
    ]

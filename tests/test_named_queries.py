"""Compare named queries with their reference SQL and check their physical plans."""

from pathlib import Path

import pytest

from logweir.catalog import discover_queries, get_reference_sql
from tests.compare import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


def assert_plan_scales(df):
    plan = get_physical_plan(df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in QUERIES if f"- `{name}`: " not in readme] == []


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    query = QUERIES[name]
    result = query(spark, data_dir)
    assert_plan_scales(result)
    assert_matches_sql(result, get_reference_sql(query), data_dir)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_handles_edge_cases_and_empty_tables(spark, awkward_dir, empty_dir, name):
    edge_case_result = QUERIES[name](spark, awkward_dir)
    empty_result = QUERIES[name](spark, empty_dir)
    assert_plan_scales(edge_case_result)
    assert edge_case_result.toArrow().num_rows > 0
    assert empty_result.collect() == []
    assert empty_result.dtypes == edge_case_result.dtypes

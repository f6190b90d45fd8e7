"""Check that every query expressible in SQL matches its reference SQL and has a scalable physical plan."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from loadshift.queries import Query, all_queries
from tests.comparison import assert_same_rows, get_physical_plan, run_sql

QUERIES = all_queries()


def get_reference_sql(query: Query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(get_reference_sql(QUERIES[name]), data_dir)

    assert expected.num_rows > 0
    assert_same_rows(result_df, expected)
    plan = get_physical_plan(result_df)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan


def test_only_approximate_and_model_queries_lack_reference_sql():
    for name in set(QUERIES) - set(QUERIES_WITH_SQL):
        assert name.startswith("approx_") or QUERIES[name].__module__.endswith(
            ".models"
        )

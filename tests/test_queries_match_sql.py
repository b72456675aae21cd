"""Check that each query with a SQL equivalent matches it and uses only equi-joins and built-in functions."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from outagelens.queries import plain_sql
from outagelens.queries.catalog import get_all_queries
from tests.support.compare import assert_same_table, get_physical_plan

QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if plain_sql.has_statement(name)
}


@pytest.fixture(scope="module")
def answers(request, spark, data_dirs):
    """Yield futures for the selected cases, run concurrently because a single query leaves cores idle."""

    def run_query(name, dataset):
        result_df = QUERIES[name](spark, data_dirs[dataset])
        return get_physical_plan(result_df), result_df.toArrow()

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, data, answers, expected):
    plan, actual = answers[name, data].result()
    assert_same_table(actual, expected[data].table(name))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)

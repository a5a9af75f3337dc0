"""Tests that every query with a reference SQL implementation returns the same rows as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from loadswing.plans import all_queries
from loadswing.plans.plain_sql import list_sql_names
from tests.helpers import assert_same_rows, run_reference_sql

QUERIES = {
    name: query for name, query in all_queries().items() if name in list_sql_names()
}


@pytest.fixture(scope="module")
def fleets(spark, strained, data_dir, awkward_fleet):
    return {
        "sample": (spark, str(data_dir / "sf0.001")),
        "awkward": (strained, awkward_fleet),
    }


@pytest.fixture(scope="module")
def results(request, fleets):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name, fleet):
        return QUERIES[name](*fleets[fleet]).collect()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["fleet"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("fleet", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, fleets, name, fleet):
    expected = run_reference_sql(name, fleets[fleet][1])
    assert (
        expected or fleet == "sample"
    ), "the awkward fleet must give every query something to do"
    assert_same_rows(results[name, fleet].result(), expected)

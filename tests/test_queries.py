"""Query tests and fixtures for the sample, edge case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from costlake.queries import all_queries
from tests.building import write_inputs

QUERIES = all_queries()
APPROXIMATE_QUERIES = {
    "approx_cost_quantiles",
    "approx_resource_counts",
    "cost_profile_clusters",
    "next_day_cost_model",
    "robust_daily_trend",
}


@pytest.fixture(scope="module")
def data_dirs(spark, data_root, awkward_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": f"{data_root}/sf0.001",
        "awkward": awkward_dir,
        "empty": write_inputs(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(spark, data_dirs, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently to save time and check that queries share no state."""

    def run_query(data: str, name: str):
        return QUERIES[name](spark, data_dirs[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERIES))
@pytest.mark.parametrize("data", ["empty"])
def test_approximate_queries_return_no_rows_for_empty_input(results, data, name):
    assert results[data, name].result().num_rows == 0

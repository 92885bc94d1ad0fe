"""Every query with a SQL specification returns the same result as that specification.

Query planning dominates the runtime on inputs this small, so several queries are checked concurrently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_spec
from tests.scale import large_input_paths, with_settings
from tillworks.queries import QUERIES
from tillworks.specifications import SQL_FILES

QUERIES_WITH_SPECS = [name for name in QUERIES if name in SQL_FILES]
MAX_CONCURRENT_QUERIES = 6

# These queries return table metadata, so they produce rows even when the tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "create_layer_tables": 70,
    "load_bronze_layer": 3,
    "bronze_column_profile": 28,
}


def submit_selected_tests(
    request: pytest.FixtureRequest, run_query: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_query(name)`` to a thread pool for each selected test in the requesting class."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def on_sample(request, spark, sample):
    yield from submit_selected_tests(
        request,
        lambda name: assert_matches_spec(QUERIES[name](spark, sample), name, sample),
    )


@pytest.fixture(scope="class")
def on_awkward_rows(request, spark, awkward):
    def check_query(name: str) -> None:
        assert_matches_spec(QUERIES[name](spark, awkward), name, awkward)

    with large_input_paths(spark), with_settings(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        yield from submit_selected_tests(request, check_query)


@pytest.fixture(scope="class")
def on_nothing(request, spark, archive):
    empty_archive = archive()
    yield from submit_selected_tests(
        request, lambda name: QUERIES[name](spark, empty_archive).collect()
    )


class TestOnAnEmptyArchive:
    @pytest.mark.parametrize("name", QUERIES)
    def test_query_returns_expected_row_count(self, on_nothing, name):
        assert len(on_nothing[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

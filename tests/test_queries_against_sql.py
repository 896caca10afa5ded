"""Check that each query with a reference SQL statement returns exactly the same columns and rows."""

import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from growthsieve.cli import discover_queries
from tests.compare import assert_matches_sql

QUERIES = discover_queries()


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[str, Future]]:
    """Yield a future per selected test ID. Comparisons run four at a time because one tiny query leaves most cores idle."""

    def compare_with_sql(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
        )

    cases = {
        test.nodeid: test.callspec.params
        for test in request.session.items
        if test.module is request.module
    }
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        test_id: pool.submit(
            compare_with_sql, case["name"], request.getfixturevalue(case["tables"])
        )
        for test_id, case in cases.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["market", "awkward_market"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, request, name, tables):
    comparisons[request.node.nodeid].result()

"""Tests for catalog queries against their reference SQL on typical, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from larder.queries.catalog import QUERIES
from tests.comparison import assert_matches_sql

# Maps each scenario to the names of its session and table fixtures.
SCENARIOS = {
    "ordinary": ("spark", "small_tables"),
    "odd": ("spark", "odd_tables"),
    "odd_at_scale": ("spark_at_scale", "odd_tables"),
    "empty": ("spark", "empty_tables"),
}


def check(name: str, spark: SparkSession, data_dir: str) -> None:
    query = QUERIES[name]
    result_df = query.run(spark, data_dir)
    if query.sql:
        assert_matches_sql(result_df, query.sql, data_dir)
    else:
        # Smoke test only: queries without reference SQL have dedicated tests elsewhere.
        result_df.collect()


@pytest.fixture(scope="module")
def checks(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected checks concurrently, since a query on small tables uses only one core."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["setting"]): pool.submit(
            check,
            case["name"],
            *map(request.getfixturevalue, SCENARIOS[case["setting"]])
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("setting", SCENARIOS)
def test_query(checks, setting, name):
    checks[name, setting].result()

"""Test each plan against its reference SQL on realistic, edge-case and empty tables."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from logwake.plans.catalog import all_plans
from tests.comparison import assert_same_table, connect

PLANS = all_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if plan.sql]
PLANS_WITHOUT_SQL = [name for name, plan in PLANS.items() if not plan.sql]
GUIDE = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since plans on small tables mostly wait on the JVM."""

    def run_plan(name: str, data_dir: str) -> pa.Table:
        return PLANS[name].run(spark, data_dir).toArrow()

    selected = (item for item in request.session.items if item.module is request.module)
    cases = dict.fromkeys(
        itemgetter("name", "data")(item.callspec.params) for item in selected
    )
    # Suppress job output from worker threads, which would interleave with the test results.
    patch = pytest.MonkeyPatch()
    patch.setattr("logwake.sinks.console.print", lambda *_: None, raising=False)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, data): pool.submit(run_plan, name, request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)
    patch.undo()


@pytest.mark.parametrize("data", ["shop_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(request, results, name, data):
    with connect(request.getfixturevalue(data)) as connection:
        expected = connection.sql(PLANS[name].sql).to_arrow_table()
    assert (
        data == "empty_dir" or expected.num_rows > 0
    ), "the tables do not exercise this plan"
    assert_same_table(results[name, data].result(), expected)


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_plan_without_sql_handles_edge_cases_and_empty_input(results, name, data):
    result = results[name, data].result()
    expects_rows = data != "empty_dir" or name == "traffic_forecast"
    assert (result.num_rows > 0) == expects_rows
    assert not result.to_pandas().isna().any(axis=None)


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", PLANS)
def test_query_guide_lists_each_plan_with_its_columns(results, name, data):
    documented_columns = re.findall(
        rf"^\| `{name}` \| .* \| (.*) \|$", GUIDE, re.MULTILINE
    )
    assert documented_columns == [", ".join(results[name, data].result().column_names)]

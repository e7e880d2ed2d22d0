"""Test every job against its reference SQL on sample, edge-case and empty extracts."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalogue import discover_jobs
from tallyhouse.plans.specification import get_reference_sql
from tests.comparison import assert_same_rows, get_physical_plan, run_sql
from tests.conftest import LARGE_TABLE_CONF
from tests.extracts import generate_edge_case_tables, write_extracts

JOBS = discover_jobs()
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "Python",
    "InPandas",
)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield a future for each selected test case. Jobs run concurrently to keep all cores busy."""
    # Run the edge-case extracts through the large-table code paths, in a time zone with DST.
    large_table_session = spark.newSession()
    for name, value in (
        LARGE_TABLE_CONF | {"spark.sql.session.timeZone": "Europe/Stockholm"}
    ).items():
        large_table_session.conf.set(name, value)
    tmp_dir = tmp_path_factory.mktemp("extracts")
    inputs = {
        "awkward": (
            large_table_session,
            write_extracts(tmp_dir / "awkward", **generate_edge_case_tables(seed=1)),
        ),
        "empty": (spark, write_extracts(tmp_dir / "empty")),
    }
    if "TEST_DATA_DIR" in os.environ:
        inputs["sample"] = spark, str(request.getfixturevalue("tables") / "sf0.01")

    def run_job(name, extracts):
        session, source_dir = inputs[extracts]
        result_df = JOBS[name](session, source_dir)
        sql = get_reference_sql(JOBS[name])
        return (
            get_physical_plan(result_df),
            result_df.toArrow(),
            run_sql(sql, source_dir) if sql else None,
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["extracts"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_job, *case)
        for case in selected_cases
        if case[1] in inputs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("extracts", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job(request, outcomes, name, extracts):
    if extracts == "sample":
        request.getfixturevalue("tables")
    plan, result, expected = outcomes[name, extracts].result()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
    assert result.num_rows or extracts == "empty"
    if expected is not None:
        assert_same_rows(result, expected)

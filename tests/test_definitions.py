"""Tests that every job with reference SQL matches DuckDB's result and uses scalable physical plans."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.support import assert_matches_sql, get_physical_plan
from tillhouse.jobs import Job, discover_jobs, get_reference_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}

# The sample data exercises the broadcast paths; the edge-case data exercises the shuffle paths used at scale.
SESSION_FIXTURE_BY_DATASET = {"sample_dir": "spark", "awkward_dir": "shuffling"}


def assert_scalable(df: DataFrame) -> None:
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(df)
    )


def check(job: Job, spark: SparkSession, data_dir: str) -> None:
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df, job, data_dir)
    assert_scalable(result_df)


@pytest.fixture(scope="module")
def checked_writes() -> Iterator[None]:
    """Check each DataFrame's plan before it is written to Parquet, since most jobs only return a scan of their output."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        assert_scalable(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def checks(
    request: pytest.FixtureRequest, checked_writes: None
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run all selected checks concurrently, since a single small job leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(
            check,
            JOBS_WITH_SQL[case["name"]],
            *map(
                request.getfixturevalue,
                (SESSION_FIXTURE_BY_DATASET[case["data"]], case["data"]),
            )
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", SESSION_FIXTURE_BY_DATASET)
def test_job_matches_reference_sql(checks, data, name):
    checks[data, name].result()

"""Helpers shared by the tests."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from itertools import count
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tillhouse.jobs import Job, get_reference_sql, with_shared_terms
from tillhouse.sources.inputs import INPUT_SCHEMAS
from tillhouse.storage.table import Snapshot, Table

day = date.fromisoformat

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_DUCKDB_TO_SPARK_TYPE = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def collect_dict(df: DataFrame, key: str, *values: str) -> dict:
    """Collect the rows into a dict by ``key``, which must be unique. Multiple ``values`` are returned as a tuple."""
    rows = df.select(key, *values).collect()
    result = {row[0]: row[1] if len(values) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows), f"{key} is not unique"
    return result


def largest_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows produced by the largest task in the final stage."""
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


class Outage(Exception):
    """A simulated failure injected by a test."""


def fail_first_calls(func: Callable, times: int = 1) -> Callable:
    """Wrap ``func`` so that the first ``times`` calls raise ``Outage`` without invoking it."""
    call_counter = count()

    def wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) < times:
            raise Outage
        return func(*args, **kwargs)

    return wrapper


def track_write_counts(
    monkeypatch: pytest.MonkeyPatch, path_suffix: str = ""
) -> list[int]:
    """Return a list that records the row count of each subsequent write to tables whose path ends in ``path_suffix``."""
    counts, original_write = [], Table.write_files

    def write_and_count(table: Table, df: DataFrame) -> Snapshot:
        snapshot = original_write(table, df)
        if table.folder.endswith(path_suffix):
            counts.append(table.read(snapshot).count())
        return snapshot

    monkeypatch.setattr(Table, "write_files", write_and_count)
    return counts


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After ``df.collect()``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def count_column_scans(
    spark: SparkSession, action: Callable[[], object], column: str
) -> int:
    """Run ``action`` and count the Spark queries it triggers that read ``column`` from files."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_plans_by_execution_id() -> dict[int, str]:
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList()
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in map(executions.apply, range(executions.size()))
        }

    spark.range(1).collect()
    baseline_id = max(get_plans_by_execution_id())
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        action()
    plans = get_plans_by_execution_id()
    assert (
        baseline_id in plans
    ), "the action started more queries than the session remembers"
    return sum(
        execution_id > baseline_id
        and bool(re.search(rf"ReadSchema: \S*\b{column}:", plan))
        for execution_id, plan in plans.items()
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    """Run ``query`` in DuckDB over the input tables and shared CTEs, and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(with_shared_terms(query)).fetchall()


def assert_matches_sql(result: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that the columns, types and rows of a job's ``result`` match its reference SQL."""
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(get_reference_sql(job))
        expected_dtypes = [
            (name, _DUCKDB_TO_SPARK_TYPE.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in cursor.description
        ]
        expected = sorted(cursor.fetchall(), key=_sort_key)
    assert result.dtypes[: len(expected_dtypes)] == expected_dtypes
    actual = sorted(
        (tuple(row)[: len(expected_dtypes)] for row in result.collect()), key=_sort_key
    )
    assert len(actual) == len(expected)
    mismatches = [
        (got, want)
        for got, want in zip(actual, expected)
        if not all(map(_values_match, got, want))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    """Sort by non-float values first so that floating-point error in a sum cannot change the row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want

"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import json
import math
from collections import Counter
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.snapshot import SCHEMAS, table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(query))


def to_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in order, with timestamps in UTC and NaN as the string 'NaN' so it compares equal."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def to_multiset(rows: DataFrame | pa.Table | list[tuple]) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(rows if isinstance(rows, list) else to_tuples(rows))


def assert_matches_sql(actual: pa.Table, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, comparing doubles with a tolerance."""
    expected = run_sql(query, data_dir)
    assert _column_types(actual) == _column_types(expected)
    extra = sorted(
        (to_multiset(actual) - to_multiset(expected)).elements(), key=_non_float_key
    )
    missing = sorted(
        (to_multiset(expected) - to_multiset(actual)).elements(), key=_non_float_key
    )
    assert len(extra) == len(missing), f"surplus {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert actual_row == tuple(
            map(_approx_if_float, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as last executed, or the initial plan if the query has not run."""
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of all rows that are in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def count_rows_written(output_dir: Path, job: Callable[[], object]) -> int:
    """Run `job` and count the rows in the Parquet files it adds under `output_dir`."""
    existing_files = set(output_dir.rglob("*.parquet"))
    job()
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(output_dir.rglob("*.parquet")) - existing_files
    )


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and count the rows its tasks read from files, using a temporary Spark event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            job()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute `df` and count the records written by shuffles whose schema includes `column`."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.toArrow()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def _normalize_value(value: object) -> object:
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-7) if isinstance(value, float) else value
    )


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]

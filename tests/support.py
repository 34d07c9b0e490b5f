"""Shared test helpers."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from coldshelf.operators import joins
from coldshelf.sources import parquet

_FORBIDDEN_OPERATORS_PATTERN = (
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


def row_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset, ignoring order and preserving duplicate counts."""
    return Counter(map(tuple, df.collect()))


def ids(df: DataFrame) -> list:
    return sorted(row.id for row in df.select("id").collect())


def ids_by_table(database, table_names) -> dict[str, list]:
    return database.for_tables(lambda name: ids(database.read(name)), table_names)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under `folder`."""
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


def assert_files_range_partitioned(table) -> None:
    ids_per_file = sorted(ids(table.read_files([file])) for file in table.files)
    assert len(ids_per_file) > 1
    assert [key for keys in ids_per_file for key in keys] == ids(table.rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large data: disable auto-broadcast and partition coalescing; force key packing and range pruning."""
    values = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 4,
    }
    threshold_patch = mock.patch.multiple(
        joins, PACKING_BYTES=-1, RANGE_PRUNING_BYTES=0
    )
    with settings(spark, values), threshold_patch, mock.patch.object(
        parquet, "SMALL_FILE_BYTES", 0
    ):
        yield


def assert_scalable_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search(_FORBIDDEN_OPERATORS_PATTERN, plan), plan


@contextmanager
def guarded_writes() -> Iterator[None]:
    """Check every Parquet write with `assert_scalable_plan`, failing on exit so a job cannot swallow the error."""
    original_write = DataFrameWriter.parquet
    violations = []

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        try:
            assert_scalable_plan(writer._df)
        except AssertionError as error:
            violations.append(error)
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", check_and_write):
        yield
    assert violations == []


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count a block's Spark `jobs` and input `records`, using an event log written to a new `folder`."""
    folder.mkdir()
    sc = spark._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        metrics["jobs"] += event["Event"] == "SparkListenerJobStart"
        metrics["records"] += (
            event.get("Task Metrics", {})
            .get("Input Metrics", {})
            .get("Records Read", 0)
        )


def run_sql(folder: Path, sql: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet file in `folder` registered as a view named after the file."""
    with duckdb.connect() as connection:
        for file in folder.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing floats to nine significant digits."""

    def normalize_rows(table: pa.Table) -> Counter:
        return Counter(
            tuple(
                f"{value + 0:.9g}" if isinstance(value, float) else value
                for value in row.values()
            )
            for row in table.to_pylist()
        )

    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = normalize_rows(actual)
    expected_rows = normalize_rows(expected)
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == ({}, {})

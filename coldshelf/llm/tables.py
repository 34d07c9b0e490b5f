"""Helpers for building document join keys and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct, xxhash64

from coldshelf.operators.joins import estimated_bytes
from coldshelf.scratch import (
    materialize,
    materialize_with_totals,
    scratch_folder,
    scratch_scope,
    store,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Shuffle files are never read again after materialization, and they can be as large as the corpus.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Tables in this size range benefit from parallelism, but are usually a single row group read by one task.
_SINGLE_TASK_BYTE_RANGE = range(256 << 10, 24 << 20)


def document_key() -> Column:
    """Return the key for joining results back to documents. It works even with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting full texts or broadcasting data that grows with the corpus."""
    return df.hint("shuffle_hash")


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small table across all cores. Large tables have enough splits and are returned as is."""
    if estimated_bytes(rows) in _SINGLE_TASK_BYTE_RANGE:
        return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return rows


@contextmanager
def _use_materialize_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _MATERIALIZE_CONF}
    for name, value in _MATERIALIZE_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory and clean up the upstream shuffle files."""
    with _use_materialize_conf(rows.sparkSession):
        return materialize(rows)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` like `stored`, computing the named aggregates in the same pass."""
    with _use_materialize_conf(rows.sparkSession):
        return materialize_with_totals(rows, **metrics)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize `compute()` like `stored`, then delete its intermediate results so they don't accumulate."""
    output_dir = scratch_folder(spark) / "rows"
    with scratch_scope():
        df = compute()
        with _use_materialize_conf(spark):
            return store(df, output_dir)

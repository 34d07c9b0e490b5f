"""Materialize intermediate results in the shared directory set by `spark.checkpoint.dir`.

Materializing a result truncates its lineage in a way that survives executor loss, and gives the
optimizer accurate size statistics. Each operation gets a new subdirectory, which is removed when
the application exits.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from coldshelf.errors import InvalidJob
from coldshelf.files import Folder, TemporaryFolder, literal_glob, write_parquet
from coldshelf.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCOPE: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise InvalidJob(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coldshelf-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty temporary directory accessible to all executors."""
    temp_folder = TemporaryFolder(
        Folder(spark, _get_checkpoint_dir(spark)), "coldshelf"
    )
    if (scope := _SCOPE.get()) is not None:
        scope.append(temp_folder)
    return temp_folder.folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch directories that this thread created inside the block.

    Intended for work that repeats indefinitely, such as streaming micro-batches.
    """
    temp_folders: list[TemporaryFolder] = []
    token = _SCOPE.set(temp_folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in temp_folders:
            folder.remove()


def store(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write `rows` as Parquet and read them back. `folder` must not already exist."""
    write_parquet(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_glob(folder.uri))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch storage so that all later actions see the same data."""
    return store(rows, scratch_folder(rows.sparkSession) / "rows")


def materialize_with_totals(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the named aggregates in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metrics)), observation.get

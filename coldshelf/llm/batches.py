"""Utilities for running NumPy code on a task's Arrow batches in slices of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextvars import Context
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.types import StructType

from coldshelf.scratch import scratch_folder

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parents[1]
_SHIPPED_TO: WeakSet = WeakSet()


def _ship_library(spark: SparkSession) -> None:
    """Distribute coldshelf to the executors so Python workers can import it even if it is not installed."""
    sc = spark.sparkContext
    if sc in _SHIPPED_TO or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    # Executors that start later also need the archive, so store it outside any scratch scope.
    archive_folder = Context().run(scratch_folder, spark)
    sc.addPyFile(
        archive_folder.write_bytes("coldshelf-sources.zip", zip_buffer.getvalue()).uri
    )
    _SHIPPED_TO.add(sc)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    _ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def as_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    value = col(text) if isinstance(text, str) else text
    return coalesce(value.cast("binary"), lit(b""))


def map_binary(
    value: Column | str,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    slice_bytes: int = 1 << 20,
) -> Column:
    """Apply an Arrow UDF to the bytes of a column.

    Args:
        func_factory: Called once per task. Returns a function that maps a slice of values to one
            result per value.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_bytes))

    _ship_library(SparkSession.active())
    return arrow_udf(run, return_type)(as_bytes(value))


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of `flatten_binary`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_by_indices(
    values: pa.Array, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Take the binary values at `indices` and concatenate them within each group delimited by `offsets`."""
    data, byte_offsets = flatten_binary(values.take(indices))
    return unflatten_binary(data, byte_offsets[offsets])


def iter_chunk_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Iterate over `(start, end)` index ranges of items whose start offsets fall in the same block of `size`."""
    return pairwise([*run_starts(offsets[:-1] // size).tolist(), len(offsets) - 1])


def iter_slices(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Split an array into consecutive slices, each under `size` bytes excluding its last value."""
    return (
        values[start:end]
        for start, end in iter_chunk_ranges(flatten_binary(values)[1], size)
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys, including the first run."""
    changed = np.arange(len(keys[0])) == 0
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def offsets_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based offset within its run, given the run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Group rows by integer keys and apply `func` to many groups at a time.

    `func` receives a batch of complete groups and their offsets. The caller must keep groups small.
    """

    def run(batches: Batches) -> Batches:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            starts = run_starts(*(batch[key].to_numpy() for key in keys))
            if starts[-1]:
                yield from func(batch[: starts[-1]], starts)
            pending = [batch[starts[-1] :]]
        for last_group in pending:
            yield from func(last_group, np.array([0, len(last_group)]))

    return map_batches(df.repartition(*keys).sortWithinPartitions(*keys), run, schema)

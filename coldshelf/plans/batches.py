"""Copy a table in multiple commits, so that a long-running job can be monitored and throttled."""

from __future__ import annotations

import math
import time
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
)

from coldshelf.errors import InvalidJob
from coldshelf.functions.rows import fingerprint
from coldshelf.operators.upserts import Key
from coldshelf.pace import Pace
from coldshelf.sources.staging import StagedData, stage_in_scratch

MAX_COMMITS = 20

_PLACE, _BATCH = "_place", "_batch"

# `monotonically_increasing_id` stores the row number within each partition in this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class Batching:
    """Settings for splitting each table into batches.

    Every commit involves the whole cluster, so the number of commits is capped regardless of table size.
    When the cap makes a commit span several configured batches, the pause after it is scaled to
    match, which keeps the average load at the requested level.

    Attributes:
        pace: Returns the throttle settings. Called before every commit and pause, so they can change mid-run.
    """

    pace: Callable[[], Pace] = Pace
    max_commits: int = MAX_COMMITS
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self):
        if self.max_commits < 1:
            raise InvalidJob("a table needs at least one commit")

    def commit_rows(self, total_rows: int) -> int:
        return max(self.pace().batch_size, math.ceil(total_rows / self.max_commits))

    def rest_after(self, row_count: int) -> None:
        """Pause once per batch in `row_count`, and at least once. Throttle changes apply to remaining batches."""
        throttle = self.pace()
        remaining = max(row_count, throttle.batch_size)
        while throttle.pause_seconds:
            self.sleep(throttle.pause_seconds * min(remaining / throttle.batch_size, 1))
            remaining -= throttle.batch_size
            if remaining <= 0:
                return
            throttle = self.pace()


class KeyedBatches:
    """A slice staged once, sorted by key. Each batch is a key range, so it touches little other data."""

    def __init__(self, rows: DataFrame, key: Key):
        sorted_df = rows.repartitionByRange(*key).sortWithinPartitions(*key)
        indexed_df = sorted_df.withColumn(_PLACE, monotonically_increasing_id())
        self._placed = stage_in_scratch(indexed_df, key, with_copies=True)

    @property
    def whole(self) -> StagedData:
        return replace(self._placed, rows=self._placed.rows.drop(_PLACE))

    def cut(self, batching: Batching) -> Iterator[tuple[DataFrame, int]]:
        """Yield each batch and its size, which is computed lazily when the batch is requested."""
        df = self._placed.rows
        total_rows = self._placed.row_count
        partition_counts = sorted(
            df.groupBy(shiftright(_PLACE, _ROW_BITS)).count().collect()
        )
        partition_offsets = [0, *accumulate(size for _, size in partition_counts)]

        def to_row_id(position: int) -> int:
            index = bisect_right(partition_offsets, position) - 1
            return (
                (partition_counts[index][0] << _ROW_BITS)
                + position
                - partition_offsets[index]
            )

        offset = 0
        while offset < total_rows:
            size = min(batching.commit_rows(total_rows), total_rows - offset)
            yield df.filter(
                col(_PLACE).between(to_row_id(offset), to_row_id(offset + size - 1))
            ).drop(_PLACE), size
            offset += size


def split_keyless_batches(
    rows: DataFrame, num_batches: int
) -> Iterator[tuple[int, DataFrame, int]]:
    """Hash `rows` into `num_batches` batches and yield the id, rows and size of each non-empty one.

    A row's batch depends only on its content, so a rerun knows which rows it has already appended.
    """
    batched_df = rows.withColumn(
        _BATCH, pmod(fingerprint(rows.schema), lit(num_batches))
    )
    staged_df = stage_in_scratch(batched_df.sortWithinPartitions(_BATCH)).rows
    for batch_id, size in sorted(staged_df.groupBy(_BATCH).count().collect()):
        yield batch_id, staged_df.filter(col(_BATCH) == batch_id).drop(_BATCH), size

"""Copy a table slice to the archive in one or more commits and verify the result."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from coldshelf.errors import VerificationFailed
from coldshelf.operators.census import collect_counts
from coldshelf.operators.compare import transfer_counts
from coldshelf.operators.joins import KeySet, coalesce_if_small
from coldshelf.operators.upserts import Key, get_latest_across_keys
from coldshelf.plans.batches import Batching, KeyedBatches, split_keyless_batches
from coldshelf.plans.ledger import RunLog, StepState
from coldshelf.scratch import scratch_scope
from coldshelf.sources.base import Database, Table, UpsertResult
from coldshelf.sources.staging import stage_in_scratch
from coldshelf.status import Status


class WriteFailed(Exception):
    """Wraps a write error to distinguish it from read and verification errors."""


@contextmanager
def writing() -> Iterator[None]:
    try:
        yield
    except VerificationFailed:
        raise
    except Exception as error:
        # Reads are lazy, so a corrupt source file only raises an error during the write.
        if "[FAILED_READ_FILE" in str(error):
            raise
        raise WriteFailed from error


@dataclass
class Transfer:
    """Copies rows from `source`, reporting at the start and after each batch. `step` holds the final state."""

    source: Table
    archive: Database
    run: RunLog
    step: StepState
    report: Callable[[StepState], None]
    batching: Batching | None = None

    def upsert(self, df: DataFrame, key: Key, unique: Sequence[Key]) -> KeySet:
        """Upsert rows and return the stored keys. Invalid keys leave the archive unchanged."""
        result = (self._upsert_in_batches if self.batching else self._upsert_at_once)(
            df, key, unique
        )
        stored = result.stored
        counts = transfer_counts(stored.keys, self._table().rows, key, *self._sizes())
        missing_count = counts["target_total_rows"] - counts["converted_rows"]
        counts |= {
            "target_total_rows": result.offered_rows,
            "converted_rows": stored.copies - missing_count,
        }
        self.step = replace(
            self.step, **counts, evicted_rows=result.evicted_rows, copy_path=stored.path
        )
        return stored.keys

    def append(self, df: DataFrame) -> None:
        """Append rows and verify by the increase in row count, since there is no key to look them up by."""
        table = self._table()
        count_df = coalesce_if_small(df.select()).agg(count("*").alias("target"))
        initial_counts = collect_counts(
            count_df, *([table.count_as("stored")] if table.exists else [])
        )
        target_rows = initial_counts["target"]
        expected_rows = initial_counts.get("stored", 0)
        self._report(target_total_rows=target_rows)

        planned_batches = (
            math.ceil(target_rows / self.batching.commit_rows(target_rows))
            if self.batching
            else 1
        )
        num_batches = self.run.settled(f"batches of {table.name}", planned_batches)
        for index, batch, size in (
            split_keyless_batches(df, num_batches)
            if num_batches > 1
            else [(0, df, target_rows)]
        ):
            with writing():
                if self._table().append_once(batch, f"run {self.run.run_id}", index):
                    expected_rows += size
            if self.batching and size:
                self._committed(size, size)
        counts = collect_counts(*self._sizes())
        self.step = replace(
            self.step,
            **counts,
            converted_rows=target_rows + counts["dest_total_rows"] - expected_rows,
        )

    def _upsert_at_once(
        self, df: DataFrame, key: Key, unique: Sequence[Key]
    ) -> UpsertResult:
        self._report()
        with writing():
            return self._table().upsert(df, key, unique, checked=True)

    def _upsert_in_batches(
        self, df: DataFrame, key: Key, unique: Sequence[Key]
    ) -> UpsertResult:
        batches = KeyedBatches(df, key)
        incoming = batches.whole
        self._report(target_total_rows=incoming.copies)
        incoming.require_usable_keys(self.source.name)
        if not incoming.row_count:
            with writing():
                self._table().upsert(incoming.rows, key)
        for batch, size in batches.cut(self.batching):
            with writing(), scratch_scope():
                copied_rows = self._table().upsert(batch, key, unique).offered_rows
            self._committed(copied_rows, size)
        stored = (
            stage_in_scratch(get_latest_across_keys(incoming.rows, unique, key), key)
            if unique
            else incoming
        )
        return UpsertResult(stored, incoming.copies - stored.copies)

    def _committed(self, copied_rows: int, written_rows: int) -> None:
        converted = self.step.converted_rows + copied_rows
        self._report(
            status=Status.PROCESSING,
            converted_rows=converted,
            dest_total_rows=self._table().count(),
        )
        if converted < self.step.target_total_rows and not self.archive.keeps_pace:
            self.batching.rest_after(written_rows)

    def _report(self, **changes) -> None:
        self.step = replace(self.step, **changes)
        self.report(self.step)

    def _table(self) -> Table:
        return self.archive.table(self.source.name)

    def _sizes(self) -> tuple[DataFrame, DataFrame]:
        return self._table().count_as("dest_total_rows"), self.source.count_as(
            "source_total_rows"
        )

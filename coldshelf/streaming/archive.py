"""Streaming archival in independently committed micro-batches.

Each batch is staged once, and every table it is compared with is first pruned to the batch's key
range. Its cost therefore scales with the data it touches, not with the size of the tables.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    max_by,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from coldshelf.errors import InvalidJob
from coldshelf.files import Folder, Journal
from coldshelf.functions.rows import is_true
from coldshelf.operators.compare import require_transferred, find_unchanged_keys
from coldshelf.operators.joins import KeySet, join_lookup, matching, without
from coldshelf.operators.selection import (
    as_foreign_keys,
    select_slice,
    deduplicate_by_key,
)
from coldshelf.operators.unions import union_all
from coldshelf.operators.upserts import Key, has_null
from coldshelf.plans.periods import with_stored_parent_month, sync_child_partitions
from coldshelf.policy import Kind, Policies
from coldshelf.scope import Scope
from coldshelf.scratch import materialize, materialize_with_totals
from coldshelf.sources.base import Database, require_separate_databases
from coldshelf.sources.parquet import ParquetDatabase
from coldshelf.sources.staging import StagedData, stage_in_scratch
from coldshelf.streaming.feed import (
    ARRIVAL,
    for_each_batch,
    get_stream_id,
    compact_periodically,
    with_arrival_time,
)

_SELECTED, _STORED = "_selected", "_stored"


@dataclass(frozen=True)
class StreamArchiver:
    """Builds a single streaming job that archives the rows in `scope`.

    For each key, the last selected row to arrive is kept, regardless of batch size. A null key fails
    its batch before any data is modified.

    Attributes:
        folder: Stores the job's checkpoint and buffered rows. A job rebuilt with the same folder
            resumes where the previous one stopped.
    """

    archive: Database
    policies: Policies
    scope: Scope
    folder: str | os.PathLike

    @property
    def holding(self) -> ParquetDatabase:
        """Buffered child rows whose parent has not been seen yet, stored by table name."""
        return ParquetDatabase(self.archive.spark, self._place("holding"))

    @property
    def applied_writes(self) -> ParquetDatabase:
        """The key and ordering columns of the last write applied to each archived row, stored by table name."""
        return ParquetDatabase(self.archive.spark, self._place("applied"))

    @property
    def moved_batches(self) -> Journal:
        """Per-batch counts of rows `moved` into the archive and `deleted` from the live table by a move."""
        return Journal(self._place("moved"))

    def copy(self, table_name: str, stream_df: DataFrame) -> DataStreamWriter:
        """Archive a dated or full table. If the table has no key, each batch is appended exactly once."""
        self._require_own_time(table_name)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._store(table_name, self._selected(table_name, batch_df), batch_id)

        return self._job(with_arrival_time(stream_df), process_batch)

    def apply_writes(
        self, table_name: str, writes_df: DataFrame, order: Sequence[str]
    ) -> DataStreamWriter:
        """Archive a dated or full table from row versions that may be late, duplicated or out of order.

        The latest version by the `order` columns is kept. The archived table does not need those columns,
        as they are tracked in `applied_writes`. A row with no recorded write is overwritten by any version.
        """
        self._require_own_time(table_name)
        self.policies.require_keys([table_name])
        key = self.policies[table_name].key
        version = struct(*order)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            latest = stage_in_scratch(
                _get_latest_per_key(
                    table_name, self._selected(table_name, batch_df), key, order
                ),
                key,
            )
            table = self.archive.table(table_name)
            applied_table = self.applied_writes.table(table_name)
            updates_df = latest.rows
            if applied_table.files:
                versions_df = latest.keys.matching(applied_table.rows).select(
                    *key, version.alias(_STORED)
                )
                is_newer = ~is_true(version <= col(_STORED))
                updates_df = materialize(
                    updates_df.join(versions_df, list(key), "left")
                    .filter(is_newer)
                    .to(updates_df.schema)
                )
            # Write the archive first: after a crash between the two upserts, the replayed rows still count as newer.
            self._upsert(
                table_name,
                updates_df.drop(
                    *set(order) - set(table.schema.names if table.exists else order)
                ),
            )
            applied_table.upsert(updates_df.select(*key, *order), key)
            compact_periodically(applied_table, key, batch_id)

        return self._job(writes_df, process_batch)

    def move(
        self, table_name: str, stream_df: DataFrame, live: Database
    ) -> DataStreamWriter:
        """Archive a table without children, deleting each batch from `live` once it is committed and verified.

        A live row that has changed since it was streamed is retained until its new version arrives. A child
        row is moved only if its parent is archived, so run its stream between `copy_parents` and
        `delete_parents`.
        """
        self.policies.require_keys([table_name])
        if not self.policies[table_name].transactional or self.policies.children(
            table_name
        ):
            raise InvalidJob(
                f"only a transactional table without children can be moved as a stream, not {table_name}"
            )
        require_separate_databases(live, self.archive)
        key = self.policies[table_name].key
        plan_journal = Journal(self._place("planned"))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            archived = self._store(
                table_name, self._movable(table_name, batch_df, live)
            )
            moved_count = require_transferred(
                archived.keys, self.archive.read(table_name), key, table_name
            )
            live_table = live.table(table_name)
            candidates_df = archived.keys.near(live_table.rows)
            unchanged_keys_df = find_unchanged_keys(candidates_df, archived.rows, key)
            to_delete = stage_in_scratch(
                candidates_df.select(*key).join(
                    unchanged_keys_df, list(key), "left_semi"
                ),
                key,
            )
            # A replayed batch's rows may already be deleted, so the counts from its first attempt are kept.
            plan_journal.write(
                batch_id + 1,
                {
                    "batch_id": batch_id,
                    "moved": moved_count,
                    "deleted": to_delete.row_count,
                },
            )
            live_table.delete(to_delete.keys)
            self.moved_batches.write(batch_id + 1, plan_journal.read(batch_id + 1))

        return self._job(with_arrival_time(stream_df), process_batch)

    def copy_parents(self, table_name: str, live: Database) -> int:
        """Copy and verify a parent table's slice before its children are moved. Return the row count."""
        self.policies.require_keys([table_name])
        parents_df = deduplicate_by_key(
            self._live_slice(table_name, live), self.policies[table_name]
        )
        archived = self._upsert(table_name, parents_df, checked=True)
        return require_transferred(
            archived.keys, self.archive.read(table_name), archived.key, table_name
        )

    def delete_parents(self, table_name: str, live: Database) -> int:
        """Delete selected parents that match their archived copy and have no live children. Return the count."""
        require_separate_databases(live, self.archive)
        key = self.policies[table_name].key
        live_table = live.table(table_name)
        selected_keys = KeySet(
            materialize(self._live_slice(table_name, live).select(*key))
        )
        keys_df = find_unchanged_keys(
            selected_keys.near(live_table.rows),
            selected_keys.matching(self.archive.read(table_name)),
            key,
        )
        for child_name in self.policies.children(table_name):
            foreign_keys_df = (
                live.read(child_name)
                .select(*self.policies[child_name].foreign_key)
                .toDF(*key)
            )
            keys_df = without(
                keys_df, materialize(selected_keys.matching(foreign_keys_df).distinct())
            )
        return live_table.delete(materialize(keys_df))

    def copy_children(
        self, child_name: str, stream_df: DataFrame, parents_df: DataFrame
    ) -> DataStreamWriter:
        """Archive a child table by joining its stream to the static `parents_df`.

        Rows with no matching parent are buffered in `holding`; see `release_held`.
        """
        parent_flags_df = self._decisions(child_name, parents_df)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._store_or_hold(child_name, batch_df, parent_flags_df, batch_id)

        return self._job(with_arrival_time(stream_df), process_batch)

    def release_held(self, child_name: str, parents_df: DataFrame) -> None:
        """Archive or discard the buffered rows whose parent is now known. Idempotent."""
        buffer_table = self.holding.table(child_name)
        if buffer_table.files:
            self.policies.require_keys([child_name])
            foreign_keys_df = buffer_table.rows.select(
                *self.policies[child_name].foreign_key
            ).distinct()
            self._release(
                child_name,
                matching(self._decisions(child_name, parents_df), foreign_keys_df),
            )

    def copy_family(
        self, child_name: str, child_stream_df: DataFrame, parent_stream_df: DataFrame
    ) -> DataStreamWriter:
        """Archive a child table and its parent from two streams, regardless of which side arrives first.

        A stream-stream join without a watermark would keep every row of both streams in state
        indefinitely. Instead, a child is buffered in `holding` only until its parent arrives, and only a
        key and a flag are retained per parent. Buffered rows are matched only against the parents in each
        new batch. A single job handles both streams, so parents can be committed before their children.
        """
        foreign_key = self.policies[child_name].foreign_key
        parent_name = self.policies[child_name].parent
        self.policies.require_keys([child_name, parent_name])

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df = materialize(batch_df)
            parents_df, children_df = (
                batch_df.filter(col(side).isNotNull()).select(f"{side}.*")
                for side in ("up", "down")
            )
            self._store(parent_name, self._selected(parent_name, parents_df))
            known_parents = ParquetDatabase(
                self.archive.spark, self._place("known")
            ).table(parent_name)
            known_parents.append_once(
                self._decisions(child_name, parents_df), self._identity(), batch_id
            )
            self._release(child_name, self._decisions(child_name, parents_df))
            self._store_or_hold(child_name, children_df, known_parents.rows, batch_id)
            compact_periodically(known_parents, foreign_key, batch_id)

        combined_df = union_all(
            with_arrival_time(df).select(struct("*").alias(side))
            for side, df in (("up", parent_stream_df), ("down", child_stream_df))
        )
        return self._job(combined_df, process_batch)

    def _job(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        return for_each_batch(stream_df, self._place("progress"), process_batch)

    def _place(self, subfolder: str) -> Folder:
        return Folder(self.archive.spark, self.folder) / subfolder

    def _identity(self) -> str:
        return get_stream_id(self.archive.spark, self._place("progress"))

    def _require_own_time(self, table_name: str) -> None:
        if self.policies[table_name].kind not in (Kind.DATED, Kind.FULL):
            raise InvalidJob(f"{table_name} is neither a dated nor a full table")

    def _selected(self, table_name: str, df: DataFrame) -> DataFrame:
        return select_slice({table_name: df}, self.policies, table_name, self.scope)

    def _live_slice(self, table_name: str, live: Database) -> DataFrame:
        return select_slice(
            live.read_all(self.policies.lineage(table_name)),
            self.policies,
            table_name,
            self.scope,
        )

    def _movable(
        self, table_name: str, batch_df: DataFrame, live: Database
    ) -> DataFrame:
        """Return the batch's in-scope rows. Child rows need a live parent that is both in scope and archived."""
        policy = self.policies[table_name]
        if not policy.parent:
            return self._selected(table_name, batch_df)
        staged = stage_in_scratch(batch_df, policy.foreign_key)
        selected_parents_df, archived_parents_df = (
            staged.keys.near(as_foreign_keys(parents_df, self.policies, table_name))
            for parents_df in (
                self._live_slice(policy.parent, live),
                self.archive.read(policy.parent),
            )
        )
        return matching(staged.rows, matching(selected_parents_df, archived_parents_df))

    def _decisions(self, child_name: str, parents_df: DataFrame) -> DataFrame:
        """Return each parent's key as the child's foreign key, with a flag for whether to archive its children."""
        parent_policy = self.policies[self.policies[child_name].parent]
        if parent_policy.kind != Kind.DATED:
            raise InvalidJob(f"{child_name} is not the child of a dated table")
        flagged_df = parents_df.withColumn(
            _SELECTED, is_true(self.scope.condition(parent_policy))
        )
        return as_foreign_keys(flagged_df, self.policies, child_name, _SELECTED)

    def _store_or_hold(
        self, child_name: str, df: DataFrame, parent_flags_df: DataFrame, batch_id: int
    ) -> None:
        """Archive the rows whose parent is selected, and buffer those whose parent is unknown."""
        key = self.policies[child_name].key
        foreign_key = self.policies[child_name].foreign_key
        staged = stage_in_scratch(df, foreign_key)
        is_selected = col(_SELECTED)
        lookup_df = (
            staged.distinct_keys.matching(parent_flags_df)
            .groupBy(*foreign_key)
            .agg(bool_or(is_selected).alias(_SELECTED))
        )
        flagged_df, totals = materialize_with_totals(
            join_lookup(staged.rows, lookup_df, foreign_key, "left").filter(
                ~is_true(~is_selected)
            ),
            unknown=count_if(is_selected.isNull()),
        )
        selected_df = flagged_df.filter(is_selected).drop(_SELECTED)
        buffer_table = self.holding.table(child_name)
        archived = self._store(child_name, selected_df, batch_id)
        if totals["unknown"] or not buffer_table.exists:
            buffer_table.append_once(
                flagged_df.filter(is_selected.isNull()).drop(_SELECTED),
                self._identity(),
                batch_id,
            )
        if key and buffer_table.files:
            # A stale buffered row must not overwrite a newer version with a different parent when released.
            matched_df = archived.keys.near(buffer_table.rows).join(
                selected_df.select(*key, col(ARRIVAL).alias(_STORED)), list(key)
            )
            stale_df = matched_df.filter(col(ARRIVAL) < col(_STORED)).select(
                *key, ARRIVAL
            )
            if not stale_df.isEmpty():
                buffer_table.delete(materialize(stale_df))
        compact_periodically(buffer_table, foreign_key, batch_id)

    def _release(self, child_name: str, parent_flags_df: DataFrame) -> None:
        buffer_table = self.holding.table(child_name)
        foreign_key = self.policies[child_name].foreign_key
        if buffer_table.files:
            staged_flags = stage_in_scratch(parent_flags_df, foreign_key)
            selected_keys = KeySet(
                staged_flags.rows.filter(_SELECTED).select(*foreign_key),
                staged_flags.bounds,
            )
            self._store(child_name, selected_keys.matching(buffer_table.rows))
            buffer_table.delete(staged_flags.keys)

    def _store(
        self, table_name: str, df: DataFrame, batch_id: int = 0
    ) -> StagedData | None:
        if not (key := self.policies[table_name].key):
            df = with_stored_parent_month(
                self.archive, self.policies, table_name, df.drop(ARRIVAL)
            )
            self.archive.table(table_name).append_once(df, self._identity(), batch_id)
            return None
        return self._upsert(
            table_name,
            _get_latest_per_key(table_name, df, key, [ARRIVAL]).drop(ARRIVAL),
        )

    def _upsert(
        self, table_name: str, df: DataFrame, checked: bool = False
    ) -> StagedData:
        policy = self.policies[table_name]
        df = with_stored_parent_month(self.archive, self.policies, table_name, df)
        archived = (
            self.archive.table(table_name)
            .upsert(df, policy.key, policy.unique, checked)
            .stored
        )
        sync_child_partitions(self.archive, self.policies, table_name, archived.keys)
        return archived


def _get_latest_per_key(
    table_name: str, df: DataFrame, key: Key, order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`. Ties go to the last row in the batch."""
    sequenced_df = df.select(
        *key, struct("*").alias("_row"), struct(*order, monotonically_increasing_id())
    )
    latest_df = (
        sequenced_df.toDF(*key, "_row", "_order")
        .groupBy(*key)
        .agg(max_by("_row", "_order").alias("_row"))
    )
    null_key_error = raise_error(f"a row of {table_name} has a null key")
    return latest_df.select(
        when(has_null(key), null_key_error).otherwise(col("_row")).alias("_row")
    ).select("_row.*")

"""Maintenance of archive tables that are partitioned by month or another period."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable
from datetime import date
from itertools import chain
from posixpath import dirname

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, expr
from pyspark.sql.types import DateType, StructField, StructType

from coldshelf.errors import InvalidJob
from coldshelf.functions.rows import quoted
from coldshelf.operators.compare import require_transferred
from coldshelf.operators.joins import KeySet, estimated_bytes, join_lookup
from coldshelf.operators.selection import (
    PARENT_MONTH,
    Tables,
    as_foreign_keys,
    select_slice,
    with_parent_month,
)
from coldshelf.operators.unions import union_all
from coldshelf.operators.upserts import Key, distinct_rows
from coldshelf.policy import Policies
from coldshelf.scope import Bound, Scope, parse_bound
from coldshelf.session import run_concurrently
from coldshelf.sources.base import Database
from coldshelf.sources.parquet import ParquetTable
from coldshelf.sources.staging import StagedData, stage_in_scratch

TARGET_FILE_BYTES = 256 << 20


def period_partition_expr(time_column: str, unit: str = "month") -> str:
    """Return the SQL expression that partitions by the `month`, `quarter` or `year` of a time column."""
    return f"trunc(to_date({quoted(time_column)}), '{unit}')"


def _month_partition_expr(policies: Policies, name: str) -> str:
    return (
        PARENT_MONTH
        if policies[name].parent
        else period_partition_expr(policies[name].time)
    )


def create_monthly_table(
    database: Database, policies: Policies, name: str, schema: StructType
) -> ParquetTable:
    """Create an empty month-partitioned table from the live table's `schema`."""
    table = database.table(name)
    extra_fields = (
        [StructField(PARENT_MONTH, DateType())] if policies[name].parent else []
    )
    if not isinstance(table, ParquetTable):
        raise InvalidJob("only a folder of Parquet tables can be stored by month")
    data_fields = (
        field for field in schema if field.name != PARENT_MONTH or not extra_fields
    )
    table.create(
        StructType([*data_fields, *extra_fields]), _month_partition_expr(policies, name)
    )
    return table


def open_monthly_tables(
    database: Database, policies: Policies, names: Iterable[str]
) -> dict[str, ParquetTable]:
    tables = database.for_tables(database.table, names)
    for name, table in tables.items():
        if table.period != _month_partition_expr(policies, name):
            raise InvalidJob(f"{name} is not stored by the month that decides its age")
    return tables


def store_by_month(database: Database, tables: Tables, policies: Policies) -> None:
    """Create and populate month-partitioned tables.

    Child rows are partitioned by their parent's month, so a whole month can expire without a rewrite.
    Orphans and rows with a null timestamp share the null partition. Archive jobs, repairs and streams
    preserve this layout.
    """

    def write_table(name: str) -> None:
        df = (
            with_parent_month(tables, policies, name)
            if policies[name].parent
            else tables[name]
        )
        create_monthly_table(database, policies, name, df.schema).overwrite(df)

    for names in policies.write_order(tables):
        database.for_tables(write_table, names)


def _read_parent_months(
    database: Database, policies: Policies, child: str
) -> DataFrame:
    """Return each stored parent's key and partition month, using the child table's column names."""
    parent = policies[child].parent
    parent_df = database.read(parent).withColumn(
        PARENT_MONTH, expr(_month_partition_expr(policies, parent))
    )
    return as_foreign_keys(parent_df, policies, child, PARENT_MONTH)


def with_stored_parent_month(
    database: Database, policies: Policies, name: str, df: DataFrame
) -> DataFrame:
    """Add each row's parent month from `database` if the target table is partitioned by it."""
    foreign_key = policies[name].foreign_key
    if not foreign_key or not database.table(name).needs_parent_month(df):
        return df
    parent_months_df = KeySet(df.select(*foreign_key)).near(
        _read_parent_months(database, policies, name)
    )
    return join_lookup(df, parent_months_df, foreign_key, "left")


def sync_child_partitions(
    database: Database, policies: Policies, parent: str, parent_keys: KeySet
) -> None:
    """Move the descendants of the given `parent` rows into those rows' current month partitions.

    Only foreign keys and partition months are read unless rows need to move. Tables that are not
    partitioned by parent month are skipped.
    """
    if not policies.children(parent) or not database.table(parent).period:
        return
    for child in policies.children(parent):
        table = database.table(child)
        foreign_key = policies[child].foreign_key
        if table.period != PARENT_MONTH:
            continue
        key_set = parent_keys.renamed(foreign_key)
        stored_df = (
            key_set.near(table.rows)
            .select(*foreign_key, col(PARENT_MONTH).alias("_filed"))
            .distinct()
        )
        joined_df = key_set.matching(
            _read_parent_months(database, policies, child)
        ).join(stored_df, list(foreign_key))
        mismatched_df = joined_df.filter(~equal_null(PARENT_MONTH, "_filed")).drop(
            "_filed"
        )
        moves = stage_in_scratch(mismatched_df.distinct(), foreign_key)
        if moves.row_count:
            child_df = moves.keys.near(table.rows).drop(PARENT_MONTH)
            table.replace_groups(
                join_lookup(child_df, moves.rows, foreign_key, "inner"), foreign_key
            )
        if policies.children(child):
            child_keys_df = key_set.matching(table.rows).select(*policies[child].key)
            sync_child_partitions(database, policies, child, KeySet(child_keys_df))


def expire_months(database: Database, policies: Policies, cutoff: Bound) -> None:
    """Purge tables created by `store_by_month`, rewriting only the partition containing the cutoff.

    Earlier partitions are dropped entirely. Child rows are matched by foreign key first, so a row
    that another writer left in the wrong partition is still deleted or retained with its parent.
    """
    scope = Scope.before(cutoff)
    cutoff_month = parse_bound(cutoff).date().replace(day=1)
    tables = open_monthly_tables(database, policies, policies.transactional())
    candidates = {name: table.rows for name, table in tables.items()}
    expired_files = {}
    cutoff_files = {}
    for name in (name for name in tables if not policies[name].parent):
        partitions = tables[name].files_by_period()
        expired_files[name] = [
            file
            for month in partitions
            if month and month < cutoff_month
            for file in partitions[month]
        ]
        cutoff_files[name] = partitions.get(cutoff_month, [])
        candidates[name] = tables[name].read_files(
            expired_files[name] + cutoff_files[name]
        )

    def expire_table(name: str) -> None:
        table, policy = tables[name], policies[name]
        if policy.parent:
            expired_parents_df = select_slice(
                candidates, policies, policy.parent, scope
            )
            table.delete(as_foreign_keys(expired_parents_df, policies, name))
        else:
            table.delete_where(scope.condition(policy), cutoff_files[name])
        if expired_files.get(name):
            table.publish(removed=expired_files[name])

    for names in policies.delete_order(tables):
        database.for_tables(expire_table, names)


def find_fragmented_partitions(table: ParquetTable) -> list[date | None]:
    """Return the partitions that contain files from more than one write."""
    partitions = table.files_by_period().items()
    return [
        period
        for period, files in partitions
        if len({dirname(file) for file in files}) > 1
    ]


def compact(
    table: ParquetTable,
    key: Key,
    file_bytes: int = TARGET_FILE_BYTES,
    periods: Collection[date | None] | None = None,
) -> None:
    """Compact `periods` (default: all) into deduplicated files of about `file_bytes`, split by key range.

    Only exact duplicates are removed. The old files are replaced only after the new ones are verified to
    contain every key exactly once; otherwise `VerificationFailed` is raised and the table is unchanged.
    """
    if not table.period:
        raise InvalidJob(f"{table.name} is not stored by period")
    partitions = table.files_by_period().items()
    selected_partitions = {
        period: files
        for period, files in partitions
        if periods is None or period in periods
    }
    if not selected_partitions:
        return

    def compact_partition(period: date | None) -> StagedData:
        df = table.read_files(selected_partitions[period])
        return table.stage_in_order(
            distinct_rows(df), key, math.ceil(estimated_bytes(df) / file_bytes)
        )

    old_files = list(chain.from_iterable(selected_partitions.values()))
    staged = list(
        run_concurrently(table.spark, compact_partition, selected_partitions).values()
    )
    require_transferred(
        table.read_files(old_files),
        union_all(part.rows for part in staged),
        key,
        table.name,
    )
    table.publish(staged, old_files)

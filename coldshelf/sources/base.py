"""Storage-independent table and database interfaces used by jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from coldshelf.errors import InvalidJob, SchemaMismatch, VerificationFailed
from coldshelf.functions.rows import typed_literals, quoted
from coldshelf.operators.joins import KeySet, coalesce_if_small, matching
from coldshelf.operators.selection import PARENT_MONTH, Tables
from coldshelf.operators.upserts import COPY_COUNT, Key, get_latest_across_keys
from coldshelf.policy import Policies
from coldshelf.session import MAX_CONCURRENT_TABLES, Result, run_concurrently
from coldshelf.sources.staging import StagedData, stage_in_scratch


def schema_differences(left: StructType, right: StructType) -> list[str]:
    """Return the sorted names of columns that are missing from either schema or differ in type."""

    def get_column_types(schema: StructType) -> set[tuple[str, str]]:
        return {(field.name, field.dataType.simpleString()) for field in schema}

    return sorted(
        {name for name, _ in get_column_types(left) ^ get_column_types(right)}
    )


@dataclass(frozen=True)
class UpsertResult:
    """The rows `stored` by an upsert and the number of input rows superseded by later input rows."""

    stored: StagedData
    evicted_rows: int = 0

    @property
    def offered_rows(self) -> int:
        return self.stored.copies + self.evicted_rows


class Table(ABC):
    """Base class for tables. A table is created on first write."""

    spark: SparkSession
    name: str

    # Changes with every write; `rows` is a snapshot of this version. None if the backend does not
    # guarantee snapshot isolation, in which case the data may change at any time.
    version: int | None = None

    # SQL expression for a row's partition date, if the table is partitioned by period.
    period: str | None = None

    @property
    @abstractmethod
    def exists(self) -> bool:
        """Whether the table has been created."""

    @property
    def rows(self) -> DataFrame:
        if not self.exists:
            raise InvalidJob(f"no such table: {self.name}")
        return self._read()

    @property
    def schema(self) -> StructType:
        return self.rows.schema

    @property
    def default_key(self) -> tuple[str, ...]:
        """The key columns to use when the table has no declared policy."""
        return ("id",) if "id" in self.schema.names else ()

    def needs_parent_month(self, rows: DataFrame) -> bool:
        """Return whether this table requires a parent month column that is missing from `rows`."""
        return self.exists and PARENT_MONTH in set(self.schema.names) - set(
            rows.columns
        )

    def count(self) -> int:
        return coalesce_if_small(self.rows.select()).count()

    def count_as(self, alias: str) -> DataFrame:
        """Return the row count as a single-row DataFrame, so several counts can share one query."""
        return coalesce_if_small(self.rows.select()).agg(F.count("*").alias(alias))

    def pruned(self, rows: DataFrame, key: Key) -> DataFrame:
        """Add any backend-specific data-skipping filters to time-filtered rows of this table."""
        return rows

    def stable(self, rows: DataFrame) -> DataFrame:
        """Return rows selected from this table in a form that guarantees repeatable reads."""
        return rows

    def stage(self, rows: DataFrame, key: Key = ()) -> StagedData:
        """Write `rows` to a staging location, invisible to readers until committed."""
        return stage_in_scratch(self._fitted(rows), key)

    def upsert(
        self,
        rows: DataFrame,
        key: Key,
        unique: Sequence[Key] = (),
        checked: bool = False,
    ) -> UpsertResult:
        """Upsert `rows`, fully replacing existing rows with the same key. The input is evaluated once.

        Args:
            key: Must be unique within `rows`; use `get_latest_per_key` to deduplicate if needed.
            unique: Additional unique keys. Rows are applied in `key` order, and each replaces
                every row it conflicts with on any key.
            checked: If True, a null or duplicate `key` raises `VerificationFailed` before any change.
        """
        incoming = (
            stage_in_scratch(rows, key, with_copies=True)
            if unique
            else self.stage(rows, key)
        )
        if checked:
            incoming.require_usable_keys(self.name)
        if not unique:
            self._exchange(incoming, [])
            return UpsertResult(incoming)
        deduplicated = self.stage(
            get_latest_across_keys(incoming.rows, unique, key), key
        )
        unique_key_sets = (
            KeySet(incoming.rows.select(*columns).distinct()) for columns in unique
        )
        self._exchange(deduplicated, [incoming.keys, *unique_key_sets])
        return UpsertResult(deduplicated, incoming.copies - deduplicated.copies)

    def read_written(self, path: str) -> DataFrame:
        """Read back exactly the rows that an upsert wrote to `path`."""
        return self.spark.read.schema(self.schema).parquet(path)

    def update(self, keys: DataFrame, values: Mapping[str, object]) -> None:
        """Set columns to literal values in the rows matching `keys`."""
        self.upsert(
            matching(self.rows, keys).withColumns(typed_literals(values, self.schema)),
            keys.columns,
        )

    def merge_small_files(self, key: Key) -> None:
        """Compact any small files left by repeated writes, range-partitioning by `key`."""

    @abstractmethod
    def append_once(self, rows: DataFrame, writer: str, batch_id: int = 0) -> bool:
        """Append `rows` atomically. Return False if `writer` has already appended this batch."""

    @abstractmethod
    def delete(self, keys: DataFrame | KeySet, at_most: int | None = None) -> int:
        """Delete rows matching `keys`, using its columns as the join key, and return the deleted count.

        Args:
            at_most: If more rows match, nothing is deleted and `VerificationFailed` is raised.
        """

    @abstractmethod
    def delete_where(self, condition: Column) -> int:
        """Delete rows where `condition` is true and return the deleted count."""

    @abstractmethod
    def _read(self) -> DataFrame:
        """Read the table, which must exist."""

    @abstractmethod
    def _exchange(self, staged: StagedData, delete_keys: Sequence[KeySet]) -> None:
        """Replace rows matching `delete_keys` with the staged rows. If empty, match on the staged keys."""

    def _fitted(self, rows: DataFrame) -> DataFrame:
        """Validate and align `rows` with the table schema, matching columns by name, not position."""
        if not self.exists:
            return rows
        schema = self.schema
        if mismatched_columns := schema_differences(
            schema, rows.drop(COPY_COUNT).schema
        ):
            raise SchemaMismatch(self.name, mismatched_columns)
        return rows.select(
            *map(quoted, schema.names), *{COPY_COUNT}.intersection(rows.columns)
        )

    def _check_delete(self, matched_count: int, at_most: int | None) -> None:
        if at_most is not None and matched_count > at_most:
            raise VerificationFailed(
                f"{matched_count} rows of {self.name} match the keys of {at_most}: the key is not unique"
            )


class Database(ABC):
    """A set of named tables."""

    spark: SparkSession
    tables_at_once: int = MAX_CONCURRENT_TABLES

    # Whether the backend throttles its own writes by pausing between small commits.
    keeps_pace: bool = False

    # Identifies the database in messages. Contains no credentials.
    location: str

    @abstractmethod
    def table_names(self) -> list[str]:
        """Return the sorted names of existing tables. Raise if the database is unreachable."""

    @abstractmethod
    def table(self, name: str) -> Table:
        """Return the named table in its current state."""

    def is_same_as(self, other: Database) -> bool:
        return self.location == other.location

    def read(self, name: str) -> DataFrame:
        return self.table(name).rows

    def read_all(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Read the named tables (default: all), fetching their schemas concurrently."""
        return self.for_tables(
            self.read, self.table_names() if names is None else names
        )

    def read_checked(
        self, policies: Policies, names: Iterable[str]
    ) -> dict[str, DataFrame]:
        """Read the named tables and validate the policies against their schemas and the database."""
        tables = self.read_all(names)
        policies.check(
            self.table_names(), {name: df.schema for name, df in tables.items()}
        )
        return tables

    def for_tables(
        self, func: Callable[[str], Result], names: Iterable[str]
    ) -> dict[str, Result]:
        """Run `func` for each table in parallel, up to the database's concurrency limit."""
        return run_concurrently(self.spark, func, names, self.tables_at_once)


def require_separate_databases(live: Database, archive: Database) -> None:
    """Raise if both databases are the same, since deleting archived rows would remove the only copy."""
    if live.is_same_as(archive):
        raise InvalidJob("the live database and the archive are the same database")


def read_archived_tables(
    archive: Database, live_tables: Tables
) -> dict[str, DataFrame]:
    """Return the archived rows of each live table, or an empty DataFrame if it was never archived."""

    def read_archived(name: str) -> DataFrame:
        archive_table = archive.table(name)
        if archive_table.needs_parent_month(live_tables[name]):
            return archive_table.rows.drop(PARENT_MONTH)
        return (
            archive_table.rows
            if archive_table.exists
            else live_tables[name].filter(lit(False))
        )

    return archive.for_tables(read_archived, live_tables)


def schema_drift(
    live: Database, archive: Database, names: Iterable[str]
) -> dict[str, list[str] | None]:
    """Map each table to the columns that differ from its archive schema, or None if not archived."""
    live_tables = live.read_all(names)
    archived_names = archive.table_names()
    return {
        name: (
            schema_differences(live_tables[name].schema, archived_df.schema)
            if name in archived_names
            else None
        )
        for name, archived_df in read_archived_tables(archive, live_tables).items()
    }

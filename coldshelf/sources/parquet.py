"""A database backed by a directory of Parquet tables.

Parquet files are immutable, and overwriting a directory while reading it loses data. Writes are
therefore copy-on-write: they create new files, then atomically commit a manifest of the table's
current files. Readers see either the old or the new snapshot, and failed writes are never visible.
A write scans only the row groups within its key ranges and rewrites only the files containing
affected rows. Rewritten rows stay sorted by key to preserve data skipping for later writes.

    orders.parquet                              a plain table: read-only here, but others may append
    orders.table/versions/0000000002.json       the current manifest
    orders.table/<write>/part-*.parquet         the data files of one write
    orders.table/period=2025-07-01/<write>/...  the same, for a table partitioned by period

This module never deletes data files. `retired_files` lists those that are safe to delete.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from coldshelf.errors import ConcurrentChange, InvalidJob
from coldshelf.files import Folder, Journal, literal_glob, plain_uri, write_parquet
from coldshelf.functions.rows import is_true
from coldshelf.operators.joins import (
    KeySet,
    estimated_bytes,
    coalesce_if_small,
    filter_to_key_range,
)
from coldshelf.operators.unions import union_all
from coldshelf.operators.upserts import Key
from coldshelf.session import run_concurrently, create_literal_df
from coldshelf.sources.base import Database, Table
from coldshelf.sources.listing import Manifest, get_file_stats
from coldshelf.sources.staging import StagedData, RowCounter

# Partition value for rows with a null period.
NO_PERIOD = "none"

# Files below this size are cheaper to rewrite than to keep as separate files.
SMALL_FILE_BYTES = 4 << 20

_FILE = "_file"
_PERIOD = "period_folder"
_PERIOD_IN_PATH = r"\.table/period=([0-9-]{10})/[^/]+/[^/]+$"
_TABLE_SUFFIX = ".table"
_PLAIN_SUFFIX = ".parquet"


@dataclass(frozen=True)
class _DeletePredicate:
    """A predicate that selects rows to delete, with the same matching interface as `KeySet`."""

    condition: Column
    shuffles = False

    def hits_per(self, group: str, rows: DataFrame) -> DataFrame:
        return (
            coalesce_if_small(rows.filter(self.condition))
            .groupBy(group)
            .agg(F.count("*").alias("hits"))
        )

    def without(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~is_true(self.condition))


_RowMatcher = KeySet | _DeletePredicate


def _period_from_file_path() -> Column:
    return regexp_extract(_FILE, _PERIOD_IN_PATH, 1).try_cast("date")


class ParquetTable(Table):
    """A table snapshot. Writes fail if another writer has committed a newer version."""

    def __init__(self, spark: SparkSession, database: Folder, name: str):
        self.spark = spark
        self.name = name
        self._database = database
        self.folder = database / (name + _TABLE_SUFFIX)
        self._versions = Journal(self.folder / "versions")
        self._last_number = self._versions.last_number()
        candidate_paths = (database / (name + _PLAIN_SUFFIX), database / name)
        self._plain = next((path for path in candidate_paths if path.exists()), None)
        self.version, self._listing = self._open()
        self._rows: DataFrame | None = None

    @property
    def exists(self) -> bool:
        return self._listing is not None

    @property
    def schema(self) -> StructType:
        return self._listing.schema if self.exists else super().schema

    @property
    def files(self) -> list[str]:
        return self._listing.files if self._listing else []

    @property
    def period(self) -> str | None:
        return self._listing.period if self._listing else None

    def files_by_period(self) -> dict[date | None, list[str]]:
        period_files = defaultdict(list)
        for file in self.files:
            match = re.search(_PERIOD_IN_PATH, file)
            period_files[date.fromisoformat(match[1]) if match else None].append(file)
        return dict(period_files)

    def with_folders(self, column: str) -> DataFrame:
        """Read the table, adding `column` with the period parsed from each row's partition path."""
        return (
            self._scan(self.files)
            .withColumn(column, _period_from_file_path())
            .drop(_FILE)
        )

    def period_sizes(self) -> DataFrame:
        """Return the `row_count` and `file_count` per `period`, based on the partition directories."""
        file_counts_df = self._scan(self.files).groupBy(_FILE).count()
        return file_counts_df.groupBy(_period_from_file_path().alias("period")).agg(
            F.sum("count").alias("row_count"), F.count("*").alias("file_count")
        )

    def read_files(self, files: Sequence[str]) -> DataFrame:
        return (
            union_all(self._readers(files))
            if files
            else create_literal_df(self.spark, [], self.schema)
        )

    def pruned(self, rows: DataFrame, key: Key) -> DataFrame:
        """Add a key range filter, since Spark can skip row groups on IDs but not on TIMESTAMP_NTZ."""
        return filter_to_key_range(rows, rows, key) if key else rows

    def retired_files(self) -> list[str]:
        """List this table's files that neither the current nor any later version can reference.

        These are superseded files and orphans from uncommitted writes. In-progress writes are
        excluded because their files are newer than this version.
        """
        if not self._last_number:
            return []
        committed_at = self._versions.written_at(self._last_number)
        older_files = [
            file
            for file, (_, modified_at) in self._own_files().items()
            if modified_at < committed_at
        ]
        return sorted({*older_files, *self._listing.superseded} - set(self.files))

    def create(self, schema: StructType, period: str | None = None) -> None:
        """Create an empty table, optionally partitioned by the SQL date expression `period`."""
        self._create(Manifest(schema, period=period))

    def share(self, source: ParquetTable) -> None:
        """Create this table as a shallow clone of `source`. Later changes to either are independent."""
        if not source.exists:
            raise InvalidJob(f"no such table: {source.name}")
        self._create(replace(source._listing, appended={}, superseded=[], stamps={}))

    def stage(self, rows: DataFrame, key: Key = ()) -> StagedData:
        """Stage `rows` in the table directory, invisible to readers until committed.

        Rebalancing writes a small period to one file and splits a large one across tasks.
        """
        rows = self._with_period(rows)
        return self._write(
            rows.hint("rebalance", _PERIOD) if self.period else rows,
            key,
            bool(self.period),
        )

    def stage_in_order(
        self, rows: DataFrame, key: Key, files: int | None = None
    ) -> StagedData:
        """Stage `rows` sorted by `key` in `files` range partitions. By default Spark picks the count."""
        # Break ties by input partition ID so that a skewed key can be split across tasks.
        range_columns = (*key, spark_partition_id())
        rows = self._with_period(rows)
        partitioned_df = (
            rows.repartitionByRange(files, *range_columns)
            if files
            else rows.repartitionByRange(*range_columns)
        )
        return self._write(partitioned_df, key, sort=True)

    def _with_period(self, rows: DataFrame) -> DataFrame:
        if not self.period:
            return self._fitted(rows)
        partition_value = coalesce(
            expr(self.period).cast("date").cast("string"), lit(NO_PERIOD)
        )
        return self._fitted(rows).withColumn(_PERIOD, partition_value)

    def _write(self, rows: DataFrame, key: Key, sort: bool) -> StagedData:
        """Write `rows` in one job, then move each period's files into its partition directory."""
        counter = RowCounter(rows, key)
        write_id = uuid.uuid4().hex
        partition_columns = [_PERIOD] if self.period else []
        target = self.folder / write_id
        write_parquet(
            (
                counter.rows.sortWithinPartitions(*partition_columns, *key)
                if sort
                else counter.rows
            ),
            target,
            *partition_columns,
        )
        partition_dirs = target.names() if self.period else []
        for dir_name in partition_dirs:
            (target / dir_name).move_to(
                self.folder / f"period={dir_name.partition('=')[2]}" / write_id
            )
        path_glob = f"period=*/{write_id}" if partition_dirs else write_id
        return counter.written_to(
            f"{literal_glob(self.folder.uri)}/{path_glob}", *partition_columns
        )

    def publish(
        self,
        added: Sequence[StagedData] = (),
        removed: Iterable[str] = (),
        appended: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically commit a version that adds the staged data and drops the `removed` files."""
        manifest, removed = self._listing or Manifest(added[0].rows.schema), set(
            removed
        )
        retained_files = [file for file in manifest.files if file not in removed]
        new_manifest = replace(
            manifest,
            files=retained_files + [file for staged in added for file in staged.files],
            appended=manifest.appended | (appended or {}),
            superseded=manifest.superseded + sorted(filter(self._is_plain, removed)),
        )
        self._commit(new_manifest)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the table's contents with `rows`. Passing its own rows compacts small files."""
        self.publish([self.stage(rows)], self.files)

    def append_once(self, rows: DataFrame, writer: str, batch_id: int = 0) -> bool:
        if self._listing and self._listing.appended.get(writer, -1) >= batch_id:
            return False
        self.publish([self.stage(rows)], appended={writer: batch_id})
        return True

    def delete(self, keys: DataFrame | KeySet, at_most: int | None = None) -> int:
        return self._delete(KeySet.of(keys), at_most, self.files)

    def delete_where(
        self, condition: Column, files: Sequence[str] | None = None
    ) -> int:
        """Delete rows matching `condition`. Pass `files` to limit the scan to known candidate files."""
        return self._delete(
            _DeletePredicate(condition), None, self.files if files is None else files
        )

    def replace_groups(self, rows: DataFrame, group: Key) -> StagedData:
        """Write `rows`, replacing all existing rows that match them on the `group` columns."""
        staged = self.stage(rows, group)
        self._exchange(staged, [staged.distinct_keys])
        return staged

    def merge_small_files(self, key: Key) -> None:
        file_stats = self._own_files()
        small_files = [
            file
            for file in self.files
            if file in file_stats and file_stats[file][0] < SMALL_FILE_BYTES
        ]
        if len(small_files) > 1:
            self.publish(
                [self.stage_in_order(self.read_files(small_files), key)], small_files
            )

    def _exchange(self, staged: StagedData, delete_keys: Sequence[KeySet]) -> None:
        if staged.files and self.files:
            affected_files, retained_data = self._rewrite(
                delete_keys or [staged.keys], self.files
            )
            self.publish([*retained_data, staged], affected_files)
        elif staged.files or not self.exists:
            self.publish([staged])

    def _delete(
        self, match: _RowMatcher, at_most: int | None, files: Sequence[str]
    ) -> int:
        affected_files, retained_data = self._rewrite([match], files)
        row_counts = (
            self._rows_per_file(files)
            if None in affected_files.values()
            else affected_files
        )
        deleted_count = sum(row_counts.values()) - sum(
            staged.row_count for staged in retained_data
        )
        self._check_delete(deleted_count, at_most)
        if deleted_count:
            self.publish(retained_data, affected_files)
        return deleted_count

    def _rewrite(
        self, matchers: Sequence[_RowMatcher], files: Sequence[str]
    ) -> tuple[dict[str, int | None], list[StagedData]]:
        """Find the files containing matching rows and stage their unmatched rows.

        Returns the affected files with their row counts (None if unknown) and the staged data.
        Files in which every row matches are not read again. A single small file in a table without
        period partitions is rewritten without first checking for matches.
        """
        if (
            len(files) == 1
            and not self.period
            and estimated_bytes(self.read_files(files)) < SMALL_FILE_BYTES
        ):
            affected_files, files_to_rewrite = dict.fromkeys(files), files
        else:
            match_counts = self._hits_per_file(matchers, files)
            affected_files = self._rows_per_file(list(match_counts))
            files_to_rewrite = [
                file
                for file, row_count in affected_files.items()
                if match_counts[file] < row_count
            ]
        if not files_to_rewrite:
            return affected_files, []
        retained_df = reduce(
            lambda rows, match: match.without(rows),
            matchers,
            self.read_files(files_to_rewrite),
        )
        if any(match.shuffles for match in matchers) and not self.period:
            return affected_files, [
                self.stage_in_order(
                    retained_df, self.default_key or matchers[0].rows.columns
                )
            ]
        return affected_files, [self.stage(retained_df, self.default_key)]

    def _hits_per_file(
        self, matchers: Sequence[_RowMatcher], files: Sequence[str]
    ) -> dict[str, int]:
        """Return each file's highest match count across matchers, reading only the columns they need."""
        df = self._scan(files)
        count_rows = (
            union_all(match.hits_per(_FILE, df) for match in matchers).collect()
            if files
            else []
        )
        match_counts = {plain_uri(file): count for file, count in sorted(count_rows)}
        if unexpected_files := set(match_counts) - set(files):
            raise InvalidJob(
                f"{self.name} does not list the file {min(unexpected_files)}"
            )
        return match_counts

    def _rows_per_file(self, files: Sequence[str]) -> dict[str, int]:
        counts = (
            coalesce_if_small(self._scan(files).select(_FILE))
            .groupBy(_FILE)
            .count()
            .collect()
            if files
            else []
        )
        return {plain_uri(file): row_count for file, row_count in counts}

    def _own_files(self) -> dict[str, list[int]]:
        file_stats = get_file_stats(self.spark, self.folder).items()
        return {
            file: stats for file, stats in file_stats if file.endswith(_PLAIN_SUFFIX)
        }

    def _read(self) -> DataFrame:
        if self._rows is None:
            self._rows = self.read_files(self.files)
        return self._rows

    def _scan(self, files: Sequence[str]) -> DataFrame:
        """Read `files`, adding a column with each row's source file path."""
        if not files:
            return self.read_files(files).withColumn(_FILE, lit(""))
        file_path = col("_metadata.file_path")
        return union_all(df.withColumn(_FILE, file_path) for df in self._readers(files))

    def _readers(self, files: Sequence[str]) -> Iterator[DataFrame]:
        """Yield one DataFrame per base path, since a partitioned plain table encodes columns in its paths."""
        origin = self._listing.origin
        files_by_base_path = defaultdict(list)
        for file in files:
            files_by_base_path[
                origin if origin and file.startswith(origin + "/") else None
            ].append(file)
        for base_path, paths in files_by_base_path.items():
            reader = self.spark.read.schema(self.schema)
            reader = reader.option("basePath", base_path) if base_path else reader
            yield reader.parquet(*map(literal_glob, paths))

    def _is_plain(self, file: str) -> bool:
        return self._plain is not None and f"{file}/".startswith(f"{self._plain.uri}/")

    def _open(self) -> tuple[int | None, Manifest | None]:
        """Load the version and manifest. The version is None if the plain table has untracked files."""
        if not self._last_number:
            return None, self._plain and Manifest.of_plain(self.spark, self._plain)
        committed_manifest = Manifest.from_record(
            self._versions.read(self._last_number), self._database
        )
        manifest = (
            committed_manifest.with_arrivals(self.spark, self._plain)
            if self._plain
            else committed_manifest
        )
        return (
            self._last_number if manifest.files == committed_manifest.files else None
        ), manifest

    def _create(self, manifest: Manifest) -> None:
        if self.exists:
            raise InvalidJob(f"the table {self.name} already exists")
        self._commit(manifest)

    def _commit(self, manifest: Manifest) -> None:
        next_version = self._last_number + 1
        if self._plain and not self._last_number:
            manifest = replace(manifest, stamps=get_file_stats(self.spark, self._plain))
        if not self._versions.write(next_version, manifest.to_record(self._database)):
            raise ConcurrentChange(f"{self.name} was changed by another writer")
        self.version = self._last_number = next_version
        self._listing, self._rows = manifest, None


class ParquetDatabase(Database):
    """A directory of tables. Each `name.parquet` or `name` subdirectory provides a table's initial data."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.location = self.folder.uri

    def table_names(self) -> list[str]:
        names = set()
        for entry in self.folder.names():
            name, suffix = os.path.splitext(entry)
            if suffix in ("", _PLAIN_SUFFIX):
                names.add(name)
            elif (
                suffix == _TABLE_SUFFIX
                and Journal(self.folder / entry / "versions").last_number()
            ):
                names.add(name)
        return sorted(names)

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, self.folder, name)

    def share(
        self, source: ParquetDatabase, names: Mapping[str, str] | Iterable[str]
    ) -> None:
        """Shallow-clone tables from `source`, given their names or a `{target: source}` name mapping."""
        source_names = (
            names if isinstance(names, Mapping) else {name: name for name in names}
        )
        run_concurrently(
            self.spark,
            lambda name: self.table(name).share(source.table(source_names[name])),
            source_names,
        )

"""Manifests that list the data files in each version of a Parquet table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis
from pyspark.sql.types import StructType

from coldshelf.errors import ConcurrentChange
from coldshelf.files import Folder, literal_glob, plain_uri

# Replaces the database root in stored paths so that the directory can be copied or moved.
_RELATIVE_PREFIX = "./"


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a table.

    Attributes:
        files: Data files in this version.
        period: SQL expression for a row's partition date, if the table is partitioned by period.
        appended: The last batch ID appended by each writer.
        origin: Base path of the plain source table, if it is partitioned.
        superseded: Files of the plain table that are no longer part of this table.
        stamps: Size and modification time of each plain table file when it was registered.
    """

    schema: StructType
    files: list[str] = field(default_factory=list)
    period: str | None = None
    appended: dict[str, int] = field(default_factory=dict)
    origin: str | None = None
    superseded: list[str] = field(default_factory=list)
    stamps: dict[str, list[int]] = field(default_factory=dict)

    @classmethod
    def of_plain(cls, spark: SparkSession, source_dir: Folder) -> Manifest:
        """Build a manifest from a plain Parquet table, merging the schemas of all its files."""
        df = spark.read.parquet(literal_glob(source_dir.uri), mergeSchema=True)
        files = get_input_files(df)
        return cls(df.schema, files, origin=_origin(source_dir, files))

    @classmethod
    def from_record(cls, record: dict, database: Folder) -> Manifest:
        manifest = cls(**{**record, "schema": StructType.fromJson(record["schema"])})
        return manifest._with_paths(
            _make_prefix_replacer(_RELATIVE_PREFIX, f"{database.uri}/")
        )

    def to_record(self, database: Folder) -> dict:
        relative_manifest = self._with_paths(
            _make_prefix_replacer(f"{database.uri}/", _RELATIVE_PREFIX)
        )
        return {**vars(relative_manifest), "schema": self.schema.jsonValue()}

    def with_arrivals(self, spark: SparkSession, source_dir: Folder) -> Manifest:
        """Return a manifest that includes files added to the plain table and any new columns.

        Raises `ConcurrentChange` if a known file was overwritten, as its new rows cannot be identified.
        """
        current_files = set(
            get_input_files(
                spark.read.schema(self.schema).parquet(literal_glob(source_dir.uri))
            )
        )
        file_stats = get_file_stats(spark, source_dir)
        known_files = (
            {*self.files, *self.superseded} & self.stamps.keys() & file_stats.keys()
        )
        if modified_files := [
            file for file in known_files if file_stats[file] != self.stamps[file]
        ]:
            raise ConcurrentChange(
                f"{min(modified_files)} has been replaced; new rows need a file with a new name"
            )
        manifest = replace(
            self,
            superseded=[file for file in self.superseded if file in current_files],
            stamps=file_stats,
        )
        if not (
            new_files := sorted(current_files.difference(self.files, self.superseded))
        ):
            return manifest
        incoming_schema = spark.read.parquet(
            *map(literal_glob, new_files), mergeSchema=True
        ).schema
        new_columns = [
            column for column in incoming_schema if column.name not in self.schema.names
        ]
        return replace(
            manifest,
            schema=StructType([*self.schema, *new_columns]),
            files=[*self.files, *new_files],
            origin=self.origin or _origin(source_dir, new_files),
        )

    def _with_paths(self, transform: Callable[[str], str]) -> Manifest:
        return replace(
            self,
            files=[transform(file) for file in self.files],
            origin=self.origin and transform(self.origin),
            superseded=[transform(file) for file in self.superseded],
            stamps={transform(file): stats for file, stats in self.stamps.items()},
        )


def get_input_files(df: DataFrame) -> list[str]:
    return sorted(map(plain_uri, df.inputFiles()))


def get_file_stats(spark: SparkSession, root: Folder) -> dict[str, list[int]]:
    """Return the size (bytes) and modification time (epoch ms) of each file at or under `root`."""
    files_df = spark.read.load(
        literal_glob(root.uri), "binaryFile", recursiveFileLookup=True
    )
    stats_df = files_df.select(
        "_metadata.file_path", "length", unix_millis("modificationTime")
    )
    return {plain_uri(file): stats for file, *stats in stats_df.collect()}


def _origin(source_dir: Folder, files: list[str]) -> str | None:
    return (
        source_dir.uri
        if any("=" in file.removeprefix(source_dir.uri) for file in files)
        else None
    )


def _make_prefix_replacer(old: str, new: str) -> Callable[[str], str]:
    return lambda path: new + path.removeprefix(old) if path.startswith(old) else path

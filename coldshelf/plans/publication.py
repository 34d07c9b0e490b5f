"""Publish a snapshot of a database as plain Parquet that can be read without coldshelf."""

from __future__ import annotations

import os
from collections.abc import Iterable

from coldshelf.errors import InvalidJob, VerificationFailed
from coldshelf.files import Folder, literal_glob
from coldshelf.operators.selection import PARENT_MONTH
from coldshelf.sources.base import Database

# Staging directory. Parquet readers skip directories with a leading underscore.
_UNFINISHED = "_unfinished"


def publish_tables(
    database: Database, location: str | os.PathLike, names: Iterable[str] = ()
) -> dict[str, Folder]:
    """Write the named tables (default: all) to a new directory as `<name>.parquet` and return their paths.

    The output is independent of the database's files, so later changes do not affect it. No table is
    published until all have been written and their row counts match the source.
    """
    spark = database.spark
    root = Folder(database.spark, location)
    if root.exists():
        raise InvalidJob(f"{root.uri} already exists")
    tables = database.for_tables(database.table, list(names) or database.table_names())
    if missing := [name for name, table in tables.items() if not table.exists]:
        raise InvalidJob(f"no such table: {', '.join(missing)}")

    def stage_table(name: str) -> Folder:
        table = tables[name]
        staging_dir = root / _UNFINISHED / name
        (
            table.rows.drop(PARENT_MONTH)
            if table.period == PARENT_MONTH
            else table.rows
        ).write.parquet(staging_dir.uri)
        actual = spark.read.parquet(literal_glob(staging_dir.uri)).count()
        expected = table.count()
        if actual != expected:
            raise VerificationFailed(
                f"{actual} rows of {name} were written, but it has {expected}"
            )
        return staging_dir

    output_dirs = {name: root / f"{name}.parquet" for name in tables}
    for name, staging_dir in database.for_tables(stage_table, tables).items():
        staging_dir.move_to(output_dirs[name])
    return output_dirs

"""Commands for Parquet database maintenance and text dumps."""

from __future__ import annotations

from pyspark.sql.types import StructType

from coldshelf.cli import arguments as args
from coldshelf.cli.context import Context
from coldshelf.errors import InvalidJob
from coldshelf.operators.unions import union_labelled
from coldshelf.plans import periods
from coldshelf.plans.publication import publish_tables
from coldshelf.plans.repair import load_dump
from coldshelf.sources.dump import write_dump
from coldshelf.sources.parquet import ParquetDatabase

_FOLDER = args.option("folder", help="a folder of Parquet tables")
_TARGET = args.required_option("--to", "a new folder", metavar="FOLDER")
_TABLE = args.required_option("--table", "the table's name")


@args.command(args.SINGLE_DATABASE_OPTIONS, _TARGET)
def store_by_month(context: Context) -> None:
    """Copy the transactional tables into monthly partitions, so that whole partitions can be expired."""
    policies = context.policies.only(context.policies.transactional())
    tables = context.database().read_checked(policies, policies)
    target = ParquetDatabase(context.spark, context.new_folder(context.options.to))
    periods.store_by_month(target, tables, policies)


@args.command(_FOLDER, args.CUTOFF, args.POLICIES_OPTION)
def expire(context: Context) -> None:
    """Purge month-partitioned tables, rewriting only the partition that contains the cutoff."""
    database = ParquetDatabase(context.spark, context.options.folder)
    periods.expire_months(database, context.policies, context.options.cutoff)


@args.command(
    _FOLDER,
    args.option("--file-megabytes", type=int, default=periods.TARGET_FILE_BYTES >> 20),
    args.POLICIES_OPTION,
)
def compact(context: Context) -> None:
    """Compact the small files left by repeated runs in the monthly partitions of each keyed table."""
    database = ParquetDatabase(context.spark, context.options.folder)
    policies = context.policies
    keyed_tables = (database.table(name) for name in policies if policies[name].key)
    if not (tables := [table for table in keyed_tables if table.period]):
        raise InvalidJob(f"no keyed table in {database.location} is stored by period")
    target_file_bytes = context.options.file_megabytes << 20
    for table in tables:
        periods.compact(
            table,
            policies[table.name].key,
            target_file_bytes,
            periods.find_fragmented_partitions(table),
        )
    partition_sizes_df = union_labelled(
        {table.name: table.period_sizes() for table in tables}
    )
    context.show(partition_sizes_df.orderBy("table_name", "period"))


@args.command(_FOLDER)
def retired(context: Context) -> None:
    """List the files that a Parquet database no longer references."""
    database = ParquetDatabase(context.spark, context.options.folder)
    for name in database.table_names():
        for file in database.table(name).retired_files():
            print(file)


@args.command(args.SINGLE_DATABASE_OPTIONS, _TARGET, args.TABLES_OPTION)
def publish(context: Context) -> None:
    """Write the current table snapshots as plain Parquet, so that deletes are visible to external readers."""
    for table_dir in publish_tables(
        context.database(), context.options.to, context.options.tables or ()
    ).values():
        print(table_dir.uri)


@args.command(args.SINGLE_DATABASE_OPTIONS, _TABLE, _TARGET)
def dump(context: Context) -> None:
    """Export a table as a lossless comma-separated text dump."""
    write_dump(
        context.database().read(context.options.table),
        context.new_folder(context.options.to),
    )


@args.command(
    args.SINGLE_DATABASE_OPTIONS,
    _TABLE,
    args.required_option("--dump", "the text file or folder to load"),
    args.required_option("--schema", "its columns, as in 'id bigint, note string'"),
    args.required_option(
        "--quarantine", "the folder for invalid records", metavar="FOLDER"
    ),
)
def load(context: Context) -> None:
    """Idempotently append a text dump to a table and quarantine its invalid records."""
    options = context.options
    database = context.database()
    quarantine = ParquetDatabase(context.spark, options.quarantine)
    load_dump(
        database,
        options.table,
        options.dump,
        StructType.fromDDL(options.schema),
        quarantine,
    )
    for target in (database, quarantine):
        print(
            f"{options.table} in {target.location}: {target.table(options.table).count()} rows"
        )


COMMANDS = (store_by_month, expire, compact, retired, publish, dump, load)

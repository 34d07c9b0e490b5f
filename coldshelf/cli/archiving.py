"""Commands that copy or move rows between the live database and the archive."""

from __future__ import annotations

from pyspark.sql.types import StructType

from coldshelf.cli import arguments as args
from coldshelf.cli.context import Context
from coldshelf.errors import InvalidJob
from coldshelf.operators.census import census, preview_archive
from coldshelf.plans import backfill as backfills
from coldshelf.plans import repair as repairs
from coldshelf.plans import tenants
from coldshelf.plans.archive import ArchiveJob
from coldshelf.plans.cycle import run_retention_cycle
from coldshelf.streaming.archive import StreamArchiver
from coldshelf.streaming.feed import drain, read_feed


@args.command(
    args.LIVE_AND_ARCHIVE_OPTIONS,
    *args.SCOPE_OPTIONS,
    args.flag_option("--move", "delete the copied live rows"),
    args.flag_option(
        "--allow-orphans", "move parents even if a child table cannot follow"
    ),
    args.DRY_RUN_OPTION,
    *args.RESUME_OPTIONS,
)
def archive(context: Context) -> int | None:
    """Copy or move the rows in a time window to the archive."""
    options = context.options
    scope = context.window
    policies = context.policies
    if options.dry_run:
        live = context.database("live")
        table_names = policies.requested(live.table_names(), options.tables)
        tables = live.read_checked(policies, policies.with_parents(table_names))
        preview_df = preview_archive(tables, policies, {"target_total_rows": scope})
        return context.show(preview_df.filter(preview_df.table_name.isin(table_names)))
    archiver = context.archiver()
    job = ArchiveJob(
        context.announce_run(),
        scope,
        options.tables,
        options.move,
        options.allow_orphans,
    )
    return context.show_run(archiver.run(job))


@args.command(
    args.LIVE_AND_ARCHIVE_OPTIONS,
    args.required_option(
        "--bounds", "the times between the windows, in rising order", nargs="+"
    ),
    *args.RESUME_OPTIONS,
)
def backfill(context: Context) -> None:
    """Move a large backlog to the archive in consecutive time windows, one at a time."""
    context.show(
        backfills.backfill(
            context.archiver(), context.announce_run(), context.options.bounds
        )
    )


@args.command(
    args.LIVE_AND_ARCHIVE_OPTIONS,
    args.required_option(
        "--move-before", f"live rows older than this are moved; {args.TIME_FORMAT}"
    ),
    args.required_option(
        "--expire-before",
        f"archived rows older than this are deleted; {args.TIME_FORMAT}",
    ),
    *args.RESUME_OPTIONS,
)
def cycle(context: Context) -> int:
    """Move old rows to a month-partitioned archive and delete expired rows from it."""
    archiver = context.archiver()
    cutoffs = (context.options.move_before, context.options.expire_before)
    return context.show_run(
        run_retention_cycle(archiver, context.announce_run(), *cutoffs)
    )


@args.command(
    args.LIVE_AND_ARCHIVE_OPTIONS,
    args.required_option("--table", "the live table whose rows arrive"),
    args.required_option("--feed", "the folder in which they arrive, as Parquet files"),
    args.required_option(
        "--progress", "the job's own folder; the same one continues after a stop"
    ),
    *args.DATE_RANGE_OPTIONS,
    args.TENANTS_OPTION,
    args.flag_option("--move", "delete each committed batch from the live table"),
    args.option(
        "--newest-by",
        metavar="COLUMNS",
        help="the feed's columns that order a row's versions, as in 'written_at timestamp_ntz, write_id bigint';"
        " by default the last to arrive is the newest",
    ),
    args.option("--files-per-batch", type=int, default=1000),
    args.option(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; by default, stop when caught up",
    ),
)
def stream(context: Context) -> None:
    """Stream one table's rows to the archive in separately committed micro-batches.

    Child rows whose parent is not yet in the live database are deferred and retried on the next run. With
    --move, a child row is moved only if its parent is archived: copy the parents first, and move them last.
    """
    options, name, (live, archive) = (
        context.options,
        context.options.table,
        context.sides(),
    )
    tables = live.read_checked(context.policies, context.policies.lineage(name))
    ordering_schema = (
        StructType.fromDDL(options.newest_by) if options.newest_by else StructType()
    )
    schema = StructType(
        [
            *tables[name].schema,
            *(f for f in ordering_schema if f.name not in tables[name].columns),
        ]
    )
    stream_df = read_feed(context.spark, options.feed, schema, options.files_per_batch)
    archiver = StreamArchiver(
        archive, context.policies, context.window, options.progress
    )
    if options.newest_by and options.move:
        raise InvalidJob("--newest-by only copies, so it cannot go with --move")
    if options.newest_by:
        writer = archiver.apply_writes(name, stream_df, ordering_schema.names)
    elif options.move:
        writer = archiver.move(name, stream_df, live)
    elif parent := context.policies[name].parent:
        archiver.release_held(name, tables[parent])
        writer = archiver.copy_children(name, stream_df, tables[parent])
    else:
        writer = archiver.copy(name, stream_df)
    if options.every:
        writer.trigger(
            processingTime=f"{options.every} seconds"
        ).start().awaitTermination()
    else:
        drain(writer)


@args.command(
    args.LIVE_AND_ARCHIVE_OPTIONS,
    args.required_option("--parent", "the table whose children are swept"),
    *args.RESUME_OPTIONS,
)
def sweep(context: Context) -> int:
    """Move late-arriving child rows that no window selects because their parent was already moved."""
    archiver = context.archiver()
    parent = context.options.parent
    return context.show_run(
        repairs.sweep_orphans(archiver, parent, context.announce_run())
    )


@args.command(args.LIVE_AND_ARCHIVE_OPTIONS, *args.SCOPE_OPTIONS)
def repair(context: Context) -> None:
    """Upsert only the rows in a time window that are missing or different in the archive."""
    context.show(
        repairs.repair_archive(
            *context.sides(), context.requested_policies, context.window
        )
    )


@args.command(args.LIVE_AND_ARCHIVE_OPTIONS, *args.SCOPE_OPTIONS)
def restore(context: Context) -> None:
    """Restore the archived rows in a time window without overwriting live rows."""
    selected_dfs = repairs.restore(
        *context.sides(), context.requested_policies, context.window
    )
    context.show(
        census({name: df.filter("restored") for name, df in selected_dfs.items()})
    )


@args.command(
    args.LIVE_AND_ARCHIVE_OPTIONS,
    args.required_option(
        "--tenants-in", "the live table that lists the tenants", metavar="TABLE"
    ),
    args.required_option("--where", "the SQL condition that picks those to move out"),
    *args.RESUME_OPTIONS,
)
def offboard(context: Context) -> int:
    """Move all rows of the selected tenants to the archive, regardless of age."""
    archiver = context.archiver()
    name = context.options.tenants_in
    if not (tenant_column := context.policies[name].tenant):
        raise InvalidJob(f"the policy of {name} names no tenant column")
    tenants_df = (
        archiver.live.read(name).filter(context.options.where).select(tenant_column)
    )
    label = f"{name} where {context.options.where}"
    return context.show_run(
        tenants.offboard(archiver, tenants_df, context.announce_run(), label)
    )


@args.command(
    args.SINGLE_DATABASE_OPTIONS,
    args.required_option("--tenants", "the tenants to export", nargs="+", metavar="ID"),
    args.required_option(
        "--to", "a new folder, which gets one database per tenant", metavar="FOLDER"
    ),
)
def export(context: Context) -> None:
    """Export each listed tenant to a separate directory containing only that tenant's rows."""
    policies = context.policies
    options = context.options
    tenant_table_names = [
        name for name in policies if policies[policies.root(name)].tenant
    ]
    if not tenant_table_names:
        raise InvalidJob("no table has a tenant column")
    tables = context.database().read_checked(policies, tenant_table_names)
    context.show(tenants.export_tenants(tables, policies, options.tenants, options.to))


COMMANDS = (archive, backfill, cycle, stream, sweep, repair, restore, offboard, export)

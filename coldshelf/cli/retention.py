"""Retention commands that delete rows by age."""

from __future__ import annotations

from datetime import datetime

from coldshelf.cli import arguments as args
from coldshelf.cli.context import Context
from coldshelf.errors import InvalidJob
from coldshelf.operators.census import preview_delete
from coldshelf.plans import retention
from coldshelf.plans.purge import delete_slice
from coldshelf.plans.split import split_database
from coldshelf.scope import Scope
from coldshelf.session import create_literal_df

_DATED_TABLE = args.required_option(
    "--table", "the dated table to purge, with its children"
)


def _delete(context: Context, scope: Scope) -> None:
    database = context.database()
    policies = context.policies
    if context.options.dry_run:
        policies = policies.only(policies.transactional())
        context.show(
            preview_delete(database.read_checked(policies, policies), policies, scope)
        )
    else:
        deleted_counts = delete_slice(database, policies, scope).items()
        context.show(
            create_literal_df(
                context.spark, deleted_counts, "table_name string, deleted_rows bigint"
            )
        )


@args.command(args.SINGLE_DATABASE_OPTIONS, args.CUTOFF, args.DRY_RUN_OPTION)
def purge(context: Context) -> None:
    """Delete all rows strictly older than a cutoff, along with their child rows."""
    _delete(context, Scope.before(context.options.cutoff))


@args.command(args.SINGLE_DATABASE_OPTIONS, args.CUTOFF, args.DRY_RUN_OPTION)
def trim(context: Context) -> None:
    """Delete all rows strictly newer than a cutoff, along with their child rows."""
    _delete(context, Scope.after(context.options.cutoff))


@args.command(args.LIVE_AND_ARCHIVE_OPTIONS, args.CUTOFF, *args.RESUME_OPTIONS)
def split(context: Context) -> None:
    """Clone a database into an empty archive, then purge the one and trim the other."""
    live, archive = context.sides()
    checkpoint_dir = (
        context.ledger(archive).run_folder(context.announce_run()) / "split"
    )
    context.show(
        split_database(
            live, archive, context.policies, context.options.cutoff, checkpoint_dir
        )
    )


@args.command(
    args.LIVE_AND_ARCHIVE_OPTIONS, _DATED_TABLE, args.CUTOFF, args.OUTPUT_OPTION
)
def purge_verified(context: Context) -> None:
    """Purge an expired row only if the archive has identical copies of it and all its child rows."""
    options, (live, archive) = context.options, context.sides()
    context.keep_report_beside(live)
    context.show(
        retention.purge_verified(
            live, archive, context.policies, options.table, options.cutoff
        )
    )


@args.command(
    args.SINGLE_DATABASE_OPTIONS,
    _DATED_TABLE,
    args.required_option(
        "--link", "the column in which a row names an earlier row of the same table"
    ),
    args.CUTOFF,
    args.flag_option(
        "--cascade",
        "delete the newer rows that descend from an old one, instead of keeping both",
    ),
    args.OUTPUT_OPTION,
)
def purge_linked(context: Context) -> None:
    """Purge a self-referencing table while preserving referential integrity."""
    options = context.options
    policies = context.policies
    database = context.database()
    context.keep_report_beside(database)
    child_count_columns = {
        f"deleted_{child}": child for child in policies.children(options.table)
    }
    purge_fn = (
        retention.purge_with_descendants
        if options.cascade
        else retention.purge_old_chains
    )
    context.show(
        purge_fn(
            database,
            policies,
            options.table,
            options.link,
            options.cutoff,
            child_count_columns,
        )
    )


@args.command(
    args.SINGLE_DATABASE_OPTIONS,
    args.required_option(
        "--tenants-in", "the table with one row per tenant", metavar="TABLE"
    ),
    args.required_option(
        "--days",
        "its column that says for how many days a tenant's rows stay",
        metavar="COLUMN",
    ),
    args.required_option(
        "--cutoff", f"for tenants without a positive number of days; {args.TIME_FORMAT}"
    ),
    args.option(
        "--now",
        help="the time from which the days are counted back; the present by default",
    ),
    args.OUTPUT_OPTION,
)
def purge_by_tenant(context: Context) -> None:
    """Purge each tenant's rows according to that tenant's retention period."""
    options = context.options
    database = context.database()
    if not (tenant_column := context.policies[options.tenants_in].tenant):
        raise InvalidJob(f"the policy of {options.tenants_in} names no tenant column")
    context.keep_report_beside(database)
    settings_df = database.read(options.tenants_in)
    cutoffs = retention.get_tenant_cutoffs(
        settings_df, tenant_column, options.days, options.now or datetime.now()
    )
    context.show(
        retention.purge_by_tenant(database, context.policies, cutoffs, options.cutoff)
    )


COMMANDS = (purge, trim, split, purge_verified, purge_linked, purge_by_tenant)

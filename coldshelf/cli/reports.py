"""Read-only commands: row counts, audits and built-in queries.

An audit exits with code 1 if it has any findings, so it can be used as a pre-purge check.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from coldshelf.cli import arguments as args
from coldshelf.cli.context import FAILURE, SUCCESS, Context
from coldshelf.errors import InvalidJob
from coldshelf.operators import census as counting
from coldshelf.operators import compare, integrity
from coldshelf.operators.id_ranges import find_id_gaps
from coldshelf.operators.joins import is_integer
from coldshelf.operators.selection import Tables, deduplicate_by_key
from coldshelf.operators.unions import union_all, union_labelled
from coldshelf.policy import TablePolicy
from coldshelf.queries.catalog import discover_queries
from coldshelf.scratch import materialize_with_totals
from coldshelf.sources.base import read_archived_tables, schema_drift
from coldshelf.status import Status


@args.command(
    args.SINGLE_DATABASE_OPTIONS,
    args.flag_option("--transactional", "dated and child tables only"),
)
def census(context: Context) -> None:
    """Count the rows of every table."""
    database = context.database()
    table_names = (
        context.policies.transactional()
        if context.options.transactional
        else database.table_names()
    )
    if not table_names:
        raise InvalidJob(f"there are no tables to count in {database.location}")
    counts = database.for_tables(
        lambda name: database.table(name).count_as(counting.ROW_COUNT), table_names
    )
    context.show(union_labelled(counts))


@args.command(
    args.SINGLE_DATABASE_OPTIONS,
    args.required_option("--cutoffs", args.TIME_FORMAT, nargs="+", metavar="CUTOFF"),
)
def compare_cutoffs(context: Context) -> None:
    """Count the rows that a purge and a trim would delete at each cutoff, in a single pass."""
    policies = context.policies.only(context.policies.transactional())
    tables = context.database().read_checked(policies, policies)
    context.show(counting.sweep_cutoffs(tables, policies, context.options.cutoffs))


@args.command(args.LIVE_AND_ARCHIVE_OPTIONS)
def check(context: Context) -> int:
    """Test the connections to both databases, and compare their schemas."""
    live, archive = context.sides()
    for database in (live, archive):
        print(f"{database.location}: {len(database.table_names())} tables")
    drift = schema_drift(live, archive, context.policies.requested(live.table_names()))
    for name, columns in drift.items():
        if columns != []:
            print(
                f"{name}: {'differs in ' + ', '.join(columns) if columns else 'would be created'}"
            )
    return FAILURE if any(drift.values()) else SUCCESS


@args.command(args.SINGLE_DATABASE_OPTIONS, args.TABLES_OPTION)
def audit_keys(context: Context) -> int:
    """Check that each declared key is non-null and unique, before upserts and deletes rely on it."""
    policies = context.policies
    table_names = _get_auditable_tables(context, lambda policy: True)
    tables = context.database().read_checked(policies, table_names)
    audits = {
        name: integrity.audit_key(tables[name], policies[name].key)
        for name in table_names
    }
    return _report_findings(context, union_labelled(audits), ~col("usable"))


@args.command(args.LIVE_AND_ARCHIVE_OPTIONS, args.TABLES_OPTION, args.OUTPUT_OPTION)
def audit_orphans(context: Context) -> int:
    """List live child rows with no live parent, which archive runs and purges never select."""
    table_names = _get_auditable_tables(
        context, lambda policy: policy.parent is not None
    )
    sources = _read_live_and_archive(context, table_names)
    orphans = {
        name: integrity.find_orphans(*sources, context.policies, name)
        for name in table_names
    }
    return _report_findings(context, union_labelled(orphans))


@args.command(args.LIVE_AND_ARCHIVE_OPTIONS, args.TABLES_OPTION, args.OUTPUT_OPTION)
def audit_gaps(context: Context) -> int:
    """List ID ranges missing from both databases, which may indicate rows lost during a move."""
    table_names = _get_auditable_tables(
        context, lambda policy: policy.transactional and len(policy.key) == 1
    )
    sources = _read_live_and_archive(context, table_names)
    policies = context.policies
    id_dfs = {
        name: union_all(source[name].select(*policies[name].key) for source in sources)
        for name in table_names
    }
    if non_integer_key_tables := [
        name for name, df in id_dfs.items() if not is_integer(df.columns[0], df)
    ]:
        raise InvalidJob(
            f"the key of {', '.join(non_integer_key_tables)} is not an integer"
        )
    return _report_findings(context, find_id_gaps(id_dfs))


@args.command(
    args.LIVE_AND_ARCHIVE_OPTIONS,
    args.CUTOFF,
    args.flag_option("--purge-only", "the archive is not going to be trimmed"),
    args.TABLES_OPTION,
    args.OUTPUT_OPTION,
)
def audit_loss(context: Context) -> int:
    """List the rows that would be lost, or left with only a stale copy, after a purge and trim at a cutoff."""
    table_names = _get_auditable_tables(context, lambda policy: policy.transactional)
    cutoff = context.options.cutoff
    sources = _read_live_and_archive(context, table_names)
    trim = not context.options.purge_only
    at_risk = {
        name: integrity.find_at_risk_rows(
            *sources, context.policies, name, cutoff, trim
        )
        for name in table_names
    }
    return _report_findings(context, union_labelled(at_risk))


@args.command(args.LIVE_AND_ARCHIVE_OPTIONS, *args.SCOPE_OPTIONS)
def reconcile(context: Context) -> int:
    """Reconcile live and archived row counts by month for a time window."""
    table_names = _get_auditable_tables(context, lambda policy: policy.transactional)
    scope = context.window
    sources = _read_live_and_archive(context, table_names)
    monthly_counts = {
        name: integrity.reconcile_months(*sources, context.policies, name, scope)
        for name in table_names
    }
    return _report_findings(
        context, union_labelled(monthly_counts), col("status") != Status.COMPLETED
    )


@args.command(args.LIVE_AND_ARCHIVE_OPTIONS, args.TABLES_OPTION, args.OUTPUT_OPTION)
def diff(context: Context) -> int:
    """List the keys whose rows differ between the live database and the archive, with the differing columns."""
    table_names = _get_auditable_tables(context, lambda policy: True)
    sources = _read_live_and_archive(context, table_names)

    def diff_table(name: str) -> DataFrame:
        policy = context.policies[name]
        return compare.content_diff(
            *(deduplicate_by_key(source[name], policy) for source in sources),
            policy.key,
        )

    return _report_findings(
        context, union_labelled({name: diff_table(name) for name in table_names})
    )


@args.command(
    args.option("name", nargs="?"),
    args.option("--data", help="the folder with the shop tables"),
    args.OUTPUT_OPTION,
)
def query(context: Context) -> None:
    """Run a built-in query on a directory of shop tables, describe a query, or list all queries."""
    options = context.options
    queries = discover_queries()
    if options.name is None:
        for name, query_fn in queries.items():
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
    elif options.name not in queries:
        raise InvalidJob(f"no such query: {options.name}")
    elif options.data:
        context.show(queries[options.name](context.spark, options.data))
    else:
        print(inspect.getdoc(queries[options.name]))


def _get_auditable_tables(
    context: Context, predicate: Callable[[TablePolicy], bool]
) -> list[str]:
    """Return the names of the requested tables that have a key and whose policy satisfies `predicate`."""
    policies = context.policies
    requested = policies.requested(list(policies), context.options.tables)
    if not (
        table_names := [
            name
            for name in requested
            if policies[name].key and predicate(policies[name])
        ]
    ):
        raise InvalidJob("this audit applies to none of the tables")
    return table_names


def _read_live_and_archive(
    context: Context, table_names: list[str]
) -> tuple[Tables, Tables]:
    live, archive = context.sides()
    live_tables = live.read_checked(
        context.policies, context.policies.with_parents(table_names)
    )
    return live_tables, read_archived_tables(archive, live_tables)


def _report_findings(
    context: Context, rows: DataFrame, is_finding: Column | None = None
) -> int:
    """Show the audit results and return the exit code. Without `is_finding`, every row counts as a finding."""
    finding_count = count("*") if is_finding is None else count_if(is_finding)
    rows, totals = materialize_with_totals(rows, findings=finding_count)
    context.show(rows)
    print(f"{totals['findings']} findings")
    return FAILURE if totals["findings"] else SUCCESS


COMMANDS = (
    census,
    compare_cutoffs,
    check,
    audit_keys,
    audit_orphans,
    audit_gaps,
    audit_loss,
    reconcile,
    diff,
    query,
)

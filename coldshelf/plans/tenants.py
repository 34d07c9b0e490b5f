"""Tenant offboarding and data export jobs."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from coldshelf.errors import InvalidJob, VerificationFailed
from coldshelf.files import Folder, literal_glob
from coldshelf.functions.rows import total
from coldshelf.operators.joins import matching
from coldshelf.operators.selection import ROW_COUNT, Tables, with_derived_columns
from coldshelf.operators.unions import union_all, union_labelled
from coldshelf.plans.archive import ArchiveJob, Archiver
from coldshelf.plans.ledger import RunLog
from coldshelf.policy import Policies, TablePolicy
from coldshelf.scope import Selection, parse_tenants
from coldshelf.scratch import materialize_with_totals
from coldshelf.session import run_concurrently, create_literal_df

_OWNER_COLUMN = "export_owner"
_FOLDER_COLUMN = "export_folder"


def offboard(
    archiver: Archiver,
    tenants_df: DataFrame,
    run_id: str,
    label: str = "listed tenants",
) -> RunLog:
    """Move all transactional rows of the given tenants to the archive, regardless of age.

    The single-column `tenants_df` is joined, never collected, so it can be any size. Tables without a
    tenant are skipped. `label` identifies the tenant list in the ledger and must match on resume.
    """

    def select_tenant_rows(name: str, df: DataFrame, policy: TablePolicy) -> DataFrame:
        return matching(df, tenants_df.toDF(policy.tenant))

    if not (names := archiver.policies.with_tenants()):
        raise InvalidJob("no transactional table has a tenant column")
    return archiver.run(
        ArchiveJob(run_id, Selection(label, select_tenant_rows), names, move=True)
    )


def export_tenants(
    tables: Tables,
    policies: Policies,
    tenants: Iterable[int | str],
    location: str | os.PathLike,
) -> DataFrame:
    """Export one database per tenant to `<location>/<tenant>`, containing only that tenant's rows.

    A tenant-scoped archive job does not give this isolation: it copies full tables, and dated tables
    without a tenant, unfiltered. Here every table must have a tenant column or a parent that has one.

    Returns:
        The `row_count` read back for every `tenant` and `table_name`.
    """
    tenants = parse_tenants(tenants)
    if tables_without_tenant := [
        name for name in tables if not policies[policies.root(name)].tenant
    ]:
        raise InvalidJob(
            f"nothing says which tenant owns the rows of {', '.join(tables_without_tenant)}"
        )
    spark = next(iter(tables.values())).sparkSession
    root = Folder(spark, location)
    if not tenants or root.exists():
        raise InvalidJob(
            "an export needs at least one tenant, and a folder that does not exist yet"
        )

    def filter_by_tenant(name: str) -> DataFrame:
        policy = policies[name]
        return (
            tables[name]
            if policy.parent
            else tables[name].filter(col(policy.tenant).isin(*tenants))
        )

    filtered_tables = {name: filter_by_tenant(name) for name in tables}

    def export_table(name: str) -> DataFrame:
        export_df = with_derived_columns(
            filtered_tables, policies, name, _owner_column, orphans=False
        )
        return _write_per_tenant(export_df, name, tenants, root)

    return _validate_and_count_exports(
        run_concurrently(spark, export_table, tables), policies, tenants
    )


def _owner_column(policy: TablePolicy) -> dict[str, Column]:
    return {_OWNER_COLUMN: col(policy.tenant).cast("long")}


def _write_per_tenant(
    df: DataFrame, name: str, tenants: Sequence[int], root: Folder
) -> DataFrame:
    """Write all tenants' rows in one pass without a shuffle, then read them back labelled by directory."""
    staging_dir = root / "_written" / name
    data_df = df.drop(_OWNER_COLUMN)
    df.write.partitionBy(_OWNER_COLUMN).parquet(staging_dir.uri)
    exports = {}
    for tenant in tenants:
        partition_dir = staging_dir / f"{_OWNER_COLUMN}={tenant}"
        target_dir = root / str(tenant) / f"{name}.parquet"
        if partition_dir.exists():
            partition_dir.move_to(target_dir)
        else:
            data_df.limit(0).write.parquet(target_dir.uri)
        exports[tenant] = df.sparkSession.read.schema(data_df.schema).parquet(
            literal_glob(target_dir.uri)
        )
    return union_labelled(exports, _FOLDER_COLUMN)


def _validate_and_count_exports(
    exports: Tables, policies: Policies, tenants: Sequence[int]
) -> DataFrame:
    """Count exported rows and verify, using only the exports, that each is in its tenant's directory."""
    spark = next(iter(exports.values())).sparkSession
    all_tenants_df = create_literal_df(spark, zip(tenants), f"{_FOLDER_COLUMN} bigint")

    def audit_table(name: str) -> DataFrame:
        mismatch = ~col(_OWNER_COLUMN).eqNullSafe(col(_FOLDER_COLUMN))
        df = with_derived_columns(exports, policies, name, _owner_column).select(
            _FOLDER_COLUMN, mismatch.alias("foreign")
        )
        per_tenant = union_all([df, all_tenants_df]).groupBy(
            col(_FOLDER_COLUMN).alias("tenant")
        )
        return per_tenant.agg(
            count("foreign").alias(ROW_COUNT), count_if("foreign").alias("foreign")
        )

    audit_df = union_labelled({name: audit_table(name) for name in exports})
    counts_df, totals = materialize_with_totals(audit_df, foreign=total("foreign"))
    if totals["foreign"]:
        raise VerificationFailed(
            f"{totals['foreign']} exported rows belong to another tenant"
        )
    return counts_df.select("tenant", "table_name", ROW_COUNT)

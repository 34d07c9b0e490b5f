"""Purges with retention rules that depend on more than a row's own age."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, nvl2, when

from coldshelf.errors import InvalidJob, SchemaMismatch
from coldshelf.functions.rows import total
from coldshelf.functions.times import timestamp_ntz_literal
from coldshelf.operators import chains
from coldshelf.operators.integrity import verify_archived_hierarchies
from coldshelf.operators.joins import join_lookup
from coldshelf.operators.selection import (
    ROW_COUNT,
    weighted_derived_columns,
    with_child_counts,
)
from coldshelf.operators.unions import union_labelled
from coldshelf.plans.purge import CascadeDeleter
from coldshelf.policy import Policies, TablePolicy
from coldshelf.scope import Bound, Scope, Selection, parse_bound
from coldshelf.scratch import materialize
from coldshelf.sources.base import (
    Database,
    read_archived_tables,
    require_separate_databases,
    schema_differences,
)

# Approximate limit on how many days can be subtracted before a timestamp overflows.
_MAX_RETENTION_DAYS = 100_000_000


def purge_verified(
    live: Database, archive: Database, policies: Policies, parent: str, cutoff: Bound
) -> DataFrame:
    """Purge an expired parent and its descendants only if every row has an identical archived copy.

    Returns:
        The result of `verify_archived_hierarchies` for every expired parent, computed before the purge.
    """
    policies.require_keys(policies.family(parent))
    require_separate_databases(live, archive)
    deleter = CascadeDeleter.in_family(live, policies, parent)
    tables = deleter.rows
    archived = read_archived_tables(archive, tables)
    for name, archived_df in archived.items():
        if differences := schema_differences(tables[name].schema, archived_df.schema):
            raise SchemaMismatch(name, differences)
    report_df = materialize(
        verify_archived_hierarchies(
            tables, archived, policies, parent, Scope.before(cutoff)
        )
    )
    deleter.of_keys(
        {parent: report_df.filter("verified").select(*policies[parent].key)}
    )
    return report_df


def get_tenant_cutoffs(
    settings_df: DataFrame, tenant_column: str, days_column: str, now: Bound
) -> DataFrame:
    """Return the `cutoff` for each `tenant` with a positive retention period in `days_column`.

    If a tenant has several settings, the longest applies. A retention period beyond the timestamp
    range gives a null cutoff, so all of that tenant's rows are retained.
    """
    retention = make_dt_interval(
        when(F.max(days_column) <= _MAX_RETENTION_DAYS, F.max(days_column)).cast("int")
    )
    per_tenant = settings_df.filter(col(days_column) > 0).groupBy(
        col(tenant_column).alias("tenant")
    )
    return per_tenant.agg(
        (timestamp_ntz_literal(parse_bound(now)) - retention).alias("cutoff")
    )


def purge_by_tenant(
    database: Database, policies: Policies, cutoffs_df: DataFrame, default_cutoff: Bound
) -> DataFrame:
    """Purge tenant-scoped tables using per-tenant cutoffs.

    Args:
        cutoffs_df: One row per `tenant` with a `cutoff` override. A null cutoff retains all rows.

    Returns:
        Per `table_name` and `tenant`: the `cutoff`, `deleted_rows` and `kept_rows`.
        Orphans are counted under the null tenant.
    """
    if not (names := policies.with_tenants()):
        raise InvalidJob("no transactional table has a tenant column")
    cutoffs_df, cutoff = materialize(
        cutoffs_df.select("tenant", "cutoff", lit(True))
    ), col("_cutoff")
    default = timestamp_ntz_literal(parse_bound(default_cutoff))

    def with_cutoffs(df: DataFrame, tenant_column: str) -> DataFrame:
        joined_df = join_lookup(
            df,
            cutoffs_df.toDF(tenant_column, "_cutoff", "_own"),
            [tenant_column],
            "left",
        )
        return joined_df.withColumn(
            "_cutoff", when(col("_own"), cutoff).otherwise(default)
        ).drop("_own")

    def select_expired(name: str, df: DataFrame, policy: TablePolicy) -> DataFrame:
        return (
            with_cutoffs(df, policy.tenant)
            .filter(col(policy.time) < cutoff)
            .drop("_cutoff")
        )

    def derive_columns(policy: TablePolicy):
        return {
            "tenant": col(policy.tenant),
            "_cutoff": cutoff,
            "old": col(policy.time) < cutoff,
        }

    deleter = CascadeDeleter(database, policies.only(names))
    tables = {
        name: df if policies[name].parent else with_cutoffs(df, policies[name].tenant)
        for name, df in deleter.rows.items()
    }
    deleted_count = total(ROW_COUNT, col("old"))
    report_df = materialize(
        union_labelled(
            {
                name: weighted_derived_columns(tables, policies, name, derive_columns)
                for name in names
            }
        )
        .groupBy(
            "table_name", "tenant", nvl2("tenant", cutoff, default).alias("cutoff")
        )
        .agg(
            deleted_count.alias("deleted_rows"),
            (total(ROW_COUNT) - deleted_count).alias("kept_rows"),
        )
    )
    deleter.of_selection(Selection("each tenant's retention", select_expired))
    return report_df


def build_chain_input(
    df: DataFrame, policy: TablePolicy, link: str, scope: Scope
) -> DataFrame:
    """Project a self-referencing table to the chain operators' input schema, marking rows in `scope`."""
    if len(policy.key) != 1 or link not in df.columns:
        raise InvalidJob(
            f"following links needs a key of one column, and a column {link}"
        )
    return df.select(*policy.key, link, scope.condition(policy)).toDF(
        "id", "parent", "marked"
    )


def purge_with_descendants(
    database: Database,
    policies: Policies,
    name: str,
    link: str,
    cutoff: Bound,
    counted: Mapping[str, str],
) -> DataFrame:
    """Purge expired rows, their descendants via the self-referencing `link` column, and their child rows.

    Args:
        counted: The child tables to report on, as `{result column: table}`.

    Returns:
        Each deleted row's key, its `depth` below its nearest expired ancestor `root_id`, and its
        deleted child row counts.
    """
    deleter = CascadeDeleter.in_family(database, policies, name)
    policy, tables = policies[name], deleter.rows
    to_delete_df = chains.find_descendants(
        build_chain_input(tables[name], policy, link, Scope.before(cutoff))
    )
    to_delete_df = to_delete_df.withColumnRenamed("id", *policy.key)
    report_df = materialize(with_child_counts(to_delete_df, tables, policies, counted))
    deleter.of_keys({name: report_df.select(*policy.key)})
    return report_df


def purge_old_chains(
    database: Database,
    policies: Policies,
    name: str,
    link: str,
    cutoff: Bound,
    counted: Mapping[str, str],
) -> DataFrame:
    """Purge an expired row and its children only if every row in its chain has also expired.

    Args:
        counted: The child tables to report on, as `{result column: table}`.

    Returns:
        Each expired row's key, its `chain_id` and `chain_rows`, whether it was `purged`, and its
        deleted child row counts.
    """
    deleter = CascadeDeleter.in_family(database, policies, name)
    policy, tables = policies[name], deleter.rows
    chains_df = chains.with_chain_stats(
        build_chain_input(tables[name], policy, link, Scope.before(cutoff))
    )
    expired_df = chains_df.filter("marked").select(
        "id", "chain_id", "chain_rows", "all_marked"
    )
    expired_df = expired_df.toDF(*policy.key, "chain_id", "chain_rows", "purged")
    deleted_counts = {
        column: when(col("purged"), col(column)).otherwise(0) for column in counted
    }
    report_df = materialize(
        with_child_counts(expired_df, tables, policies, counted).withColumns(
            deleted_counts
        )
    )
    deleter.of_keys({name: report_df.filter("purged").select(*policy.key)})
    return report_df

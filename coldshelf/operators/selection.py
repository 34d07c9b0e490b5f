"""Select a slice of a database, cascading from parent rows to their children."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from coldshelf.functions.rows import is_true, zero_if_null
from coldshelf.functions.times import month_start
from coldshelf.operators.joins import join_lookup, matching, without
from coldshelf.operators.unions import union_all
from coldshelf.operators.upserts import distinct_rows, has_null
from coldshelf.policy import Kind, Policies, TablePolicy
from coldshelf.scope import Scope, Selection

Tables = Mapping[str, DataFrame]

# Maps a dated table's policy to named column expressions over that table.
DerivedColumns = Callable[[TablePolicy], Mapping[str, Column]]

ROW_COUNT = "row_count"

# Derived column with the parent row's month, for child tables that are partitioned by it.
PARENT_MONTH = "parent_month"


def deduplicate_by_key(df: DataFrame, policy: TablePolicy) -> DataFrame:
    """Drop exact duplicates to leave one row per key. Only tables declared to have them are shuffled."""
    return distinct_rows(df) if policy.repeats else df


def as_foreign_keys(
    parent_df: DataFrame, policies: Policies, child: str, *extra_columns: str
) -> DataFrame:
    """Select the parent's key columns aliased to the foreign key names in `child`, plus `extra_columns`."""
    policy = policies[child]
    key_pairs = zip(policies[policy.parent].key, policy.foreign_key)
    return parent_df.select(
        *(col(key).alias(foreign_key) for key, foreign_key in key_pairs), *extra_columns
    )


def select_slice(
    tables: Tables, policies: Policies, table_name: str, scope: Scope | Selection
) -> DataFrame:
    """Return the rows of a table that a job over `scope` applies to.

    A child's own timestamps are ignored, and orphan rows are never selected.
    """
    df = tables[table_name]
    policy = policies[table_name]
    if policy.kind == Kind.DATED:
        return scope.select(table_name, df, policy)
    if policy.kind == Kind.CHILD:
        parent_df = select_slice(tables, policies, policy.parent, scope)
        return matching(df, as_foreign_keys(parent_df, policies, table_name))
    return df.filter(lit(policy.kind == Kind.FULL))


def select_retained_rows(
    tables: Tables, policies: Policies, table_name: str, scope: Scope
) -> DataFrame:
    """Return the rows left after deleting `scope`. Orphans and rows with null timestamps are always retained."""
    df = tables[table_name]
    policy = policies[table_name]
    if policy.kind == Kind.DATED:
        return df.filter(~is_true(scope.condition(policy)))
    if policy.kind == Kind.CHILD:
        parent_df = select_slice(tables, policies, policy.parent, scope)
        return without(df, as_foreign_keys(parent_df, policies, table_name))
    return df


def _derived_column_names(
    policies: Policies, table_name: str, derive_fn: DerivedColumns
) -> list[str]:
    return list(derive_fn(policies[policies.root(table_name)]))


def _parent_derived_columns(
    tables: Tables,
    policies: Policies,
    child: str,
    derive_fn: DerivedColumns,
    orphans: bool = True,
) -> DataFrame:
    parent_df = with_derived_columns(
        tables, policies, policies[child].parent, derive_fn, orphans
    )
    return as_foreign_keys(
        parent_df, policies, child, *_derived_column_names(policies, child, derive_fn)
    )


def with_derived_columns(
    tables: Tables,
    policies: Policies,
    table_name: str,
    derive_fn: DerivedColumns,
    orphans: bool = True,
) -> DataFrame:
    """Add columns derived from each row or, for a child table, from its parent row.

    Args:
        orphans: Whether to keep rows without a parent, with nulls in the derived columns. If false,
            the scan can be pruned to the range of the parent keys.
    """
    df = tables[table_name]
    policy = policies[table_name]
    if policy.kind != Kind.CHILD:
        return df.withColumns(dict(derive_fn(policy)))
    lookup_df = deduplicate_by_key(
        _parent_derived_columns(tables, policies, table_name, derive_fn, orphans),
        policies[policy.parent],
    )
    return join_lookup(
        df, lookup_df, policy.foreign_key, "left" if orphans else "inner"
    )


def with_parent_month(tables: Tables, policies: Policies, child: str) -> DataFrame:
    return with_derived_columns(
        tables, policies, child, lambda policy: {PARENT_MONTH: month_start(policy.time)}
    )


def weighted_derived_columns(
    tables: Tables, policies: Policies, table_name: str, derive_fn: DerivedColumns
) -> DataFrame:
    """Return the columns `with_derived_columns` would add, each row representing `row_count` table rows.

    Intended for counting. Child rows are matched to their parent in one aggregation, so a parent with
    a large share of the rows causes no skew, and duplicate parents do not inflate the counts.
    """
    df = tables[table_name]
    policy = policies[table_name]
    derived_names = _derived_column_names(policies, table_name, derive_fn)
    unit_weight = lit(1).cast("long").alias(ROW_COUNT)
    if policy.kind != Kind.CHILD:
        return df.withColumns(dict(derive_fn(policy))).select(
            *derived_names, unit_weight
        )
    parent_df = _parent_derived_columns(tables, policies, table_name, derive_fn).filter(
        ~has_null(policy.foreign_key)
    )
    per_parent = union_all(
        [df.select(*policy.foreign_key, unit_weight), parent_df]
    ).groupBy(*policy.foreign_key)
    weighted_df = per_parent.agg(
        *(F.max(name).alias(name) for name in derived_names),
        count(ROW_COUNT).alias(ROW_COUNT),
    )
    return weighted_df.filter(col(ROW_COUNT) > 0).select(*derived_names, ROW_COUNT)


def with_child_counts(
    parent_df: DataFrame,
    tables: Tables,
    policies: Policies,
    count_columns: Mapping[str, str],
) -> DataFrame:
    """Add child row counts to each parent row, given `count_columns` as `{output column: child table}`."""
    for column, child in count_columns.items():
        policy = policies[child]
        parent_key = list(policies[policy.parent].key)
        counts_df = (
            tables[child].groupBy(*policy.foreign_key).count().toDF(*parent_key, column)
        )
        parent_df = parent_df.join(counts_df, parent_key, "left").withColumn(
            column, zero_if_null(column)
        )
    return parent_df

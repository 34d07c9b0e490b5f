"""Table and slice row counts for dry runs of archive, purge and trim jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, expr, lit, struct

from coldshelf.functions.rows import quoted, total
from coldshelf.operators.joins import filter_to_key_range, is_broadcastable
from coldshelf.operators.selection import (
    ROW_COUNT,
    Tables,
    as_foreign_keys,
    select_slice,
    weighted_derived_columns,
)
from coldshelf.operators.unions import union_all, union_labelled
from coldshelf.policy import Kind, Policies, TablePolicy
from coldshelf.scope import Bound, Scope, parse_bound


def census(tables: Tables) -> DataFrame:
    """Return the `table_name` and exact `row_count` of each table, including empty tables."""
    counts = {
        name: df.agg(F.count("*").alias(ROW_COUNT)) for name, df in tables.items()
    }
    return union_labelled(counts)


def row_counts(tables: Tables) -> dict[str, int]:
    """Return row counts keyed by table name, computed in a single query."""
    return dict(census(tables).collect())


def collect_counts(*dfs: DataFrame) -> dict[str, int]:
    """Collect the non-null columns of several single-row DataFrames into a dict using a single query."""
    rows = union_all(dfs).collect()
    return {
        name: count
        for row in rows
        for name, count in row.asDict().items()
        if count is not None
    }


def count_slice(
    tables: Tables, policies: Policies, table_name: str, scope: Scope
) -> DataFrame:
    """Return a single row with the `row_count` of a table's slice.

    If the join requires a shuffle, child rows are pre-aggregated per parent to avoid skew from hot keys.
    """
    policy = policies[table_name]
    if policy.kind != Kind.CHILD:
        return select_slice(tables, policies, table_name, scope).agg(
            F.count("*").alias(ROW_COUNT)
        )
    join_keys = list(policy.foreign_key)
    parents = as_foreign_keys(
        select_slice(tables, policies, policy.parent, scope), policies, table_name
    )
    children = filter_to_key_range(tables[table_name], parents, join_keys)
    if is_broadcastable(parents):
        return children.join(parents, join_keys, "left_semi").agg(
            F.count("*").alias(ROW_COUNT)
        )
    child_counts = children.groupBy(join_keys).count()
    # Use an outer join because Spark would push a semi join below the aggregation.
    flagged_counts = child_counts.join(
        parents.distinct().withColumn("_chosen", lit(True)), join_keys, "left"
    )
    return flagged_counts.agg(total("count", col("_chosen")).alias(ROW_COUNT))


def preview_delete(tables: Tables, policies: Policies, scope: Scope) -> DataFrame:
    """Return the `table_name` and the `row_count` within `scope` for each transactional table."""
    table_names = policies.transactional()
    return union_labelled(
        {name: count_slice(tables, policies, name, scope) for name in table_names}
    )


def preview_archive(
    tables: Tables, policies: Policies, scopes: Mapping[str, Scope]
) -> DataFrame:
    """Return each table's `policy`, `total_rows` and one row count column per named scope.

    Each table is scanned once, regardless of the number of scopes.
    """

    def build_scope_flags(policy: TablePolicy):
        return {column: scope.condition(policy) for column, scope in scopes.items()}

    def build_constant_flags(policy: TablePolicy):
        return dict.fromkeys(scopes, lit(policy.kind == Kind.FULL))

    def count_by_scope(table_name: str) -> DataFrame:
        derive_columns = (
            build_scope_flags
            if policies[table_name].transactional
            else build_constant_flags
        )
        return weighted_derived_columns(
            tables, policies, table_name, derive_columns
        ).agg(
            lit(policies[table_name].kind.value).alias("policy"),
            total(ROW_COUNT).alias("total_rows"),
            *(total(ROW_COUNT, col(column)).alias(column) for column in scopes),
        )

    return union_labelled({name: count_by_scope(name) for name in tables})


def sweep_cutoffs(
    tables: Tables, policies: Policies, cutoffs: Iterable[Bound]
) -> DataFrame:
    """Count rows before, at and after each cutoff, and rows with null timestamps, per transactional table.

    A single pass buckets each row either at a cutoff or between two cutoffs. All counts are sums over
    the resulting histogram, which has two buckets per cutoff.
    """
    cutoff_literals = [
        f"TIMESTAMP_NTZ '{cutoff}'" for cutoff in sorted(set(map(parse_bound, cutoffs)))
    ]

    def assign_bucket(policy: TablePolicy):
        return {
            "place": expr(
                _build_bucket_search_sql(quoted(policy.time), cutoff_literals)
            )
        }

    def build_histogram(table_name: str) -> DataFrame:
        counts = (
            weighted_derived_columns(tables, policies, table_name, assign_bucket)
            .groupBy("place")
            .agg(total(ROW_COUNT).alias(ROW_COUNT))
        )
        return counts.agg(collect_list(struct("place", ROW_COUNT)).alias("histogram"))

    def count_rows_where(predicate):
        matching_entries = F.filter(
            "histogram", lambda entry: predicate(entry["place"])
        )
        return aggregate(
            matching_entries,
            lit(0).cast("long"),
            lambda acc, entry: acc + entry[ROW_COUNT],
        )

    cutoff_bucket = col("position") * 2 + 1
    return (
        union_labelled(
            {name: build_histogram(name) for name in policies.transactional()}
        )
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(cutoff_literals)})) AS (position, cutoff)",
        )
        .select(
            "cutoff",
            "table_name",
            count_rows_where(lambda bucket: bucket < cutoff_bucket).alias(
                "before_rows"
            ),
            count_rows_where(lambda bucket: bucket == cutoff_bucket).alias("at_rows"),
            count_rows_where(lambda bucket: bucket > cutoff_bucket).alias("after_rows"),
            count_rows_where(lambda bucket: bucket.isNull()).alias("undated_rows"),
        )
    )


def _build_bucket_search_sql(
    value: str, cutoffs: Sequence[str], offset: int = 0
) -> str:
    """Build a SQL binary search that returns `2i + 1` at the i-th sorted cutoff and `2i` just before it."""
    if not cutoffs:
        return str(2 * offset)
    mid = len(cutoffs) // 2
    left_sql = _build_bucket_search_sql(value, cutoffs[:mid], offset)
    right_sql = _build_bucket_search_sql(value, cutoffs[mid + 1 :], offset + mid + 1)
    return (
        f"CASE WHEN {value} < {cutoffs[mid]} THEN {left_sql} WHEN {value} > {cutoffs[mid]} THEN {right_sql}"
        f" WHEN {value} IS NOT NULL THEN {2 * (offset + mid) + 1} END"
    )

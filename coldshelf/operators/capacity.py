"""Capacity planning: per-tenant row counts and growth forecasts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lit,
    month,
    to_date,
    try_divide,
    year,
)

from coldshelf.functions.rows import total
from coldshelf.operators.running import running
from coldshelf.operators.selection import ROW_COUNT, Tables, weighted_derived_columns
from coldshelf.operators.unions import union_labelled
from coldshelf.policy import Policies, TablePolicy
from coldshelf.scope import Scope
from coldshelf.scratch import materialize_with_totals

TENANT = "tenant"


def rank_tenants(
    tables: Tables,
    policies: Policies,
    table_by_column: Mapping[str, str],
    purge_scope: Scope,
) -> DataFrame:
    """Rank each `tenant` by row count. Null counts as one tenant, and orphan rows are excluded.

    Args:
        table_by_column: The tables to count, as `{output column: table name}`.

    Returns:
        The per-table counts, their sum `total_rows`, the number of `purgeable_rows`, the tenant's
        `row_share` of all rows, and its `size_rank`. Tied tenants get the same rank.
    """

    def derive_columns(policy: TablePolicy):
        return {
            TENANT: col(policy.tenant),
            "old": purge_scope.condition(policy),
            "owned": lit(True),
        }

    counts = {
        name: weighted_derived_columns(tables, policies, name, derive_columns)
        for name in table_by_column.values()
    }
    table_aggs = (
        total(ROW_COUNT, col("table_name") == table).alias(column)
        for column, table in table_by_column.items()
    )
    tenants, totals = materialize_with_totals(
        union_labelled(counts)
        .filter("owned")
        .groupBy(TENANT)
        .agg(
            *table_aggs,
            total(ROW_COUNT).alias("total_rows"),
            total(ROW_COUNT, col("old")).alias("purgeable_rows"),
        ),
        rows=total("total_rows"),
    )
    size_histogram = tenants.groupBy("total_rows").count()
    larger_tenant_counts = running(
        size_histogram,
        [desc("total_rows")],
        sums={"count": col("count")},
        inclusive=False,
    )
    ranks = larger_tenant_counts.select(
        "total_rows",
        try_divide("total_rows", lit(totals["rows"])).alias("row_share"),
        (col("count") + 1).alias("size_rank"),
    )
    return tenants.join(ranks, "total_rows").select(
        *tenants.columns, "row_share", "size_rank"
    )


def forecast_growth(
    df: DataFrame, policy: TablePolicy, first_month: date, months: int, horizon: int
) -> DataFrame:
    """Fit a linear trend to each tenant's monthly row counts and extrapolate it by `horizon` months.

    A least-squares fit over evenly spaced counts depends only on the row count and the sum of the
    rows' month indices, so one aggregation fits all tenants and accounts for empty months.

    Returns:
        `tenant`, `history_rows`, `slope`, the `intercept` at the first month, and `forecast_rows`,
        the sum of the monthly forecasts over the horizon with negative values clamped to 0.
    """
    row_date = to_date(policy.time)
    month_index = (
        (year(row_date) - first_month.year) * 12 + month(row_date) - first_month.month
    )
    history = df.select(col(policy.tenant).alias(TENANT), month_index.alias("month"))
    valid_history = history.filter(
        col(TENANT).isNotNull() & col("month").between(0, months - 1)
    )

    mean_month = (months - 1) / 2
    sum_of_squares = months * (months**2 - 1) / 12
    slope = (F.sum("month") - mean_month * count("*")) / sum_of_squares
    trends = valid_history.groupBy(TENANT).agg(
        count("*").alias("history_rows"),
        slope.alias("slope"),
        (count("*") / months - mean_month * slope).alias("intercept"),
    )
    monthly_forecasts = (
        greatest(col("intercept") + col("slope") * future_month, lit(0.0))
        for future_month in range(months, months + horizon)
    )
    return trends.withColumn("forecast_rows", sum(monthly_forecasts, lit(0.0)))

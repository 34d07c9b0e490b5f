"""Tenant-level jobs and reports, where each shop is a tenant."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, trim

from coldshelf.functions.rows import is_true, total
from coldshelf.operators import capacity
from coldshelf.operators.selection import ROW_COUNT, weighted_derived_columns
from coldshelf.operators.unions import union_all, union_labelled
from coldshelf.operators.upserts import upsert
from coldshelf.plans.tenants import export_tenants, offboard
from coldshelf.policy import Kind, TablePolicy
from coldshelf.queries import shop
from coldshelf.queries.shop import ACTIVITY, CALLS, ITEMS, LOGS, ORDERS, POLICIES, SHOPS
from coldshelf.scratch import scratch_folder

# Activity log rows have no shop column; those that reference an order belong to that order's shop.
OWNERSHIP_POLICIES = POLICIES | {
    ACTIVITY: TablePolicy(
        Kind.CHILD, key=("id",), parent=ORDERS, foreign_key=("subject_id",)
    )
}


def tenant_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each listed shop's rows to a separate directory and return row counts for each export.

    Use to deliver a shop's data to it. Unlike an archive job filtered by shop, each export is
    verified to contain no rows from other shops.
    """
    tables = shop.read_tables(spark, data_dir, POLICIES.requested(shop.ALL_TABLES))
    tables[ACTIVITY] = tables[ACTIVITY].filter(col("subject_type") == "order")
    counts = export_tenants(
        tables, OWNERSHIP_POLICIES, shop.LISTED_SHOPS, scratch_folder(spark) / "exports"
    )
    return counts.withColumnRenamed("tenant", "shop_id")


def offboard_closed_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move all rows owned by closed shops to the archive and return counts per shop and table.

    Closed shops are matched with a join, so there is no limit on their number. Rows are moved
    regardless of age.
    """
    workspace = shop.Workspace(spark, data_dir, POLICIES.with_tenants())
    closed_shops = (
        workspace.given.read(SHOPS)
        .filter(lower(trim("status")) == "closed")
        .select("id")
    )
    tables_before = workspace.live.read_all()
    offboard(workspace.archiver, closed_shops, "closed-shops").require_completed()

    def attribute_to_shops(name: str, df: DataFrame) -> DataFrame:
        """Resolve each row's shop, using pre-move orders so that orphaned child rows are still counted."""
        return weighted_derived_columns(
            tables_before | {name: df},
            POLICIES,
            name,
            lambda policy: {"shop_id": col(policy.tenant)},
        )

    snapshots = {
        "before": tables_before,
        "after": workspace.live.read_all(),
        "archived": workspace.archive.read_all(),
    }
    counts = union_all(
        union_labelled(
            {name: attribute_to_shops(name, tables[name]) for name in tables}
        ).withColumnRenamed(ROW_COUNT, label)
        for label, tables in snapshots.items()
    )
    deleted_count = total("before") - total("after")
    moved_counts = counts.groupBy("shop_id", "table_name").agg(
        deleted_count, total("archived")
    )
    return moved_counts.toDF(
        "shop_id", "table_name", "deleted_rows", "archived_rows"
    ).filter("deleted_rows != 0 OR archived_rows != 0")


def tenant_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shops by live row count and report how many rows a purge at the cutoff would delete.

    Helps choose which shops to archive first. Child rows are attributed to their order's shop.
    """
    count_columns = {
        "order_rows": ORDERS,
        "item_rows": ITEMS,
        "log_rows": LOGS,
        "call_rows": CALLS,
    }
    tables = shop.read_tables(spark, data_dir, [*count_columns.values(), SHOPS])
    ranked_shops = capacity.rank_tenants(tables, POLICIES, count_columns, shop.OLD)
    known_shops = tables[SHOPS].selectExpr(
        f"id AS {capacity.TENANT}", "true AS known_shop"
    )
    return ranked_shops.join(known_shops, capacity.TENANT, "left").select(
        col(capacity.TENANT).alias("shop_id"),
        is_true(col("known_shop")).alias("known_shop"),
        *ranked_shops.drop(capacity.TENANT).columns,
    )


def growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each shop's order trend on two years of live and archived history and forecast the next year.

    Used for capacity planning. The archive is included because omitting moved rows would understate
    historical volume and overstate growth.
    """
    live, archive = shop.read_live_and_archive(spark, data_dir, [ORDERS])
    history = upsert(archive[ORDERS], live[ORDERS], POLICIES[ORDERS].key)
    trends = capacity.forecast_growth(
        history, POLICIES[ORDERS], first_month=date(2024, 7, 1), months=24, horizon=12
    )
    rounded_columns = (
        F.round(name, 6).alias(name) for name in ("slope", "intercept", "forecast_rows")
    )
    return trends.select(
        col(capacity.TENANT).alias("shop_id"), "history_rows", *rounded_columns
    )

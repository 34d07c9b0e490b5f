"""Read-only audits of the live database and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from coldshelf.functions.rows import zero_if_null
from coldshelf.functions.times import month_start
from coldshelf.operators import compare, id_ranges, integrity
from coldshelf.operators.selection import select_slice
from coldshelf.operators.unions import union_all, union_labelled
from coldshelf.operators.upserts import upsert
from coldshelf.queries import shop
from coldshelf.queries.shop import ARCHIVE_TABLE_NAMES, ITEMS, LOGS, ORDERS, POLICIES
from coldshelf.scope import Scope

# The window that earlier runs should have copied.
EARLIER_WINDOW = Scope.between("2024-01-01", shop.CUTOFF)

CANDIDATE_KEYS = {
    ORDERS: [["id"], ["tracking_code"]],
    ITEMS: [["id"], ["order_id", "product_id"]],
    LOGS: [["id"]],
    shop.SHOP_USERS: [["shop_id", "user_id"]],
}

ORDERS_PER_SAMPLED_MONTH = 50

CANDIDATE_WAITS_IN_DAYS = (1, 7, 30, 90, 180, 365)


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each candidate key for nulls and duplicates that would make upserts and deletes unsafe.

    Parquet does not enforce keys, and a move using an invalid key would delete rows it never copied.
    Exact duplicates are safe; null keys and conflicting rows with the same key are not.
    """
    tables = shop.read_tables(spark, data_dir, list(CANDIDATE_KEYS))
    audits = {
        name: union_all(integrity.audit_key(tables[name], key) for key in keys)
        for name, keys in CANDIDATE_KEYS.items()
    }
    return union_labelled(audits)


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find child rows with no order in the same database, which regular jobs never select.

    The `reason` column indicates the fix: `other_store` rows can be moved to their order's store,
    while `null_key` and `nowhere` rows need manual review.
    """
    live, archive = shop.read_live_and_archive(spark, data_dir, shop.ORDER_FAMILY)
    orphans = {
        name: integrity.find_orphans(live, archive, POLICIES, name)
        for name in (ITEMS, LOGS)
    }
    orphans[ARCHIVE_TABLE_NAMES[ITEMS]] = integrity.find_orphans(
        archive, live, POLICIES, ITEMS
    )
    return union_labelled(orphans)


def late_children_by_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items and logs created more than N days after their order, for each candidate wait.

    Helps choose the minimum age of a window before it is moved: rows that arrive after their order
    was moved are orphaned and require an orphan sweep.
    """
    tables = shop.read_tables(spark, data_dir, shop.ORDER_FAMILY)
    late_counts = {
        name: integrity.count_late_children(
            tables, POLICIES, name, "created_at", CANDIDATE_WAITS_IN_DAYS
        )
        for name in POLICIES.children(ORDERS)
    }
    return union_labelled(late_counts).withColumnRenamed("late_parents", "late_orders")


def id_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order and item id ranges missing from both stores, which may indicate data loss in a move.

    Returns one row per gap with its bounds and length, so the cost does not depend on the size of
    the gap.
    """
    stores = shop.read_live_and_archive(spark, data_dir)
    ids = {
        name: union_all(store[name].select("id") for store in stores)
        for name in ARCHIVE_TABLE_NAMES
    }
    return id_ranges.find_id_gaps(ids)


def reconcile_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rows that earlier runs should have copied against the archive, by month.

    Matches on ids because a run's own counters can be wrong and extra archived rows must not mask
    missing ones. Items are grouped by their order's month.
    """
    stores = shop.read_live_and_archive(spark, data_dir)
    return union_labelled(
        {
            name: integrity.reconcile_months(*stores, POLICIES, name, EARLIER_WINDOW)
            for name in ARCHIVE_TABLE_NAMES
        }
    )


def reconcile_shop_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live and archived order counts and amounts per shop and month of the earlier window.

    Uses control totals instead of a row-level join. Groups that are not `balanced` need investigation.
    """
    stores = shop.read_live_and_archive(spark, data_dir, [ORDERS])
    live_df, archive_df = (
        select_slice(store, POLICIES, ORDERS, EARLIER_WINDOW) for store in stores
    )
    group_columns = ["shop_id", month_start("created_at").alias("month_start")]
    return compare.reconcile_totals(live_df, archive_df, group_columns, "total")


def archive_content_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order that is not identical in both stores, with the columns that differ.

    Detects stale copies that a comparison of ids or update timestamps would miss.
    """
    live, archive = shop.read_live_and_archive(spark, data_dir, [ORDERS])
    return compare.content_diff(live[ORDERS], archive[ORDERS], POLICIES[ORDERS].key)


def daily_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily checksums of live and archived items to find mismatches without transferring rows.

    Each store only needs to send one short digest per day; days that are not `identical` can then
    be compared row by row.
    """
    day = to_date("created_at").alias("created_day")
    stores = shop.read_live_and_archive(spark, data_dir, [ITEMS])
    live_digests, archive_digests = (
        compare.group_digests(store[ITEMS], day) for store in stores
    )
    return compare.compare_digests(live_digests, archive_digests, "created_day")


def retention_loss_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders and items that a purge and a trim at the cutoff would lose or leave stale.

    Run this before both jobs: an empty result means every deleted row is retained in the other store.
    """
    stores = shop.read_live_and_archive(spark, data_dir)
    at_risk = {
        name: integrity.find_at_risk_rows(*stores, POLICIES, name, shop.CUTOFF)
        for name in ARCHIVE_TABLE_NAMES
    }
    return union_labelled(at_risk)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot-check the archive with a random sample of purge-eligible orders, stratified by month.

    Uses the same sample size for small and large months, at a fraction of the cost of a full
    comparison. The sample is deterministic for the same input.
    """
    live, archive = shop.read_live_and_archive(spark, data_dir, [ORDERS])
    old_orders = select_slice(live, POLICIES, ORDERS, shop.OLD)
    sample = integrity.spot_check(
        old_orders, archive[ORDERS], POLICIES[ORDERS], ORDERS_PER_SAMPLED_MONTH
    )
    return sample.withColumnRenamed("month_rows", "month_orders")


def unified_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge live and archived orders into a deduplicated history with item totals.

    Makes reports independent of the cutoff. If an id is in both stores, all values come from the live row.
    """
    live, archive = shop.read_live_and_archive(spark, data_dir)
    orders = compare.merge_live_and_archive(live[ORDERS], archive[ORDERS], ["id"])
    amount = F.sum(col("quantity") * col("unit_price"))
    items_by_order = upsert(archive[ITEMS], live[ITEMS], ["id"]).groupBy(
        col("order_id").alias("id")
    )
    totals = items_by_order.agg(
        count("*").alias("item_rows"), amount.alias("item_amount")
    )
    return orders.join(totals, "id", "left").select(
        "id",
        "store",
        "shop_id",
        "status",
        "total",
        "created_at",
        zero_if_null("item_rows").alias("item_rows"),
        zero_if_null("item_amount").cast("decimal(38,2)").alias("item_amount"),
    )

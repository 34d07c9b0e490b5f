"""Jobs that copy or move data to the archive, repair it and restore from it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit

from coldshelf.functions.rows import is_true, total
from coldshelf.operators.joins import join_lookup
from coldshelf.operators.selection import ROW_COUNT, weighted_derived_columns
from coldshelf.operators.unions import union_all, union_labelled
from coldshelf.operators.upserts import get_latest_per_key
from coldshelf.plans import repair
from coldshelf.plans.archive import ArchiveJob
from coldshelf.plans.backfill import backfill
from coldshelf.policy import Policies
from coldshelf.queries import shop
from coldshelf.queries.shop import (
    ARCHIVE_TABLE_NAMES,
    ITEMS,
    ORDERS,
    POLICIES,
    SHOP_USERS,
    Workspace,
)
from coldshelf.scope import Scope
from coldshelf.session import run_concurrently
from coldshelf.sources.parquet import ParquetDatabase

QUARTER_BOUNDARIES = (
    "2025-07-01",
    "2025-10-01",
    "2026-01-01",
    "2026-04-01",
    "2026-07-01",
)

_ARCHIVED_ORDERS = {ORDERS: ARCHIVE_TABLE_NAMES[ORDERS]}


def archive_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the time window for all tables and shops, and return a per-table report.

    This is the standard job: it is safe to rerun and does not modify the live tables. A table is
    `completed` once every selected row has been verified in the archive.
    """
    report = (
        Workspace(spark, data_dir, shop.ALL_TABLES, ARCHIVE_TABLE_NAMES)
        .run(shop.WINDOW)
        .report()
    )
    return report.select(
        "table_name", "target_total_rows", "converted_rows", "dest_total_rows", "status"
    )


def archive_copy_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the window for the listed shops; return every keyed archived row with a `copied` flag.

    Shows how the shop filter applies: child rows are filtered by their order's shop, while full
    tables and the activity log, which has no shop column, ignore the filter.
    """
    workspace = Workspace(spark, data_dir, shop.ALL_TABLES, ARCHIVE_TABLE_NAMES)
    run = workspace.run(shop.LISTED_WINDOW).require_completed()
    keyed_tables = [*shop.TRANSACTIONAL, shop.SHOPS]

    def flag_copied_rows(name: str) -> DataFrame:
        copied_df = workspace.archiver.copied_rows(run, name).selectExpr(
            "id", "true AS copied"
        )
        return (
            workspace.archive.read(name)
            .select("id", "created_at")
            .join(copied_df, "id", "left")
        )

    return union_labelled(
        {name: flag_copied_rows(name) for name in keyed_tables}
    ).fillna({"copied": False})


def archive_copy_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy only the orders, from 2024 to the end of the window, and return the archived orders.

    Refreshes stale copies: the live row overwrites the archived row with the same id, regardless
    of their timestamps.
    """
    workspace = Workspace(spark, data_dir, [ORDERS], _ARCHIVED_ORDERS)
    workspace.run(
        Scope.between("2024-01-01", shop.WINDOW_END), [ORDERS]
    ).require_completed()
    return workspace.archive.read(ORDERS)


def archive_copy_tables_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the listed shops' orders and items; return archived items with an `order_archived` flag.

    Filters by both table and shop. Orders are written first, so a false `order_archived` indicates
    an item orphaned by an earlier run.
    """
    workspace = Workspace(spark, data_dir, [ORDERS, ITEMS], ARCHIVE_TABLE_NAMES)
    workspace.run(shop.LISTED_WINDOW, [ORDERS, ITEMS]).require_completed()
    orders = workspace.archive.read(ORDERS).selectExpr(
        "id AS order_id", "true AS order_archived"
    )
    items = join_lookup(workspace.archive.read(ITEMS), orders, ["order_id"], "left")
    return items.fillna({"order_archived": False})


def archive_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the window for all tables and shops, and report copy and delete counts per table.

    Reduces the size of the live database. Rows are deleted only after their copy is verified, child
    rows are deleted before their orders, and full tables are only copied.
    """
    run = Workspace(spark, data_dir, shop.ALL_TABLES, ARCHIVE_TABLE_NAMES).run(
        shop.WINDOW, move=True
    )
    return run.report().select(
        "table_name",
        "target_total_rows",
        "converted_rows",
        "deleted_rows",
        "source_total_rows",
        "dest_total_rows",
        "status",
    )


def archive_move_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the window for the listed shops, and report which stores contain each transactional id.

    Accounts for every id after a partial move. The activity log has no shop column, so all of its
    rows in the window are moved.
    """
    workspace = Workspace(spark, data_dir, shop.ALL_TABLES, ARCHIVE_TABLE_NAMES)
    workspace.run(shop.LISTED_WINDOW, move=True).require_completed()
    ids_by_store = {
        is_live: union_labelled(
            {name: store.read(name).select("id") for name in shop.TRANSACTIONAL}
        )
        for is_live, store in ((True, workspace.live), (False, workspace.archive))
    }
    live_col = col("live")
    per_id = union_labelled(ids_by_store, "live").groupBy("table_name", "id")
    return per_id.agg(
        bool_or(live_col).alias("in_live"), bool_or(~live_col).alias("in_archive")
    )


def archive_incomplete_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move orders and items but not logs, with `allow_orphans` disabled and enabled.

    Shows the guard against omitting a child table and the effect of overriding it: `new_orphans`
    counts the live rows whose order was deleted.
    """

    def run_move(allow_orphans: bool) -> DataFrame:
        workspace = Workspace(spark, data_dir, shop.ORDER_FAMILY)
        before = workspace.live.read_all()
        job = ArchiveJob(
            "incomplete", shop.WINDOW, (ORDERS, ITEMS), True, allow_orphans
        )
        report = workspace.archiver.run(job).require_no_failure().report()
        orphans = [
            _count_orphans(tables, sign)
            for tables, sign in ((before, -1), (workspace.live.read_all(), 1))
        ]
        count_columns = ("dest_total_rows", "deleted_rows", "new_orphans")
        per_table = union_all([report, *orphans]).groupBy("table_name")
        return per_table.agg(*(total(name).alias(name) for name in count_columns))

    return union_labelled(
        run_concurrently(spark, run_move, (False, True)), "allow_orphans"
    )


def _count_orphans(tables: dict[str, DataFrame], sign: int) -> DataFrame:
    def count_table_orphans(name: str) -> DataFrame:
        counts = weighted_derived_columns(
            tables, POLICIES, name, lambda policy: {"found": lit(True)}
        )
        return counts.agg(
            (sign * total(ROW_COUNT, col("found").isNull())).alias("new_orphans")
        )

    return union_labelled(
        {name: count_table_orphans(name) for name in POLICIES.children(ORDERS)}
    )


def archive_configured_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy two years of the wholesale database, which is defined entirely in configuration.

    Supporting a new schema only requires a policy file. This one has different key names, a keyless
    child table and array columns.
    """
    policies = Policies.preset("wholesale")
    table_names = [
        name
        for name in ParquetDatabase(spark, data_dir).table_names()
        if name in policies
    ]
    workspace = Workspace(spark, data_dir, table_names, policies=policies)
    report = workspace.run(Scope.between("1996-07-01", "1998-07-01")).report()
    return report.select("table_name", "target_total_rows", "dest_total_rows", "status")


def quarterly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the window's orders, items and logs in four consecutive quarterly runs, and report each.

    Smaller moves limit the work lost on failure. An order on the boundary between two quarters
    belongs to the earlier one.
    """
    reports = backfill(
        Workspace(spark, data_dir, shop.ORDER_FAMILY).archiver,
        "quarter",
        QUARTER_BOUNDARIES,
    )
    return reports.select(
        "run_no", "table_name", "deleted_rows", "source_total_rows", "dest_total_rows"
    )


def upsert_multi_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders with the tracking code as a second unique key, and return the archived orders.

    For archives with multiple unique constraints: an incoming order replaces every order with the
    same id or tracking code, as if rows were upserted sequentially in id order.
    """
    policies = Policies(
        {ORDERS: replace(POLICIES[ORDERS], unique=(("tracking_code",),))}
    )
    workspace = Workspace(spark, data_dir, [ORDERS], _ARCHIVED_ORDERS, policies)
    workspace.run(shop.WINDOW).require_completed()
    return workspace.archive.read(ORDERS)


def upsert_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest role grant for each shop and user, and return the archived grants.

    For junction tables with duplicate keys in the incoming rows. Grants with a null key column
    never conflict, so they are all kept.
    """
    workspace = Workspace(spark, data_dir)
    key = ["shop_id", "user_id"]
    latest_df = get_latest_per_key(
        workspace.given.read(SHOP_USERS), key, order=["created_at", "role_name"]
    )
    workspace.archive.table(SHOP_USERS).upsert(latest_df, key)
    return workspace.archive.read(SHOP_USERS)


def append_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the keyless role grants in an initial run, a retry of that run, and a second run.

    Rows without a key cannot be upserted, so the run id makes retries idempotent. Returns each
    distinct archived row with its `copies` count, which is twice the live count.
    """
    workspace = Workspace(spark, data_dir, [SHOP_USERS])
    for run_id in ("a", "a", "b"):
        workspace.archiver.run(ArchiveJob(run_id, shop.WINDOW)).require_completed()
    return shop.count_copies(workspace.archive.read(SHOP_USERS))


def archive_delta_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the window's archived orders and items by writing only missing or changed rows.

    Cheaper than a full copy when most of the window is already archived. Reports inserted,
    replaced and unchanged row counts per table.
    """
    workspace = Workspace(spark, data_dir, [ORDERS, ITEMS], ARCHIVE_TABLE_NAMES)
    return repair.repair_archive(
        workspace.live, workspace.archive, workspace.policies, shop.WINDOW
    )


def orphan_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move late-arriving items and logs whose order was already moved, and return their ids.

    These rows have no live order to take a timestamp from, so no window selects them and they would
    otherwise remain in the live database indefinitely.
    """
    workspace = Workspace(spark, data_dir, shop.ORDER_FAMILY, ARCHIVE_TABLE_NAMES)
    live_before = workspace.live.read_all()
    archive_before = workspace.archive.read_all()
    run = repair.sweep_orphans(workspace.archiver, ORDERS, "sweep").require_completed()

    def summarize_moved_rows(name: str) -> DataFrame:
        keys = workspace.archiver.copied_rows(run, name).select("id")
        deleted_by_id = join_lookup(
            live_before[name], keys, ["id"], "left_semi"
        ).groupBy("id", "order_id")
        existing_df = archive_before.get(name, keys.limit(0)).selectExpr(
            "id", "true AS replaced"
        )
        return deleted_by_id.agg(count("*").alias("deleted_rows")).join(
            existing_df, "id", "left"
        )

    return union_labelled(
        {name: summarize_moved_rows(name) for name in POLICIES.children(ORDERS)}
    ).select(
        "table_name",
        "id",
        "order_id",
        is_true(col("replaced")).alias("replaced"),
        "deleted_rows",
    )


def restore_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the listed shops' orders and items up to the cutoff without overwriting live rows.

    Use this to recover a shop's history. Returns each selected archived id with a flag indicating
    whether it was `restored`.
    """
    workspace = Workspace(spark, data_dir, [ORDERS, ITEMS], ARCHIVE_TABLE_NAMES)
    scope = Scope.between("2023-01-01", shop.CUTOFF, shop.LISTED_SHOPS)
    selected = repair.restore(
        workspace.live, workspace.archive, workspace.policies, scope
    )

    def join_live_rows(name: str) -> DataFrame:
        live_df = workspace.live.read(name).select("id", "created_at")
        return selected[name].select("id", "restored").join(live_df, "id")

    return union_labelled({name: join_live_rows(name) for name in selected})

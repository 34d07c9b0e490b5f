"""Jobs for an archive partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, lit, when

from coldshelf.functions.rows import is_true, total
from coldshelf.functions.times import month_start
from coldshelf.operators.joins import matching
from coldshelf.operators.unions import union_all, union_labelled
from coldshelf.plans import periods
from coldshelf.plans.cycle import run_retention_cycle
from coldshelf.queries import shop
from coldshelf.queries.shop import ARCHIVE_TABLE_NAMES, ORDERS, POLICIES, Workspace
from coldshelf.sources.parquet import ParquetDatabase

EXPIRY_CUTOFF = "2024-01-15"

# Expiry cutoff for the next retention cycle, one month later.
NEXT_EXPIRY_CUTOFF = "2024-02-15"


def _count_rows_by_month(
    archive: ParquetDatabase, table_name: str, count_column: str
) -> DataFrame:
    """Return a snapshot of the row count in each monthly partition."""
    partition_sizes = archive.table(table_name).period_sizes()
    return partition_sizes.select("period", "row_count").toDF(
        "month_start", count_column
    )


def _sum_counts_by_month(*count_dfs: DataFrame) -> DataFrame:
    combined_df = union_all(count_dfs)
    count_columns = combined_df.drop("month_start").columns
    return combined_df.groupBy("month_start").agg(
        *(total(name).alias(name) for name in count_columns)
    )


def archive_month_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders in the archive window into a partitioned archive and report row counts per month.

    Only partitions with affected rows are rewritten. An order with a corrected timestamp moves from
    its old partition to the new one.
    """
    workspace = Workspace(spark, data_dir, [ORDERS])
    existing_df = workspace.given.read(ARCHIVE_TABLE_NAMES[ORDERS])
    periods.store_by_month(workspace.archive, {ORDERS: existing_df}, POLICIES)
    counts_before = _count_rows_by_month(workspace.archive, ORDERS, "rows_before")
    copied_df = workspace.archiver.copied_rows(
        workspace.run(shop.WINDOW).require_completed(), ORDERS
    )

    month = month_start("created_at").alias("month_start")
    removed_df = matching(existing_df, copied_df.select("id")).select(
        month, lit(1).alias("rows_removed")
    )
    added_df = copied_df.select(month, lit(1).alias("rows_added"))
    return _sum_counts_by_month(
        counts_before,
        removed_df,
        added_df,
        _count_rows_by_month(workspace.archive, ORDERS, "rows_after"),
    )


def expire_archive_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete expired orders and their items from the archive and report the outcome per monthly partition.

    Items are partitioned by their order's month, so all partitions before the cutoff month are `dropped`
    without being rewritten.
    """
    archive = Workspace(spark, data_dir).archive
    policies = POLICIES.only(ARCHIVE_TABLE_NAMES)
    periods.store_by_month(
        archive, shop.read_tables(spark, data_dir, ARCHIVE_TABLE_NAMES), policies
    )
    counts_before = {
        name: _count_rows_by_month(archive, name, "rows_before")
        for name in ARCHIVE_TABLE_NAMES
    }
    periods.expire_months(archive, policies, EXPIRY_CUTOFF)

    monthly_counts = {
        ARCHIVE_TABLE_NAMES[name]: _sum_counts_by_month(
            counts_before[name], _count_rows_by_month(archive, name, "rows_after")
        )
        for name in ARCHIVE_TABLE_NAMES
    }
    rows_after = col("rows_after")
    outcome = when(rows_after == 0, "dropped").when(
        rows_after == col("rows_before"), "untouched"
    )
    return union_labelled(monthly_counts).withColumn(
        "outcome", outcome.otherwise("rewritten")
    )


def retention_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move old orders to the archive, expire the oldest, and return each archived order's and item's month.

    Intended to run monthly. A row is `refiled` if it changed partition, either because its live order
    has a corrected timestamp or because that order was first archived in this cycle.
    """
    workspace = Workspace(spark, data_dir, list(ARCHIVE_TABLE_NAMES))
    periods.store_by_month(
        workspace.archive,
        shop.read_tables(spark, data_dir, ARCHIVE_TABLE_NAMES),
        workspace.policies,
    )

    def get_row_partitions(month_column: str) -> DataFrame:
        tables = {
            name: workspace.archive.table(name).with_folders(month_column)
            for name in ARCHIVE_TABLE_NAMES
        }
        return union_labelled(
            {name: df.select("id", month_column) for name, df in tables.items()}
        )

    before_df = get_row_partitions("first_month").withColumn("was_archived", lit(True))
    run_retention_cycle(workspace.archiver, "cycle", shop.CUTOFF, NEXT_EXPIRY_CUTOFF)
    partition_changed = is_true(
        col("was_archived") & ~equal_null("first_month", "month_start")
    )
    after_df = get_row_partitions("month_start").join(
        before_df, ["table_name", "id"], "left"
    )
    return after_df.select(
        "table_name", "id", "month_start", partition_changed.alias("refiled")
    )

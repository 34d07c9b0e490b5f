from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit

from coldshelf import ArchiveJob, ParquetDatabase
from coldshelf.errors import InvalidJob, VerificationFailed
from coldshelf.operators.joins import estimated_bytes
from coldshelf.plans.cycle import run_retention_cycle
from coldshelf.plans.periods import (
    compact,
    expire_months,
    find_fragmented_partitions,
    period_partition_expr,
    store_by_month,
)
from coldshelf.plans.repair import repair_archive, restore
from coldshelf.rehearsal.faults import (
    FaultInjectingDatabase,
    Fault,
    SimulatedCrash,
    make_failing_action,
)
from coldshelf.session import create_literal_df
from coldshelf.sources.base import schema_drift
from coldshelf.streaming.archive import StreamArchiver
from tests import edge
from tests.support import assert_files_range_partitioned, ids_by_table, row_multiset

ORDER_POLICIES = edge.POLICIES.only(["orders", "items"])


@pytest.fixture
def monthly(archive, edge_database):
    store_by_month(archive, edge_database.read_all(ORDER_POLICIES), ORDER_POLICIES)
    return archive


def test_upsert_with_corrected_timestamp_touches_only_old_and_new_partitions(
    spark, monthly
):
    table = monthly.table("orders")
    files_before = table.files_by_period()
    table.upsert(
        create_literal_df(spark, [(3, 2023, edge.at("2024-02-02"))], table.schema),
        ["id"],
    )

    files_after = table.files_by_period()
    assert files_before.pop(date(2025, 12, 1)) and files_after.pop(date(2024, 2, 1))
    assert files_after == files_before
    assert ids_by_table(monthly, ["orders"]) == {"orders": edge.ALL_IDS["orders"]}


def test_child_rows_expire_by_parent_month(monthly):
    files_before = monthly.table("items").files_by_period()
    expire_months(monthly, ORDER_POLICIES, "2025-12-16")
    assert ids_by_table(monthly, ORDER_POLICIES) == {
        "orders": [4, 5, 6, 7],
        "items": [15, 16, 17, 18],
    }
    retained_files = {month: files_before[month] for month in (None, date(2026, 1, 1))}
    assert monthly.table("items").files_by_period() == retained_files


def test_jobs_partition_child_rows_by_parent_month(
    spark, archiver, edge_database, monthly, tmp_path
):
    def delete_archived_items_in_window():
        monthly.table("items").delete(spark.range(12, 16))

    live = ParquetDatabase(spark, edge.write_tables(tmp_path))
    expected_items = row_multiset(monthly.read("items"))
    assert schema_drift(live, monthly, ORDER_POLICIES) == {"orders": [], "items": []}
    delete_archived_items_in_window()
    repair_archive(live, monthly, ORDER_POLICIES, edge.WINDOW)
    assert row_multiset(monthly.read("items")) == expected_items

    delete_archived_items_in_window()
    move_job = ArchiveJob("run", edge.WINDOW, list(ORDER_POLICIES), move=True)
    replace(archiver, live=live, policies=ORDER_POLICIES).run(
        move_job
    ).require_completed()
    assert row_multiset(monthly.read("items")) == expected_items
    restore(live, monthly, ORDER_POLICIES, edge.WINDOW)
    assert row_multiset(live.read("items")) == row_multiset(edge_database.read("items"))


def _get_month_partitions_by_id(database, table_name):
    return dict(
        database.table(table_name).with_folders("month").select("id", "month").collect()
    )


@pytest.mark.parametrize("job", ["copy", "repair", "stream"])
def test_archived_child_rows_move_to_corrected_parent_partition(
    spark, archiver, monthly, tmp_path, job
):
    live = archiver.live
    live.table("orders").update(spark.range(1, 2), {"created_at": "2026-03-03"})
    live.table("items").delete(spark.range(11, 12))
    if job == "copy":
        archiver.run(ArchiveJob("run", edge.WINDOW, ["orders"])).require_completed()
    elif job == "repair":
        repair_archive(live, monthly, ORDER_POLICIES, edge.WINDOW)
    else:
        StreamArchiver(
            monthly, ORDER_POLICIES, edge.WINDOW, tmp_path / "job"
        ).copy_parents("orders", live)
    assert _get_month_partitions_by_id(monthly, "items")[11] == date(2026, 3, 1)

    expire_months(monthly, ORDER_POLICIES, "2026-01-01")
    assert ids_by_table(monthly, ORDER_POLICIES) == {
        "orders": [1, 4, 5, 6, 7],
        "items": [11, 15, 16, 17, 18],
    }


def test_child_row_in_stale_partition_expires_only_with_its_parent(spark, monthly):
    monthly.table("orders").update(spark.range(1, 2), {"created_at": "2026-03-03"})
    monthly.table("orders").update(spark.range(4, 5), {"created_at": "2020-01-01"})
    expire_months(monthly, ORDER_POLICIES, "2026-01-01")
    assert ids_by_table(monthly, ORDER_POLICIES) == {
        "orders": [1, 5, 6, 7],
        "items": [11, 16, 17, 18],
    }


@pytest.mark.parametrize(
    ("side", "operation"), [("live", "delete"), ("archive", "delete_where")]
)
def test_resumed_retention_cycle_matches_uninterrupted_run(archiver, side, operation):
    crashing_db = FaultInjectingDatabase(
        getattr(archiver, side),
        Fault("orders", operation, make_failing_action(SimulatedCrash())),
    )
    with pytest.raises(SimulatedCrash):
        run_retention_cycle(
            replace(archiver, **{side: crashing_db}),
            "cycle",
            "2026-01-01",
            "2025-08-15",
        )
    run_retention_cycle(archiver, "cycle", "2026-01-01", "2025-08-15")
    assert ids_by_table(archiver.live, ORDER_POLICIES) == {
        "orders": [4, 5, 6, 7],
        "items": [15, 16, 17, 18],
    }
    assert _get_month_partitions_by_id(archiver.archive, "orders") == {
        3: date(2025, 12, 1),
        8: date(2025, 9, 1),
    }
    assert _get_month_partitions_by_id(archiver.archive, "items") == dict.fromkeys(
        [13, 14], date(2025, 12, 1)
    )


def test_retention_cycle_rejects_swapped_cutoffs_and_unpartitioned_archive_before_moving_rows(
    archiver,
):
    with pytest.raises(InvalidJob, match="cannot expire"):
        run_retention_cycle(archiver, "cycle", "2025-08-15", "2026-01-01")
    archiver.archive.share(archiver.live, ["orders"])
    with pytest.raises(InvalidJob, match="not stored by"):
        run_retention_cycle(archiver, "cycle", "2026-01-01", "2025-08-15")
    assert ids_by_table(archiver.live, edge.ALL_IDS) == edge.ALL_IDS


def test_expire_months_requires_monthly_partitioning(live):
    with pytest.raises(InvalidJob):
        expire_months(live, ORDER_POLICIES, "2025-12-16")


@pytest.fixture
def fragmented(spark, archive):
    df = spark.range(6000).selectExpr(
        "id",
        "CASE WHEN id >= 100 THEN DATE '2025-02-01' END AS day",
        "sha(string(id)) AS text",
    )
    table = archive.table("log")
    table.create(df.schema, period_partition_expr("day", "quarter"))
    table.publish([table.stage(df), table.stage(df.filter("id % 2 = 0"))])
    return table, df


def test_compaction_deduplicates_rows_into_files_of_target_size(fragmented):
    table, df = fragmented
    compact(table, ["id"], file_bytes=estimated_bytes(table.rows) // 3)
    assert row_multiset(table.rows) == row_multiset(df)
    assert set(row_multiset(table.period_sizes())) == {
        (date(2025, 1, 1), 5900, 3),
        (None, 100, 1),
    }
    assert_files_range_partitioned(table)


def test_compaction_can_be_limited_to_selected_partitions(fragmented):
    table, _ = fragmented
    compact(table, ["id"], periods=[None])
    assert find_fragmented_partitions(table) == [date(2025, 1, 1)]


def test_compaction_keeps_original_files_on_conflicting_duplicates(archive, fragmented):
    table, df = fragmented
    table.append_once(df.filter("id = 7").withColumn("text", lit("other")), "test")
    with pytest.raises(VerificationFailed):
        compact(table, ["id"])
    assert archive.table("log").count() == 9001

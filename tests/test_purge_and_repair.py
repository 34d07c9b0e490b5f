import pytest

from coldshelf import (
    Kind,
    ParquetDatabase,
    TablePolicy,
    purge_before,
    split_database,
    trim_after,
)
from coldshelf.errors import ConcurrentChange, InvalidJob, VerificationFailed
from coldshelf.plans.archive import ArchiveJob
from coldshelf.plans.repair import repair_archive, restore, sweep_orphans
from coldshelf.plans.retention import (
    purge_by_tenant,
    purge_verified,
    get_tenant_cutoffs,
)
from coldshelf.plans.tenants import export_tenants
from coldshelf.rehearsal.faults import (
    FaultInjectingDatabase,
    Fault,
    SimulatedCrash,
    make_failing_action,
)
from coldshelf.session import create_literal_df
from tests import edge
from tests.support import get_file_mtimes, ids, ids_by_table, row_multiset


def _write(database, table_name, *rows):
    table = database.table(table_name)
    table.upsert(create_literal_df(database.spark, rows, table.schema), ["id"])


@pytest.mark.parametrize(
    ("delete", "taken"),
    [(purge_before, edge.BEFORE_CUTOFF), (trim_after, edge.AFTER_CUTOFF)],
)
def test_delete_retains_boundary_null_timestamp_and_orphan_rows(live, delete, taken):
    deleted_counts = delete(live, edge.POLICIES, edge.CUTOFF)
    assert deleted_counts == {"comments": 0} | {
        name: len(deleted_ids) for name, deleted_ids in taken.items()
    }
    assert ids_by_table(live, edge.ALL_IDS) == edge.all_ids_except(taken)
    assert (live.table("shops").version, live.table("batches").version) == (1, 1)
    assert not any(delete(live, edge.POLICIES, edge.CUTOFF).values())


@pytest.mark.parametrize("table", ["items", "orders"])
def test_interrupted_trim_creates_no_orphans_and_completes_on_rerun(live, table):
    crashing_db = FaultInjectingDatabase(
        live, Fault(table, "publish", make_failing_action(SimulatedCrash()))
    )
    with pytest.raises(SimulatedCrash):
        trim_after(crashing_db, edge.POLICIES, edge.CUTOFF)
    assert ids(live.read("orders")) == edge.ALL_IDS["orders"]
    trim_after(live, edge.POLICIES, edge.CUTOFF)
    assert ids_by_table(live, edge.ALL_IDS) == edge.all_ids_except(edge.AFTER_CUTOFF)


def test_purge_cascades_to_grandchildren_without_primary_key(spark, live):
    live.table("parts").overwrite(spark.sql("VALUES 11L, 11L, 12L, NULL AS t(item_id)"))
    policy = TablePolicy(Kind.CHILD, parent="items", foreign_key=("item_id",))
    assert (
        purge_before(live, edge.POLICIES | {"parts": policy}, edge.CUTOFF)["parts"] == 2
    )


def test_split_keeps_rows_at_cutoff_in_both_databases(live, archive):
    report_df = split_database(live, archive, edge.POLICIES, edge.CUTOFF)
    assert {("orders", 8, 7, 3, 2), ("batches", 1, 1, 1, 1)} <= set(
        row_multiset(report_df)
    )
    assert ids_by_table(archive, edge.ALL_IDS) == edge.all_ids_except(edge.AFTER_CUTOFF)
    with pytest.raises(InvalidJob, match="empty archive"):
        split_database(live, archive, edge.POLICIES, edge.CUTOFF)


def test_split_deletes_nothing_if_clone_is_incomplete(spark, live, archive):
    def delete_archived_order():
        archive.table("orders").delete(spark.range(1, 2))

    lossy_archive = FaultInjectingDatabase(
        archive, Fault("orders", "publish", delete_archived_order, after=True)
    )
    with pytest.raises(VerificationFailed):
        split_database(live, lossy_archive, edge.POLICIES, edge.CUTOFF)
    assert ids_by_table(live, edge.ALL_IDS) == edge.ALL_IDS


@pytest.mark.parametrize(
    "side", ["archive", "live"], ids=["while cloning", "while deleting"]
)
def test_interrupted_split_can_only_be_resumed_by_same_job(
    live, archive, tmp_path, side
):
    databases = {"live": live, "archive": archive}
    databases_with_fault = databases | {
        side: FaultInjectingDatabase(
            databases[side],
            Fault("orders", "publish", make_failing_action(SimulatedCrash())),
        )
    }
    with pytest.raises(SimulatedCrash):
        split_database(
            *databases_with_fault.values(),
            edge.POLICIES,
            edge.CUTOFF,
            tmp_path / "split"
        )
    with pytest.raises(InvalidJob, match="another job"):
        split_database(live, archive, edge.POLICIES, "2030-01-01", tmp_path / "split")

    report_df = split_database(
        live, archive, edge.POLICIES, edge.CUTOFF, tmp_path / "split"
    )
    assert {("items", 8, 7, 5, 4), ("batches", 1, 1, 1, 1)} <= set(
        row_multiset(report_df)
    )


def test_verified_purge_aborts_on_concurrent_update(spark, live, archive):
    def update_live_item():
        live.table("items").update(spark.range(11, 12), {"created_at": None})

    archive.share(live, edge.POLICIES.family("orders"))
    archive_with_fault = FaultInjectingDatabase(
        archive, Fault("items", "open", update_live_item)
    )
    with pytest.raises(ConcurrentChange):
        purge_verified(live, archive_with_fault, edge.POLICIES, "orders", edge.CUTOFF)
    assert ids_by_table(live, edge.ALL_IDS) == edge.ALL_IDS


def test_verified_purge_retains_parent_and_children_if_one_child_differs(live, archive):
    archive.share(live, edge.POLICIES.family("orders"))
    _write(archive, "items", (14, 3, None))
    purge_verified(live, archive, edge.POLICIES, "orders", "2026-01-01")
    assert ids_by_table(live, edge.ALL_IDS) == edge.all_ids_except(
        {"orders": [1, 2, 8], "items": [11, 12]}
    )


def test_out_of_range_retention_yields_null_cutoff_and_retains_all_tenant_rows(
    spark, live
):
    settings_df = create_literal_df(
        spark, [(2444, 2**40), (2023, 1)], "id bigint, days bigint"
    )
    cutoffs = get_tenant_cutoffs(settings_df, "id", "days", "2026-07-02")
    report_df = purge_by_tenant(live, edge.POLICIES, cutoffs, edge.CUTOFF)
    assert set(row_multiset(report_df)) >= {
        ("orders", 2444, None, 0, 3),
        ("orders", 2023, edge.at("2026-07-01"), 1, 0),
        ("items", None, edge.at(edge.CUTOFF), 0, 2),
    }


def test_repair_writes_only_missing_or_changed_rows(live, archive, tmp_path):
    archive.share(live, ["orders"])
    _write(archive, "orders", (3, None, None))
    first_report = row_multiset(
        repair_archive(live, archive, edge.POLICIES, edge.WINDOW)
    )
    assert {("orders", 0, 1, 4, 8), ("items", 4, 0, 0, 4)} <= set(first_report)

    mtimes_before = get_file_mtimes(tmp_path)
    assert ("orders", 0, 0, 5, 8) in row_multiset(
        repair_archive(live, archive, edge.POLICIES, edge.WINDOW)
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_late_arriving_children_are_archived_and_can_be_restored_with_parents(archiver):
    live, archive = archiver.live, archiver.archive
    archiver.run(ArchiveJob("move", edge.WINDOW, move=True))
    _write(live, "items", (19, 3, None))
    sweep_orphans(archiver, "orders", "sweep").require_completed()
    assert ids_by_table(live, edge.ALL_IDS) == edge.all_ids_except(edge.IN_WINDOW)

    _write(live, "orders", (2, 1, None))
    restore(live, archive, edge.POLICIES, edge.WINDOW)
    assert ids_by_table(live, edge.ALL_IDS) == edge.ALL_IDS | {
        "items": [*edge.ALL_IDS["items"], 19]
    }
    assert tuple(live.read("orders").filter("id = 2").first()) == (2, 1, None)


def test_export_writes_one_database_per_tenant(spark, edge_database, tmp_path):
    tables = edge_database.read_all(["orders", "items"])
    counts_df = export_tenants(tables, edge.POLICIES, [2444, 1789], tmp_path / "out")
    assert set(row_multiset(counts_df)) == {
        (2444, "orders", 3),
        (2444, "items", 3),
        (1789, "orders", 2),
        (1789, "items", 0),
    }
    exported_db = ParquetDatabase(spark, tmp_path / "out" / "2444")
    assert ids_by_table(exported_db, tables) == {
        "orders": [1, 2, 7],
        "items": [11, 12, 16],
    }
    assert exported_db.read("items").columns == tables["items"].columns


def test_export_rejects_table_without_tenant_column(edge_database, tmp_path):
    with pytest.raises(InvalidJob, match="activity"):
        export_tenants(
            edge_database.read_all(["activity"]), edge.POLICIES, [1], tmp_path / "out"
        )

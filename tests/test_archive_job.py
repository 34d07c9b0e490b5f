from dataclasses import replace
from functools import cache
from pathlib import Path

import pytest

from coldshelf import (
    ArchiveJob,
    Archiver,
    Batching,
    Kind,
    Ledger,
    Pace,
    ParquetDatabase,
    Scope,
    TablePolicy,
)
from coldshelf.errors import ConcurrentChange, InvalidJob, VerificationFailed
from coldshelf.files import Journal
from coldshelf.operators import history
from coldshelf.plans.backfill import backfill, move_with_retries
from coldshelf.plans.ledger import COPY, DELETE, StepState
from coldshelf.rehearsal.faults import (
    FaultInjectingDatabase,
    Fault,
    SimulatedCrash,
    make_failing_action,
)
from coldshelf.session import create_literal_df
from coldshelf.status import Outcome
from tests import edge
from tests.support import get_file_mtimes, ids, ids_by_table, row_multiset

MOVE_JOB = ArchiveJob("run", edge.WINDOW, move=True)
RELATED_TABLES_MOVE_JOB = replace(MOVE_JOB, tables=("orders", "items", "comments"))
SINGLE_ROW_BATCHING = Batching(lambda: Pace(batch_size=1))
PARAMETRIZE_BATCHING = pytest.mark.parametrize(
    "batching", [None, SINGLE_ROW_BATCHING], ids=["at once", "in batches"]
)


def _with_interruption(archiver, side, *fault_args, **fault_kwargs):
    database = FaultInjectingDatabase(
        getattr(archiver, side), Fault(*fault_args, **fault_kwargs)
    )
    return replace(archiver, **{side: database})


def _run_until_delete(archiver, job):
    with pytest.raises(SimulatedCrash):
        _with_interruption(
            archiver, "live", "items", "delete", make_failing_action(SimulatedCrash())
        ).run(job)


def _write(database, table_name, *rows):
    table = database.table(table_name)
    df = create_literal_df(
        database.spark, [(pk, fk, edge.at(ts)) for pk, fk, ts in rows], table.schema
    )
    table.upsert(df, ["id"])


def _report(run, *columns):
    return {
        row[0]: tuple(row[1:])
        for row in run.report().select("table_name", *columns).collect()
    }


def test_copy_archives_in_scope_rows_without_modifying_live_tables(archiver, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path / "live")
    run = archiver.run(ArchiveJob("run", edge.LISTED_WINDOW))
    assert run.outcome == Outcome.COMPLETED
    assert archiver.archive.table_names() == [
        "activity",
        "comments",
        "items",
        "orders",
        "shops",
    ]
    assert ids_by_table(archiver.archive, edge.ALL_IDS) == edge.IN_LISTED_WINDOW
    assert get_file_mtimes(tmp_path / "live") == mtimes_before

    rerun = archiver.run(ArchiveJob("again", edge.LISTED_WINDOW))
    assert _report(rerun, "dest_total_rows") == _report(run, "dest_total_rows")


def test_move_transfers_in_scope_rows_and_is_idempotent(archiver, tmp_path):
    run = archiver.run(MOVE_JOB)
    assert ids_by_table(archiver.archive, edge.ALL_IDS) == edge.IN_WINDOW
    assert ids_by_table(archiver.live, edge.ALL_IDS) == edge.all_ids_except(
        edge.IN_WINDOW
    )
    assert _report(run, "target_total_rows", "deleted_rows", "source_total_rows") == {
        "orders": (5, 5, 3),
        "items": (4, 4, 4),
        "comments": (0, 0, 0),
        "activity": (1, 1, 2),
        "shops": (4, 0, 4),
    }
    mtimes_before = get_file_mtimes(tmp_path)
    assert archiver.run(MOVE_JOB).outcome == Outcome.COMPLETED
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    ("job", "policies"),
    [
        (replace(MOVE_JOB, tables=["nothing"]), {}),
        (replace(MOVE_JOB, run_id="../elsewhere"), {}),
        (MOVE_JOB, {"nothing": TablePolicy()}),
        (MOVE_JOB, {"activity": TablePolicy(Kind.DATED, time="no_such_column")}),
        (MOVE_JOB, {"activity": TablePolicy(Kind.DATED, time="user_id")}),
    ],
)
def test_rejects_invalid_job_before_any_write(archiver, tmp_path, job, policies):
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(InvalidJob):
        replace(archiver, policies=edge.POLICIES | policies).run(job)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_rejects_same_source_and_destination_database(archiver):
    with pytest.raises(InvalidJob, match="same database"):
        replace(archiver, archive=archiver.live).run(MOVE_JOB)


def test_rejects_run_id_reuse_by_different_job(archiver):
    archiver.run(ArchiveJob("run", edge.WINDOW, ["shops", "batches"]))
    assert archiver.archive.table_names() == ["shops"]
    with pytest.raises(InvalidJob, match="another job"):
        archiver.run(MOVE_JOB)


@pytest.mark.parametrize(
    ("side", "table", "operation", "after"),
    [
        ("archive", "orders", "publish", False),
        ("archive", "items", "upsert", True),
        ("live", "items", "delete", True),
        ("live", "orders", "publish", False),
        ("live", "orders", "delete", True),
    ],
)
def test_interrupted_move_resumes_without_data_loss(
    archiver, side, table, operation, after
):
    with pytest.raises(SimulatedCrash):
        _with_interruption(
            archiver,
            side,
            table,
            operation,
            make_failing_action(SimulatedCrash()),
            after=after,
        ).run(MOVE_JOB)
    archived_ids = ids_by_table(
        archiver.archive, set(edge.ALL_IDS) & set(archiver.archive.table_names())
    )
    for name, live_ids in ids_by_table(archiver.live, edge.ALL_IDS).items():
        assert sorted({*live_ids, *archived_ids.get(name, ())}) == edge.ALL_IDS[name]

    run = archiver.run(MOVE_JOB).require_completed()
    assert ids_by_table(archiver.archive, edge.ALL_IDS) == edge.IN_WINDOW
    assert ids_by_table(archiver.live, edge.ALL_IDS) == edge.all_ids_except(
        edge.IN_WINDOW
    )
    assert _report(run, "deleted_rows")[table] == (len(edge.IN_WINDOW[table]),)
    assert run.step("shops", COPY).attempt == 1


def test_failed_child_copy_blocks_parent_delete_until_retry(archiver):
    run = _with_interruption(
        archiver, "archive", "items", "publish", make_failing_action(OSError("full"))
    ).run(MOVE_JOB)
    assert run.outcome == Outcome.FAILED
    assert _report(run, "status")["items"] == ("error1",)
    assert "items" in run.step("orders", DELETE).waiting_for
    assert ids_by_table(archiver.live, edge.ALL_IDS) == edge.all_ids_except(
        {"activity": [22]}
    )
    with pytest.raises(VerificationFailed, match="full"):
        run.require_completed()

    assert archiver.run(MOVE_JOB).outcome == Outcome.COMPLETED
    assert ids_by_table(archiver.live, edge.ALL_IDS) == edge.all_ids_except(
        edge.IN_WINDOW
    )


def test_failed_parent_copy_blocks_child_delete(archiver):
    _with_interruption(
        archiver, "archive", "orders", "publish", make_failing_action(OSError())
    ).run(RELATED_TABLES_MOVE_JOB)
    assert ids_by_table(archiver.live, edge.ALL_IDS) == edge.ALL_IDS


def test_rows_missing_from_archive_block_delete(archiver):
    def delete_archived_row():
        archiver.archive.table("items").delete(archiver.live.spark.range(13, 14))

    run = _with_interruption(
        archiver, "archive", "items", "upsert", delete_archived_row, after=True
    ).run(RELATED_TABLES_MOVE_JOB)
    assert _report(run, "status", "target_total_rows", "converted_rows")["items"] == (
        "error2",
        4,
        3,
    )
    assert ids_by_table(archiver.live, edge.ALL_IDS) == edge.ALL_IDS


def test_resumed_move_detects_rows_deleted_from_archive(spark, archiver):
    _run_until_delete(archiver, RELATED_TABLES_MOVE_JOB)
    archiver.archive.table("items").delete(spark.range(13, 14))
    assert archiver.run(RELATED_TABLES_MOVE_JOB).outcome == Outcome.FAILED
    assert ids_by_table(archiver.live, edge.ALL_IDS) == edge.ALL_IDS

    archiver.run(RELATED_TABLES_MOVE_JOB).require_completed()
    assert ids(archiver.archive.read("items")) == edge.IN_WINDOW["items"]


def test_corrupt_source_file_fails_only_its_table(spark, archiver):
    table = archiver.live.table("extra")
    table.overwrite(spark.range(3, numPartitions=1))
    # Simulate a corrupt Parquet file.
    Path(table.files[0].removeprefix("file:")).write_bytes(b"no longer Parquet")
    run = archiver.run(ArchiveJob("run", edge.WINDOW, ["extra", "shops"]))
    assert _report(run, "status", "run_outcome") == {
        "extra": ("error3", "failed"),
        "shops": ("completed", "failed"),
    }


@pytest.mark.parametrize(
    "time", ["2025-08-02", "2020-01-01"], ids=["inside", "outside"]
)
def test_conflicting_rows_with_duplicate_key_are_never_deleted(archiver, time):
    table = archiver.live.table("activity")
    table.append_once(
        create_literal_df(table.spark, [(22, 2, edge.at(time))], table.schema), "test"
    )
    assert (
        archiver.run(replace(MOVE_JOB, tables=["activity"])).outcome == Outcome.FAILED
    )
    assert ids(archiver.live.read("activity")) == [21, 22, 22, 23]


@PARAMETRIZE_BATCHING
@pytest.mark.parametrize("key", [22, None], ids=["repeated", "null"])
def test_retries_with_duplicate_or_null_key_leave_archive_unchanged(
    archiver, batching, key
):
    archiver.archive.share(archiver.live, ["activity"])
    rows_before = row_multiset(archiver.archive.read("activity"))
    table = archiver.live.table("activity")
    table.append_once(
        create_literal_df(table.spark, [(key, 2, edge.at("2025-08-02"))], table.schema),
        "test",
    )
    for _ in range(3):
        run = replace(archiver, batching=batching).run(
            replace(MOVE_JOB, tables=["activity"])
        )
        assert _report(run, "status") == {"activity": ("error2",)}
    assert row_multiset(archiver.archive.read("activity")) == rows_before


@PARAMETRIZE_BATCHING
def test_rows_evicted_by_secondary_unique_key_are_counted_separately_and_stay_live(
    archiver, batching
):
    _write(archiver.live, "activity", (24, 1, "2025-08-02"), (25, 2, "2025-08-02"))
    archiver.live.table("activity").append_once(
        archiver.live.read("activity").filter("id = 22"), "test"
    )
    policy = replace(edge.POLICIES["activity"], unique=(("user_id",),), repeats=True)
    archiver = replace(
        archiver, policies=edge.POLICIES | {"activity": policy}, batching=batching
    )

    run = archiver.run(replace(MOVE_JOB, tables=["activity"])).require_completed()
    counts = _report(
        run, "target_total_rows", "converted_rows", "evicted_rows", "deleted_rows"
    )
    assert counts == {"activity": (4, 2, 2, 2)}
    assert ids(archiver.archive.read("activity")) == [24, 25]
    assert ids(archiver.live.read("activity")) == [21, 22, 22, 23]


def test_batched_move_matches_unbatched_move(archiver):
    run = (
        replace(archiver, batching=replace(SINGLE_ROW_BATCHING, max_commits=3))
        .run(MOVE_JOB)
        .require_completed()
    )
    assert ids_by_table(
        archiver.archive, [*edge.ALL_IDS, "comments"]
    ) == edge.IN_WINDOW | {"comments": []}
    assert ids_by_table(archiver.live, edge.ALL_IDS) == edge.all_ids_except(
        edge.IN_WINDOW
    )
    assert (
        archiver.archive.table("orders").version,
        run.step("orders", DELETE).deleted_rows,
    ) == (3, 5)


def test_keyless_copy_appends_exactly_once_when_resumed_with_different_batching(
    spark, archiver
):
    archiver.live.table("grants").overwrite(
        spark.range(40).selectExpr("id % 25 AS user_id")
    )
    job = ArchiveJob("run", edge.WINDOW, ["grants"])
    batched_archiver = replace(archiver, batching=Batching(lambda: Pace(10)))
    with pytest.raises(SimulatedCrash):
        _with_interruption(
            batched_archiver,
            "archive",
            "grants",
            "append_once",
            make_failing_action(SimulatedCrash(), on_call=3),
        ).run(job)
    assert 0 < archiver.archive.table("grants").count() < 40
    archiver.run(job).require_completed()
    assert row_multiset(archiver.archive.read("grants")) == row_multiset(
        archiver.live.read("grants")
    )


@pytest.mark.parametrize("keyless", [False, True], ids=["left out", "keyless"])
def test_parent_delete_requires_allow_orphans_when_child_cannot_be_moved(
    archiver, keyless
):
    job = (
        RELATED_TABLES_MOVE_JOB
        if keyless
        else replace(MOVE_JOB, tables=("orders", "comments"))
    )
    if keyless:
        policies = edge.POLICIES | {"items": replace(edge.POLICIES["items"], key=())}
        archiver = replace(archiver, policies=policies)
    blocked_run = archiver.run(job)
    assert blocked_run.outcome == Outcome.UNFINISHED
    assert "items" in blocked_run.step("orders", DELETE).waiting_for
    assert ids_by_table(archiver.live, edge.ALL_IDS) == edge.ALL_IDS

    archiver.run(replace(job, allow_orphans=True)).require_completed()
    assert ids_by_table(archiver.live, edge.ALL_IDS) == edge.all_ids_except(
        {"orders": edge.IN_WINDOW["orders"]}
    )


def test_writes_between_copy_and_delete_are_not_lost(archiver):
    _run_until_delete(archiver, RELATED_TABLES_MOVE_JOB)
    _write(archiver.live, "items", (12, 2, "2030-01-01"), (19, 5, "2030-01-01"))

    assert archiver.run(RELATED_TABLES_MOVE_JOB).overtaken_tables() == ["items"]
    assert ids_by_table(archiver.live, ["orders", "items"]) == {
        "orders": edge.ALL_IDS["orders"],
        "items": [11, 12, 16, 17, 18, 19],
    }
    run = archiver.run(RELATED_TABLES_MOVE_JOB).require_completed()
    assert ids(archiver.archive.read("items").filter("year(created_at) = 2030")) == [
        12,
        19,
    ]
    assert _report(run, "target_total_rows", "deleted_rows")["items"] == (5, 5)


def test_parent_stays_live_when_child_is_inserted_after_copy(archiver):
    _run_until_delete(archiver, RELATED_TABLES_MOVE_JOB)
    _write(archiver.live, "items", (19, 5, "2030-01-01"))
    assert archiver.run(RELATED_TABLES_MOVE_JOB).overtaken_tables() == ["orders"]
    assert ids(archiver.live.read("orders")) == [1, 5, 6, 7]


@pytest.mark.parametrize(
    ("side", "operation"),
    [("archive", "upsert"), ("live", "delete")],
    ids=["before", "after"],
)
def test_order_concurrently_updated_out_of_window_keeps_its_items(
    archiver, side, operation
):
    update_order_once = cache(
        lambda: _write(archiver.live, "orders", (3, 2023, "2030-01-01"))
    )
    interrupted_archiver = _with_interruption(
        archiver, side, "items", operation, update_order_once, after=True
    )
    reports_df = move_with_retries(interrupted_archiver, "busy", edge.WINDOW)
    assert ids_by_table(archiver.live, ["orders", "items"]) == {
        "orders": [1, 3, 6, 7],
        "items": [11, 13, 14, 16, 17, 18],
    }
    assert ("items", 2) in row_multiset(reports_df.select("table_name", "deleted_rows"))


def test_items_are_restored_when_order_leaves_window_between_attempts(archiver):
    _run_until_delete(archiver, RELATED_TABLES_MOVE_JOB)
    _write(archiver.live, "orders", (3, 1, "2025-12-15"))
    assert archiver.run(RELATED_TABLES_MOVE_JOB).overtaken_tables() == ["orders"]
    _write(archiver.live, "orders", (3, 1, None))
    archiver.run(RELATED_TABLES_MOVE_JOB).require_completed()
    assert ids(archiver.live.read("items")) == [11, 13, 14, 16, 17, 18]


def test_move_preserves_concurrent_update_to_nested_field(spark, archiver):
    def create_shipments_df(address):
        return create_literal_df(
            spark,
            [(1, 12, address)],
            "id bigint, item_id bigint, address struct<a:string, b:string>",
        )

    archiver.live.table("shipments").overwrite(create_shipments_df({"a": "x"}))
    policy = TablePolicy(Kind.CHILD, ("id",), parent="items", foreign_key=("item_id",))
    archiver = replace(archiver, policies=edge.POLICIES | {"shipments": policy})
    update_address_once = cache(
        lambda: archiver.live.table("shipments").upsert(
            create_shipments_df({"b": "x"}), ["id"]
        )
    )

    move_with_retries(
        _with_interruption(
            archiver, "archive", "shipments", "upsert", update_address_once, after=True
        ),
        "busy",
        edge.WINDOW,
    )
    assert row_multiset(archiver.archive.read("shipments")) == row_multiset(
        create_shipments_df({"b": "x"})
    )
    assert archiver.live.table("shipments").count() == 0


def test_concurrent_write_during_delete_is_not_overwritten(archiver):
    pending_rows = iter([(9, 2444, "2025-10-01")])

    def simulate_concurrent_write():
        for row in pending_rows:
            _write(archiver.live, "orders", row)

    move_with_retries(
        _with_interruption(
            archiver, "live", "orders", "publish", simulate_concurrent_write
        ),
        "busy",
        edge.WINDOW,
    )
    assert ids(archiver.archive.read("orders")) == [*edge.IN_WINDOW["orders"], 9]
    assert ids_by_table(archiver.live, edge.ALL_IDS) == edge.all_ids_except(
        edge.IN_WINDOW
    )


def test_ledger_can_be_read_as_progress_log(archiver):
    run = archiver.run(RELATED_TABLES_MOVE_JOB)
    log_df = archiver.ledger.progress_log()
    columns = ("table_name", "status", *history.COUNT_COLUMNS)
    assert row_multiset(
        history.current_report(log_df).select(*columns)
    ) == row_multiset(run.report().select(*columns))
    attempts_df = history.attempts(log_df).filter(
        "table_name = 'orders' AND seconds > 0"
    )
    assert row_multiset(attempts_df.select("target_total_rows", "outcome")) == {
        (5, "completed"): 2
    }


def test_move_supports_non_local_filesystem(spark, edge_database, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./data", tmp_path.as_uri()
    )
    live, archive = (
        ParquetDatabase(spark, f"viewfs://remote/data/{side}")
        for side in ("live", "archive")
    )
    live.share(edge_database, edge.POLICIES)
    archiver = Archiver(
        live, archive, edge.POLICIES, Ledger(spark, "viewfs://remote/data/ledger")
    )
    for run_number, scope in enumerate(
        (edge.LISTED_WINDOW, edge.WINDOW, Scope.before("2030-01-01"))
    ):
        archiver.run(
            ArchiveJob(
                str(run_number), scope, RELATED_TABLES_MOVE_JOB.tables, move=True
            )
        ).require_completed()
    assert ids(archive.read("orders")) == [1, 2, 3, 4, 5, 6, 8]
    assert not Journal(live.table("orders").folder / "versions").write(1, {})


def test_superseded_worker_cannot_write_to_ledger(archiver):
    stale_run, current_run = (archiver.ledger.open("run", "job", []) for _ in range(2))
    current_run.record(StepState("orders", COPY))
    with pytest.raises(ConcurrentChange):
        stale_run.record(StepState("orders", COPY))


def test_interrupted_backfill_resumes_from_first_unfinished_move(archiver):
    bounds = ["2025-07-01", "2025-12-15 12:00:00", "2026-07-01"]
    interrupted_archiver = _with_interruption(
        archiver,
        "archive",
        "items",
        "upsert",
        make_failing_action(SimulatedCrash(), on_call=2),
    )
    with pytest.raises(SimulatedCrash):
        backfill(interrupted_archiver, "year", bounds)
    reports_df = backfill(archiver, "year", bounds).filter("table_name = 'orders'")
    assert set(row_multiset(reports_df.select("run_no", "deleted_rows"))) == {
        (1, 3),
        (2, 2),
    }
    assert ids_by_table(archiver.archive, edge.ALL_IDS) == edge.IN_WINDOW


def test_move_preserves_grandchildren_composite_keys_and_nested_values(spark, archiver):
    parts_df = spark.sql(
        "SELECT id AS item_id, explode(array('a', 'b')) AS slot, map('k', array(id)) AS `odd.name`"
        " FROM range(11, 14)"
    )
    archiver.live.table("parts").overwrite(parts_df)
    policy = TablePolicy(
        Kind.CHILD, ("item_id", "slot"), parent="items", foreign_key=("item_id",)
    )
    archiver = replace(archiver, policies=edge.POLICIES | {"parts": policy})

    archiver.run(
        replace(MOVE_JOB, scope=Scope.between("2025-07-01", "2025-07-01"))
    ).require_completed()
    assert (
        sorted(archiver.archive.read("parts").collect())
        == parts_df.filter("item_id = 12").collect()
    )
    assert archiver.live.table("parts").count() == 4

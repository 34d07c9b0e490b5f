from datetime import date

import pytest
from pyspark.sql.functions import col, expr

from coldshelf import Pace, ParquetDatabase
from coldshelf.cli import FAILURE, SUCCESS, UNUSABLE, main
from coldshelf.plans.control import ControlTables
from tests import edge
from tests.support import get_file_mtimes, ids, ids_by_table, row_multiset

WINDOW_ARGS = ("--start-date", "2025-07-01", "--end-date", "2026-07-01")
CUTOFF = ("--cutoff", edge.CUTOFF)
SHOPS_POLICY = 'shops = { kind = "full", key = "id", tenant = "id" }'


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "policies.toml").write_text(edge.POLICIES_TOML + SHOPS_POLICY)
    return lambda *args: main([*args, "--policies", str(tmp_path / "policies.toml")])


@pytest.fixture
def sides(live, archive):
    return "--live", live.location, "--archive", archive.location


def _parse_show_output(capsys):
    lines = capsys.readouterr().out.splitlines()
    return [
        [cell.strip() for cell in line.strip("|").split("|")]
        for line in lines
        if "|" in line
    ]


def test_archive_deletes_live_rows_only_with_move_flag(run, sides, live, archive):
    assert (
        run("archive", *sides, *WINDOW_ARGS, "--shop-ids", "2444", "2023", "1789")
        == SUCCESS
    )
    assert ids_by_table(archive, edge.ALL_IDS) == edge.IN_LISTED_WINDOW
    assert ids_by_table(live, edge.ALL_IDS) == edge.ALL_IDS

    assert (
        run("archive", *sides, *WINDOW_ARGS, "--tables", "activity", "--move")
        == SUCCESS
    )
    assert ids(live.read("activity")) == [21, 23]
    assert run("restore", *sides, *WINDOW_ARGS, "--tables", "activity") == SUCCESS
    assert ids(live.read("activity")) == edge.ALL_IDS["activity"]


def test_move_fails_when_delete_would_orphan_rows(run, sides, capsys):
    assert (
        run("archive", *sides, *WINDOW_ARGS, "--tables", "orders", "--move") == FAILURE
    )
    assert "would be orphaned" in capsys.readouterr().out


@pytest.mark.parametrize(
    "mistake",
    [("--tables", "nothing"), ("--shop-ids", "abc"), ("--end-date", "01/07/2026")],
)
def test_invalid_arguments_are_reported_before_any_write(
    run, sides, tmp_path, capsys, mistake
):
    mtimes_before = get_file_mtimes(tmp_path)
    assert run("archive", *sides, *WINDOW_ARGS, *mistake) == UNUSABLE
    assert mistake[1] in capsys.readouterr().err
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_dry_runs_report_counts_without_writing(run, sides, live, tmp_path, capsys):
    mtimes_before = get_file_mtimes(tmp_path)
    run("archive", *sides, *WINDOW_ARGS, "--tables", "items", "--move", "--dry-run")
    assert _parse_show_output(capsys)[1:] == [["items", "child", "8", "4"]]
    run("trim", "--database", live.location, "--cutoff", edge.CUTOFF, "--dry-run")
    assert ["orders", "5"] in _parse_show_output(capsys)
    run("census", "--database", live.location)
    assert ["batches", "1"] in _parse_show_output(capsys)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_purge(run, live):
    assert run("purge", "--database", live.location, "--cutoff", edge.CUTOFF) == SUCCESS
    assert ids_by_table(live, edge.ALL_IDS) == edge.all_ids_except(edge.BEFORE_CUTOFF)


def test_published_purge_is_visible_to_plain_parquet_readers(
    spark, run, live, tmp_path
):
    run("purge", "--database", live.location, *CUTOFF)
    publish_command = (
        "publish",
        "--database",
        live.location,
        "--to",
        str(tmp_path / "plain"),
    )
    assert [run(*publish_command), run(*publish_command)] == [SUCCESS, UNUSABLE]
    actual_ids = {
        name: ids(spark.read.parquet(str(tmp_path / "plain" / f"{name}.parquet")))
        for name in edge.ALL_IDS
    }
    assert actual_ids == edge.all_ids_except(edge.BEFORE_CUTOFF)


def test_batch_size_applies_to_parquet_archive(run, sides, archive):
    assert (
        run("archive", *sides, *WINDOW_ARGS, "--tables", "orders", "--batch-size", "2")
        == SUCCESS
    )
    assert (archive.table("orders").version, ids(archive.read("orders"))) == (
        3,
        edge.IN_WINDOW["orders"],
    )


def test_cycle_moves_and_expires_rows(run, sides, archive):
    assert (
        run(
            "cycle",
            *sides,
            "--move-before",
            "2025-08-15",
            "--expire-before",
            edge.CUTOFF,
        )
        == SUCCESS
    )
    assert ids_by_table(archive, edge.ALL_IDS) == {
        "orders": [2],
        "items": [12],
        "activity": [22],
    }


def test_stream_keeps_latest_record_by_sequence_column(
    spark, run, sides, archive, tmp_path
):
    changes_df = spark.sql(
        "VALUES (22L, 7L, 2L), (22L, 8L, 1L) AS t(id, user_id, write_id)"
    )
    changes_df.withColumn(
        "created_at", expr("TIMESTAMP_NTZ '2025-08-01'")
    ).write.parquet(str(tmp_path / "feed"))
    job_args = (
        "--table",
        "activity",
        "--feed",
        str(tmp_path / "feed"),
        "--progress",
        str(tmp_path / "job"),
    )
    assert (
        run("stream", *sides, *job_args, *WINDOW_ARGS, "--newest-by", "write_id bigint")
        == SUCCESS
    )
    assert row_multiset(archive.read("activity").select("id", "user_id")) == {
        (22, 7): 1
    }


def test_check_reports_columns_with_schema_drift(spark, run, sides, archive, capsys):
    assert run("check", *sides) == SUCCESS
    archive.table("orders").overwrite(spark.range(1))
    assert run("check", *sides) == FAILURE
    assert "orders: differs in created_at, shop_id" in capsys.readouterr().out


def test_backfill_archives_windows_between_ascending_bounds(run, sides, archive):
    assert run("backfill", *sides, "--bounds", "2026-01-01", edge.CUTOFF) == UNUSABLE
    assert run("backfill", *sides, "--bounds", edge.CUTOFF, "2026-07-01") == SUCCESS
    assert ids_by_table(archive, edge.ALL_IDS) == edge.IN_WINDOW


def test_stream_archives_child_after_late_parent_arrives(
    spark, run, sides, live, archive, tmp_path
):
    live.read("items").write.parquet(str(tmp_path / "feed"))
    path_args = "--feed", str(tmp_path / "feed"), "--progress", str(tmp_path / "job")
    assert (
        run("stream", *sides, "--table", "items", *path_args, *WINDOW_ARGS) == SUCCESS
    )
    assert ids(archive.read("items")) == edge.IN_WINDOW["items"]

    late_order_df = (
        live.read("orders").filter("id = 3").withColumn("id", col("id") + 401)
    )
    live.table("orders").upsert(late_order_df, ["id"])
    assert (
        run("stream", *sides, "--table", "items", *path_args, *WINDOW_ARGS) == SUCCESS
    )
    assert ids(archive.read("items")) == [*edge.IN_WINDOW["items"], 17]


def test_audit_finds_orphans_and_sweep_removes_those_with_archived_parents(
    run, sides, live, capsys
):
    run(
        "archive",
        *sides,
        *WINDOW_ARGS,
        "--tables",
        "orders",
        "--shop-ids",
        "9999",
        "--move",
        "--allow-orphans",
    )
    capsys.readouterr()
    assert run("audit-orphans", *sides) == FAILURE
    reasons = {row[1]: row[3] for row in _parse_show_output(capsys)[1:]}
    assert reasons == {"15": "other_store", "17": "nowhere", "18": "null_key"}
    assert run("sweep", *sides, "--parent", "orders") == SUCCESS
    assert ids(live.read("items")) == [11, 12, 13, 14, 16, 17, 18]


def test_audits_fail_until_archive_is_repaired(run, sides):
    old_window_args = ("--start-date", "2020-01-01", "--end-date", edge.CUTOFF)
    audit_commands = [
        ("audit-loss", *sides, *CUTOFF),
        ("reconcile", *sides, *old_window_args),
    ]
    assert [run(*command) for command in audit_commands] == [FAILURE, FAILURE]
    assert run("repair", *sides, *old_window_args) == SUCCESS
    assert [run(*command) for command in audit_commands] == [SUCCESS, SUCCESS]


def test_audit_loss_flags_recent_archive_only_row_unless_purge_only(
    spark, run, sides, live, archive
):
    archive.share(live, ["activity"])
    live.table("activity").delete(spark.range(22, 23))
    audit_command = ("audit-loss", *sides, *CUTOFF, "--tables", "activity")
    assert [run(*audit_command), run(*audit_command, "--purge-only")] == [
        FAILURE,
        SUCCESS,
    ]


def test_audit_writes_full_result_to_new_directory(
    spark, run, sides, live, archive, tmp_path
):
    archive.share(live, ["orders"])
    assert run("diff", *sides, "--tables", "orders") == SUCCESS
    archive.table("orders").update(spark.range(2, 3), {"shop_id": None})
    command = (
        "diff",
        *sides,
        "--tables",
        "orders",
        "--output",
        str(tmp_path / "found"),
    )
    assert [run(*command), run(*command)] == [FAILURE, UNUSABLE]
    assert row_multiset(spark.read.parquet(str(tmp_path / "found"))) == {
        ("orders", 2, "changed", "shop_id"): 1
    }


def test_audits_detect_duplicate_keys_and_id_gaps(spark, run, sides, live, capsys):
    audit_commands = [
        ("audit-keys", "--database", live.location),
        ("audit-gaps", *sides, "--tables", "orders"),
    ]
    assert [run(*command) for command in audit_commands] == [SUCCESS, SUCCESS]
    orders = live.table("orders")
    orders.overwrite(orders.rows.replace(3, 4, "id"))
    assert [run(*command) for command in audit_commands] == [FAILURE, FAILURE]
    assert _parse_show_output(capsys)[-1] == ["orders", "3", "3", "1"]


def test_compare_cutoffs(run, live, capsys):
    cutoff_args = ("--cutoffs", edge.CUTOFF, "2030-01-01")
    assert run("compare-cutoffs", "--database", live.location, *cutoff_args) == SUCCESS
    assert ["2025-07-01 00:00:00", "orders", "1", "1", "5", "1"] in _parse_show_output(
        capsys
    )


def test_purge_verified_deletes_only_archived_rows(run, sides, live, archive):
    purge_command = ("purge-verified", *sides, "--table", "orders", *CUTOFF)
    assert run(*purge_command, "--archive", live.location) == UNUSABLE
    assert run(*purge_command) == SUCCESS
    assert ids(live.read("orders")) == edge.ALL_IDS["orders"]
    archive.share(live, ["orders", "items"])
    assert run(*purge_command, "--output", live.location) == UNUSABLE
    assert ids(live.read("orders")) == edge.ALL_IDS["orders"]
    assert run(*purge_command) == SUCCESS
    assert ids_by_table(live, edge.ALL_IDS) == edge.all_ids_except(
        {"orders": [1], "items": [11]}
    )


def test_destructive_command_always_saves_full_report(spark, run, live, capsys):
    old_df = spark.range(100, 1600).selectExpr(
        "id", "bigint(NULL) AS user_id", "TIMESTAMP_NTZ '2020-01-01' created_at"
    )
    live.table("activity").overwrite(old_df)
    link_args = ("--table", "activity", "--link", "user_id", *CUTOFF)
    assert (
        run("purge-linked", "--database", "jdbc:absent://db.invalid/x", *link_args)
        == UNUSABLE
    )
    assert run("purge-linked", "--database", live.location, *link_args) == SUCCESS
    assert ids(
        spark.read.parquet(capsys.readouterr().out.splitlines()[0].split()[-1])
    ) == ids(old_df)


@pytest.mark.parametrize(
    ("flags", "left"), [((), [21, 22, 23]), (("--cascade",), [23])]
)
def test_purge_linked_preserves_referential_integrity(spark, run, live, flags, left):
    live.table("activity").update(spark.range(22, 23), {"user_id": 21})
    link_args = ("--table", "activity", "--link", "user_id")
    assert (
        run("purge-linked", "--database", live.location, *link_args, *CUTOFF, *flags)
        == SUCCESS
    )
    assert ids(live.read("activity")) == left


def test_purge_by_tenant_applies_per_tenant_retention(spark, run, live):
    live.table("shops").update(spark.range(2023, 2024), {"owner_id": 2**40})
    retention_args = (
        "--tenants-in",
        "shops",
        "--days",
        "owner_id",
        "--now",
        "2026-07-02",
    )
    assert (
        run("purge-by-tenant", "--database", live.location, *retention_args, *CUTOFF)
        == SUCCESS
    )
    assert ids(live.read("orders")) == [3, 5, 6, 7, 8]


def test_export_and_offboard_tenant(spark, run, sides, live, archive, tmp_path):
    tenant_row_ids = {"orders": [1, 2, 7], "items": [11, 12, 16]}
    export_dir = tmp_path / "export"
    assert (
        run(
            "export",
            "--database",
            live.location,
            "--tenants",
            "2444",
            "--to",
            str(export_dir),
        )
        == SUCCESS
    )
    assert (
        ids_by_table(ParquetDatabase(spark, export_dir / "2444"), tenant_row_ids)
        == tenant_row_ids
    )
    assert (
        run("offboard", *sides, "--tenants-in", "shops", "--where", "id = 2444")
        == SUCCESS
    )
    assert ids_by_table(archive, tenant_row_ids) == tenant_row_ids
    assert ids_by_table(live, edge.ALL_IDS) == edge.all_ids_except(tenant_row_ids)


def test_submitted_run_is_reconfigured_executed_and_reported(
    spark, run, sides, archive, tmp_path, capsys
):
    control_args = ("--control", str(tmp_path / "control"))
    assert run("submit", *control_args, *WINDOW_ARGS, "--due", "2999-01-01") == SUCCESS
    assert (
        run("submit", *control_args, *WINDOW_ARGS, "--batch-size", "5", "--pause", "2")
        == SUCCESS
    )
    assert run("retune", *control_args, "--id", "3", "--pause", "0") == UNUSABLE
    assert run("retune", *control_args, "--id", "2", "--pause", "0") == SUCCESS
    assert ControlTables(ParquetDatabase(spark, tmp_path / "control")).pace(2) == Pace(
        5, 0
    )

    assert run("schedule", *control_args, *sides) == SUCCESS
    assert ids_by_table(archive, edge.ALL_IDS) == edge.IN_WINDOW
    capsys.readouterr()
    assert run("queue", *control_args) == SUCCESS
    assert [row[0] for row in _parse_show_output(capsys)[1:]] == ["1"]
    assert main(["runs", "--ledger", f"{archive.location}/_ledger"]) == SUCCESS
    assert ["schedule-2", "orders", "5", "5", "5", "completed"] in [
        row[:6] for row in _parse_show_output(capsys)
    ]


def test_compact_and_expire_archive_partitioned_by_month(
    spark, run, live, archive, capsys
):
    assert (
        run("store-by-month", "--database", live.location, "--to", archive.location)
        == SUCCESS
    )
    items = archive.table("items")
    december = date(2025, 12, 1)
    items.append_once(items.rows.filter("id = 13"), "a retried delivery")
    uncompacted_files = items.files_by_period()[december]

    assert run("compact", archive.location) == SUCCESS
    assert len(archive.table("items").files_by_period()[december]) == 1
    assert run("expire", archive.location, *CUTOFF) == SUCCESS
    assert ids_by_table(archive, edge.ALL_IDS) == edge.all_ids_except(
        edge.BEFORE_CUTOFF
    )
    assert main(["retired", archive.location]) == SUCCESS
    assert set(uncompacted_files) <= set(capsys.readouterr().out.splitlines())


def test_loading_dump_is_idempotent(run, live, archive, tmp_path):
    dump_path = str(tmp_path / "text")
    assert (
        run("dump", "--database", live.location, "--table", "orders", "--to", dump_path)
        == SUCCESS
    )
    source_args = (
        "--dump",
        dump_path,
        "--schema",
        edge.ORDER_SCHEMA,
        "--quarantine",
        str(tmp_path / "invalid"),
    )
    for _ in range(2):
        assert (
            run(
                "load",
                "--database",
                archive.location,
                "--table",
                "orders",
                *source_args,
            )
            == SUCCESS
        )
    assert row_multiset(archive.read("orders")) == row_multiset(live.read("orders"))


def test_builtin_queries_can_be_listed_and_run(spark, data_root, tmp_path, capsys):
    assert main(["query"]) == SUCCESS
    assert "preview_purge: " in capsys.readouterr().out
    data_path = str(data_root / "sf0.001")
    output_path = str(tmp_path / "result")
    assert (
        main(["query", "preview_purge", "--data", data_path, "--output", output_path])
        == SUCCESS
    )
    assert spark.read.parquet(output_path).count() == 5

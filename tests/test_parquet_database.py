import posixpath
import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from coldshelf import ParquetDatabase
from coldshelf.errors import (
    ConcurrentChange,
    InvalidJob,
    SchemaMismatch,
    VerificationFailed,
)
from coldshelf.files import Folder, Journal
from coldshelf.scratch import CHECKPOINT_DIR_KEY, materialize, scratch_folder
from tests.support import get_file_mtimes, ids, row_multiset


def _create_range_df(spark, start, end, value="old", files=1):
    return spark.range(start, end, numPartitions=files).withColumn("value", lit(value))


@pytest.fixture
def table(spark, archive):
    """Create a table with ids 0 to 39 and ten rows per file."""
    table = archive.table("numbers")
    table.overwrite(_create_range_df(spark, 0, 40, files=4))
    return table


def test_upsert_rewrites_only_affected_files(spark, archive, table):
    files_before = set(table.files)
    table.upsert(_create_range_df(spark, 35, 45, "new"), ["id"])
    assert len(files_before - set(table.files)) == 1
    assert row_multiset(archive.read("numbers").select("value")) == {
        ("old",): 35,
        ("new",): 10,
    }


def test_delete_drops_empty_files_and_returns_deleted_count(table):
    assert table.delete_where(col("id") < 25) == 25
    assert (len(table.files), ids(table.rows)) == (2, [*range(25, 40)])


def test_delete_without_matches_is_noop(spark, table):
    version = table.version
    assert table.delete(spark.range(100, 110)) == 0
    assert table.version == version


def test_delete_exceeding_row_limit_is_aborted(spark, archive, table):
    with pytest.raises(VerificationFailed):
        table.delete(spark.range(5), at_most=4)
    assert archive.table("numbers").count() == 40


def test_failed_write_is_not_visible_to_readers(spark, archive, table):
    failing_df = _create_range_df(spark, 0, 40, files=4).withColumn(
        "value", expr("string(1 / (id - 39))")
    )
    for target in (table, archive.table("absent")):
        with pytest.raises(PySparkException):
            target.upsert(failing_df, ["id"])
    assert archive.table_names() == ["numbers"]
    assert row_multiset(archive.read("numbers").select("value")) == {("old",): 40}


def test_reader_keeps_snapshot_and_stale_writer_fails(spark, archive, table):
    stale_table = archive.table("numbers")
    table.delete_where(col("id") < 5)
    assert stale_table.count() == 40
    with pytest.raises(ConcurrentChange):
        stale_table.upsert(_create_range_df(spark, 0, 1), ["id"])
    assert archive.table("numbers").count() == 35


def test_upsert_resolves_columns_by_name_and_rejects_schema_mismatch(spark, table):
    table.upsert(_create_range_df(spark, 0, 1, "new").select("value", "id"), ["id"])
    assert tuple(table.rows.filter("id = 0").first()) == (0, "new")
    with pytest.raises(SchemaMismatch) as exc_info:
        table.upsert(spark.sql("SELECT 1 AS id, 'x' AS other"), ["id"])
    assert exc_info.value.columns == ["id", "other", "value"]


def test_append_once_is_idempotent_per_writer_and_batch(spark, archive):
    attempts = [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 0)]
    appended = [
        archive.table("log").append_once(spark.range(2), *attempt)
        for attempt in attempts
    ]
    assert appended == [True, False, True, True, False]
    assert archive.table("log").count() == 6


def test_changes_to_partitioned_plain_table_preserve_source_files(spark, tmp_path):
    root = tmp_path / "with space [and] 100%"
    df = spark.range(12).selectExpr("id", "int(id % 3) AS part")
    df.write.partitionBy("part").parquet(str(root / "plain"))
    mtimes_before = get_file_mtimes(root / "plain")
    database = ParquetDatabase(spark, root)

    database.table("plain").delete(spark.range(4))
    database.table("plain").upsert(spark.sql("SELECT 4L AS id, 9 AS part"), ["id"])

    assert set(row_multiset(database.read("plain"))) == {
        (4, 9),
        *((n, n % 3) for n in range(5, 12)),
    }
    assert get_file_mtimes(root / "plain") == mtimes_before


def test_untracked_file_in_plain_table_is_not_retired(spark, archive):
    table_uri = (archive.folder / "plain").uri
    spark.range(4, numPartitions=2).write.parquet(table_uri)
    first_file, _ = archive.table("plain").files
    archive.table("plain").delete(spark.range(2))
    spark.range(9, 10).write.mode("append").parquet(table_uri)
    assert archive.table("plain").retired_files() == [first_file]


def test_files_appended_to_plain_table_after_commit_are_visible(spark, archive):
    table_uri = (archive.folder / "plain").uri
    _create_range_df(spark, 0, 4).write.partitionBy("value").parquet(table_uri)
    archive.table("plain").delete(spark.range(2))
    _create_range_df(spark, 4, 6, "new").write.partitionBy("value").mode(
        "append"
    ).parquet(table_uri)

    table = archive.table("plain")
    assert table.version is None
    assert table.delete(spark.range(3, 5)) == 2
    assert archive.table("plain").version == 2
    assert set(row_multiset(archive.read("plain"))) == {(2, "old"), (5, "new")}


@pytest.mark.parametrize("file", ["plain.parquet", "plain/part.parquet"])
def test_read_fails_when_plain_file_is_replaced_after_commit(spark, tmp_path, file):
    (tmp_path / file).parent.mkdir(exist_ok=True)
    pq.write_table(pa.table({"id": [1, 2, 3]}), tmp_path / file)
    ParquetDatabase(spark, tmp_path).table("plain").delete(spark.range(2))
    pq.write_table(pa.table({"id": [2, 3, 4]}), tmp_path / file)
    with pytest.raises(ConcurrentChange, match="has been replaced"):
        ParquetDatabase(spark, tmp_path).read("plain")


@pytest.mark.parametrize("changed_before", [False, True])
def test_rewrite_preserves_column_added_by_schema_evolution(
    spark, archive, changed_before
):
    table_dir = archive.folder / "plain"
    spark.range(3).write.parquet((table_dir / "day=1").uri)
    if changed_before:
        archive.table("plain").delete(spark.range(1))
    _create_range_df(spark, 3, 5).write.parquet((table_dir / "day=2").uri)

    archive.table("plain").delete_where(col("id").isin(0, 1, 3))
    assert set(row_multiset(archive.read("plain").select("id", "day", "value"))) == {
        (2, 1, None),
        (4, 2, "old"),
    }


def test_copied_database_is_self_contained_without_retired_files(spark, tmp_path):
    _create_range_df(spark, 0, 20, files=2).write.parquet(
        str(tmp_path / "first" / "plain")
    )
    table = ParquetDatabase(spark, tmp_path / "first").table("plain")
    table.delete(spark.range(5))
    retired_names = [posixpath.basename(file) for file in table.retired_files()]
    shutil.copytree(
        tmp_path / "first",
        tmp_path / "second",
        ignore=shutil.ignore_patterns(*retired_names),
    )

    copied_table = ParquetDatabase(spark, tmp_path / "second").table("plain")
    assert all("/second/" in file for file in copied_table.files)
    assert (
        len(retired_names),
        copied_table.retired_files(),
        ids(copied_table.rows),
    ) == (1, [], [*range(5, 20)])


def test_shallow_clone_is_independent_and_never_retires_source_files(
    spark, table, tmp_path
):
    clone = ParquetDatabase(spark, tmp_path / "copy").table("numbers")
    clone.share(table)
    clone.delete_where(col("id") < 15)
    assert (table.count(), clone.count(), clone.retired_files()) == (40, 25, [])


def test_replaced_and_abandoned_files_are_retired_but_not_deleted(spark, table):
    files_before = set(table.files)
    abandoned_write = table.stage(_create_range_df(spark, 50, 51))
    table.delete_where(col("id") < 15)
    table.stage(_create_range_df(spark, 60, 61, "still in progress"))
    assert set(table.retired_files()) == files_before - set(table.files) | set(
        abandoned_write.files
    )
    assert spark.read.parquet(*table.retired_files()).count() == 21


def test_read_fails_for_missing_table(archive):
    with pytest.raises(InvalidJob, match="no such table"):
        archive.read("absent")


def test_exactly_one_concurrent_writer_commits_each_journal_entry(spark, tmp_path):
    journal = Journal(Folder(spark, tmp_path))
    for entry_number in range(1, 8):
        with ThreadPoolExecutor(8) as pool:
            committed = list(
                pool.map(
                    journal.write, [entry_number] * 8, ({"writer": n} for n in range(8))
                )
            )
        assert committed.count(True) == 1
        assert journal.read(journal.last_number()) == {"writer": committed.index(True)}


def test_materialize_writes_to_session_checkpoint_dir(spark):
    scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    path = Folder(spark, checkpoint_dir).uri.removeprefix("file:")
    assert all(path in file for file in materialize(spark.range(3)).inputFiles())

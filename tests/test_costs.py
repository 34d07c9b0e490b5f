"""Test that the read cost of a change depends on the affected data, not on table size."""

import pytest
from pyspark.sql.functions import udf

from coldshelf import ArchiveJob, ParquetDatabase
from coldshelf.operators.joins import KeySet
from coldshelf.scope import Selection
from coldshelf.session import create_literal_df
from coldshelf.streaming.archive import StreamArchiver
from coldshelf.streaming.feed import drain, read_feed
from tests import edge
from tests.support import assert_files_range_partitioned, measured

ROWS_PER_FILE = 2000
SIZES = (3, 30)


def _rows(spark, start, end, foreign_key="shop_id", files=1):
    columns = "id", f"id AS {foreign_key}", "TIMESTAMP_NTZ '2025-08-01' AS created_at"
    return spark.range(start, end, numPartitions=files).selectExpr(*columns)


@pytest.fixture
def records_read(spark, tmp_path):
    """Return a function that counts the records an operation reads for each orders/items file count in `SIZES`."""

    def count_records_read(operation, files):
        database = ParquetDatabase(spark, tmp_path / f"{files} files")
        for name, foreign_key in (("orders", "shop_id"), ("items", "order_id")):
            database.table(name).overwrite(
                _rows(spark, 0, files * ROWS_PER_FILE, foreign_key, files)
            )
        with measured(spark, tmp_path / f"events_{files}") as metrics:
            operation(database)
        return metrics["records"]

    return lambda operation: [count_records_read(operation, files) for files in SIZES]


@pytest.mark.parametrize("key", [5, 10**9], ids=["stored id", "new id"])
def test_single_row_upsert_cost_is_independent_of_table_size(spark, records_read, key):
    small_reads, large_reads = records_read(
        lambda db: db.table("orders").upsert(_rows(spark, key, key + 1), ["id"])
    )
    assert small_reads == large_reads <= (4 * ROWS_PER_FILE if key == 5 else 10)


def test_mixed_update_and_insert_cost_is_independent_of_table_size(
    spark, large, records_read
):
    batch_df = _rows(spark, 5, 6).union(_rows(spark, 10**9, 10**9 + 50))
    small_reads, large_reads = records_read(
        lambda db: db.table("orders").upsert(batch_df, ["id"])
    )
    assert 0 < small_reads == large_reads


@pytest.mark.parametrize(
    "keys",
    [[None], [None, -(2**63), 2**63 - 1], [(-3) ** power for power in range(39)]],
)
def test_key_range_pruning_keeps_all_non_null_keys(spark, large, keys):
    df = create_literal_df(spark, zip(keys), "id long")
    assert {row.id for row in KeySet(df).near(df).collect()} == set(keys) - {None}


@pytest.mark.parametrize("job", ["copy", "copy_children", "move"])
def test_micro_batch_cost_is_independent_of_table_size(
    spark, records_read, tmp_path, job
):
    batch_df = (
        _rows(spark, 10**9, 10**9 + 50)
        if job == "copy"
        else _rows(spark, 0, 50, "order_id")
    )
    batch_df.write.parquet(str(tmp_path / "feed"))
    stream_df = read_feed(spark, tmp_path / "feed", batch_df.schema, files_per_batch=1)

    def run_stream(archive):
        live = ParquetDatabase(spark, archive.folder / "_live")
        live.share(archive, ["orders", "items"])
        stream_archiver = StreamArchiver(
            archive, edge.POLICIES, edge.WINDOW, archive.folder / "_job"
        )
        extra_args = {
            "copy": (),
            "copy_children": (live.read("orders"),),
            "move": (live,),
        }[job]
        drain(
            getattr(stream_archiver, job)(
                "orders" if job == "copy" else "items", stream_df, *extra_args
            )
        )

    small_reads, large_reads = records_read(run_stream)
    assert 0 < small_reads == large_reads


def test_delete_with_shuffle_preserves_file_skipping(spark, large, archive):
    table = archive.table("items")
    table.overwrite(_rows(spark, 0, 4 * ROWS_PER_FILE, "order_id", files=4))
    table.delete(spark.range(0, 4 * ROWS_PER_FILE, 7).toDF("order_id"))
    assert_files_range_partitioned(table)

    files_before = set(table.files)
    table.delete(spark.range(300))
    assert len(files_before - set(table.files)) == 1


def test_move_evaluates_selection_once(spark, archiver):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda _: call_count.add(1) or True, "boolean"
    ).asNondeterministic()
    selection = Selection(
        "all, counted", lambda name, df, policy: df.filter(counting_udf("id"))
    )
    archiver.run(
        ArchiveJob("run", selection, edge.POLICIES.family("orders"), move=True)
    ).require_completed()
    assert call_count.value == len(edge.ALL_IDS["orders"])


def test_move_runs_few_spark_jobs_per_small_table(spark, archiver, tmp_path):
    with measured(spark, tmp_path / "events") as metrics:
        archiver.run(ArchiveJob("run", edge.WINDOW, move=True)).require_completed()
    assert metrics["jobs"] <= 9 * len(archiver.archive.table_names())

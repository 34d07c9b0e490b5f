from unittest import mock

import pyarrow.parquet as pq
import pytest

from coldshelf import publish_tables, purge_before
from coldshelf.errors import VerificationFailed
from coldshelf.files import Folder
from coldshelf.plans.periods import store_by_month
from coldshelf.sources.parquet import ParquetTable
from tests import edge
from tests.support import row_multiset


def test_external_reader_sees_snapshot_of_retained_rows_despite_later_purge(
    live, tmp_path
):
    purge_before(live, edge.POLICIES, edge.CUTOFF)
    publish_tables(live, tmp_path / "plain")
    purge_before(live, edge.POLICIES, "2030-01-01")

    tables = {
        name: pq.read_table(tmp_path / "plain" / f"{name}.parquet")
        for name in live.table_names()
    }
    assert {
        name: sorted(tables[name]["id"].to_pylist()) for name in edge.ALL_IDS
    } == edge.all_ids_except(edge.BEFORE_CUTOFF)
    assert (tables["comments"].num_rows, tables["comments"].column_names) == (
        0,
        ["id", "order_id", "created_at"],
    )


def test_month_partitioned_archive_is_published_with_original_columns(
    spark, live, archive, tmp_path
):
    store_by_month(archive, live.read_all(["orders", "items"]), edge.POLICIES)
    output_dir = publish_tables(archive, tmp_path / "plain", ["items"])["items"]
    assert row_multiset(spark.read.parquet(output_dir.uri)) == row_multiset(
        live.read("items")
    )


def test_no_tables_are_published_on_row_count_mismatch(spark, live, tmp_path):
    with mock.patch.object(ParquetTable, "count", return_value=8), pytest.raises(
        VerificationFailed
    ):
        publish_tables(live, tmp_path / "plain")
    assert Folder(spark, tmp_path / "plain").names() == []

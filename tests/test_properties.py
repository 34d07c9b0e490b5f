"""Property-based tests for batch and streaming archive invariants."""

from collections import Counter
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from coldshelf import ArchiveJob, Archiver, Ledger, ParquetDatabase, Scope
from coldshelf.operators.census import preview_delete
from coldshelf.rehearsal.replay import TableReplay
from coldshelf.session import create_literal_df
from coldshelf.streaming.archive import StreamArchiver
from coldshelf.streaming.feed import drain
from tests import edge
from tests.support import row_multiset

ORDER_POLICIES = edge.POLICIES.only(["orders", "items"])
START = datetime(2025, 7, 1)
END = datetime(2025, 7, 2)
SCOPE = Scope.between(START, END, [1])

boundary_timestamps = st.sampled_from(
    [None, *(b + timedelta(microseconds=n) for b in (START, END) for n in (-1, 0, 1))]
)


def _rows(foreign_keys):
    rows_by_key = st.dictionaries(
        st.integers(0, 15), st.tuples(foreign_keys, boundary_timestamps), min_size=6
    )
    return rows_by_key.map(
        lambda rows: [(key, *values) for key, values in rows.items()]
    )


orders = _rows(st.sampled_from([1, 1, 2, None]))
items = _rows(st.sampled_from([*range(17), None]))
few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)


def _selected(orders):
    return [row for row in orders if row[1] == 1 and row[2] and START <= row[2] <= END]


@few_examples
@given(orders=orders, items=items)
def test_move_splits_rows_by_scope_and_matches_preview(
    spark, tmp_path_factory, orders, items
):
    base_dir = tmp_path_factory.mktemp("move")
    live, archive = (
        ParquetDatabase(spark, base_dir / side) for side in ("live", "archive")
    )
    live.table("orders").overwrite(create_literal_df(spark, orders, edge.ORDER_SCHEMA))
    live.table("items").overwrite(create_literal_df(spark, items, edge.ITEM_SCHEMA))
    preview_counts = dict(
        preview_delete(live.read_all(), ORDER_POLICIES, SCOPE).collect()
    )

    Archiver(live, archive, ORDER_POLICIES, Ledger(spark, base_dir / "ledger")).run(
        ArchiveJob("run", SCOPE, move=True)
    )

    moved_items = [
        row for row in items if row[1] in {order[0] for order in _selected(orders)}
    ]
    for name, rows, moved_rows in (
        ("orders", orders, _selected(orders)),
        ("items", items, moved_items),
    ):
        assert row_multiset(archive.read(name)) == Counter(moved_rows)
        assert row_multiset(live.read(name)) == Counter(rows) - Counter(moved_rows)
        assert preview_counts[name] == len(moved_rows)


@few_examples
@given(orders=orders, num_batches=st.integers(1, 4))
def test_stream_archives_same_rows_regardless_of_batching(
    spark, tmp_path_factory, orders, num_batches
):
    archive = ParquetDatabase(spark, tmp_path_factory.mktemp("stream"))
    replay = TableReplay(
        create_literal_df(spark, orders, edge.ORDER_SCHEMA),
        archive.folder / "feed",
        num_batches,
    )
    replay.deliver()
    drain(
        StreamArchiver(archive, ORDER_POLICIES, SCOPE, archive.folder / "job").copy(
            "orders", replay.stream
        )
    )
    assert row_multiset(archive.read("orders")) == Counter(_selected(orders))

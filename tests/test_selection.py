from dataclasses import replace

import pytest

from coldshelf import Scope, trim_after
from coldshelf.operators.census import (
    preview_archive,
    preview_delete,
    row_counts,
    sweep_cutoffs,
)
from coldshelf.operators.selection import (
    select_slice,
    select_retained_rows,
    with_parent_month,
)
from tests import edge
from tests.support import get_executed_plan, ids, row_multiset

SCOPES = {
    "window": (edge.WINDOW, edge.IN_WINDOW),
    "listed": (edge.LISTED_WINDOW, edge.IN_LISTED_WINDOW),
    "before": (Scope.before(edge.CUTOFF), edge.BEFORE_CUTOFF),
    "after": (Scope.after(edge.CUTOFF), edge.AFTER_CUTOFF),
    "backwards": (
        Scope.between("2026-07-01", "2025-07-01"),
        dict.fromkeys(edge.ALL_IDS, []),
    ),
}


@pytest.fixture(scope="module")
def tables(edge_database):
    return edge_database.read_all()


@pytest.mark.parametrize(("scope", "expected"), SCOPES.values(), ids=SCOPES)
def test_selected_rows_retained_rows_and_preview_counts_are_consistent(
    tables, scope, expected
):
    preview_counts = dict(preview_delete(tables, edge.POLICIES, scope).collect())
    assert preview_counts.pop("comments") == 0
    for name, selected_ids in expected.items():
        assert ids(select_slice(tables, edge.POLICIES, name, scope)) == selected_ids
        assert (
            ids(select_retained_rows(tables, edge.POLICIES, name, scope))
            == edge.all_ids_except(expected)[name]
        )
        assert preview_counts[name] == len(selected_ids)


@pytest.mark.parametrize("broadcast", [True, False])
def test_duplicate_parent_keys_do_not_duplicate_child_rows(request, live, broadcast):
    if not broadcast:
        request.getfixturevalue("large")
    live.table("orders").append_once(live.read("orders"), "a retried delivery")
    policies = edge.POLICIES | {
        "orders": replace(edge.POLICIES["orders"], repeats=True)
    }
    tables_with_duplicates = live.read_all()
    scope = Scope.after(edge.CUTOFF)

    assert ("items", "child", 8, 3) in row_multiset(
        preview_archive(tables_with_duplicates, policies, {"new": scope})
    )
    assert (
        ids(with_parent_month(tables_with_duplicates, policies, "items"))
        == edge.ALL_IDS["items"]
    )
    assert dict(
        preview_delete(tables_with_duplicates, policies, scope).collect()
    ) == trim_after(live, policies, edge.CUTOFF)


def test_selects_all_rows_from_full_copy_tables_and_none_from_excluded_tables(tables):
    assert (
        len(ids(select_slice(tables, edge.POLICIES, "shops", edge.LISTED_WINDOW))) == 4
    )
    assert (
        len(ids(select_retained_rows(tables, edge.POLICIES, "shops", edge.WINDOW))) == 4
    )
    assert ids(select_slice(tables, edge.POLICIES, "batches", edge.WINDOW)) == []


def test_row_counts_of_many_tables_include_empty_tables(tables):
    table_copies = {f"{name}_{i}": df for name, df in tables.items() for i in range(20)}
    counts = row_counts(table_copies)
    assert (len(counts), counts["comments_7"], counts["orders_19"]) == (120, 0, 8)


def test_cutoff_sweep_counts_rows_before_at_and_after_each_cutoff(tables):
    sweep_df = sweep_cutoffs(
        tables, edge.POLICIES, ["2026-07-01", edge.CUTOFF, edge.CUTOFF]
    )
    assert set(row_multiset(sweep_df.filter("table_name = 'items'"))) == {
        (edge.at("2025-07-01"), "items", 1, 1, 3, 3),
        (edge.at("2026-07-01"), "items", 5, 0, 0, 3),
    }


def test_child_slice_uses_semi_join_with_predicate_pushdown_and_column_pruning(tables):
    plan = get_executed_plan(
        select_slice(tables, edge.POLICIES, "items", Scope.before(edge.CUTOFF))
    )
    assert "LeftSemi" in plan
    assert "LessThan(created_at," in plan
    assert "struct<id:bigint,created_at:timestamp_ntz>" in plan

"""Check each built-in query against its reference SQL or expected error bounds."""

import importlib
import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import pytest

from coldshelf.queries import (
    audits,
    audits_sql,
    control,
    control_sql,
    counts_sql,
    drills,
    drills_sql,
    estimates,
    estimates_sql,
)
from coldshelf.queries.catalog import discover_queries
from tests.support import assert_same_rows, run_sql


def _get_query_sql(query) -> str | None:
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def _index_rows_by_key(table, *key: str) -> dict:
    return {tuple(row[name] for name in key): row for row in table.to_pylist()}


EXACT = [query for query in discover_queries().values() if _get_query_sql(query)]


@pytest.mark.parametrize("query", EXACT, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(shop_data, query):
    assert_same_rows(shop_data.result(query), shop_data.sql(_get_query_sql(query)))


def test_every_inexact_query_has_dedicated_test():
    inexact_queries = {
        name for name, query in discover_queries().items() if query not in EXACT
    }
    assert {f"test_{name}" for name in inexact_queries} <= set(globals())


def test_archive_guarded_move(shop_data):
    result = shop_data.result(drills.archive_guarded_move)
    assert_same_rows(
        result.drop_columns("error_msg"), shop_data.sql(drills_sql.GUARDED_MOVE_PHASES)
    )
    for row in result.to_pylist():
        assert bool(row["error_msg"]) == row["status"].startswith("error")


def test_archive_progress_ledger(shop_data):
    result = shop_data.result(control.archive_progress_ledger)
    assert_same_rows(
        result.drop_columns("writes"), shop_data.sql(control_sql.PROGRESS_LOG_COUNTS)
    )
    for row in result.to_pylist():
        expect_multiple_writes = (
            row["status"] == "processing" and row["converted_rows"] > 1000
        )
        assert row["writes"] in (range(2, 5) if expect_multiple_writes else [1])


def test_daily_checksums(shop_data):
    result = shop_data.result(audits.daily_checksums)
    without_digests = result.drop_columns(["live_digest", "archive_digest"])
    assert_same_rows(without_digests, shop_data.sql(audits_sql.DAILY_AGREEMENT))
    for row in result.to_pylist():
        assert (row["live_digest"] == row["archive_digest"]) == row["identical"]
        for side in ("live", "archive"):
            assert len(row[f"{side}_digest"] or "") == (
                64 if row[f"{side}_rows"] else 0
            )


def test_audit_sample(shop_data):
    sampled_rows = _index_rows_by_key(shop_data.result(audits.audit_sample), "id")
    candidates = _index_rows_by_key(shop_data.sql(audits_sql.OLD_ORDER_VERDICTS), "id")
    assert all(row == candidates[key] for key, row in sampled_rows.items())
    expected_counts = {
        row["month_start"]: min(row["month_orders"], 50) for row in candidates.values()
    }
    assert (
        Counter(row["month_start"] for row in sampled_rows.values()) == expected_counts
    )


def test_preview_purge_sampled(shop_data):
    estimated = _index_rows_by_key(
        shop_data.result(estimates.preview_purge_sampled), "table_name"
    )
    table_counts = _index_rows_by_key(
        shop_data.sql(counts_sql.CENSUS_TRANSACTIONAL), "table_name"
    )
    exact = _index_rows_by_key(shop_data.sql(counts_sql.PREVIEW_PURGE), "table_name")
    assert estimated.keys() == exact.keys()
    for table, row in estimated.items():
        total_count = table_counts[table]["row_count"]
        purge_count = exact[table]["row_count"]
        assert (
            abs(row["sampled_rows"] - total_count / 10)
            <= 2 * math.sqrt(total_count) + 5
        )
        assert abs(row["estimated_rows"] - purge_count) <= (
            15 * math.sqrt(purge_count) + 50 if purge_count else 0
        )


def test_approx_cutoff_for_share(shop_data):
    cutoffs = shop_data.result(estimates.approx_cutoff_for_share).sort_by(
        "target_percent"
    )
    timestamps = shop_data.sql(estimates_sql.DECIDING_TIMES)["decided_at"].to_pylist()
    assert cutoffs["target_percent"].to_pylist() == (
        list(range(10, 100, 10)) if timestamps else []
    )
    for row in cutoffs.to_pylist():
        lower_rank = bisect_left(timestamps, row["cutoff"])
        upper_rank = bisect_right(timestamps, row["cutoff"])
        assert row["dated_rows"] == len(timestamps)
        assert lower_rank < upper_rank
        assert (
            100 * lower_rank / len(timestamps) - 0.5
            <= row["target_percent"]
            <= 100 * upper_rank / len(timestamps) + 0.5
        )


def test_approx_distinct_census(shop_data):
    estimated = _index_rows_by_key(
        shop_data.result(estimates.approx_distinct_census), "scope", "period"
    )
    exact = _index_rows_by_key(
        shop_data.sql(estimates_sql.EXACT_DISTINCT_CENSUS), "scope", "period"
    )
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        assert estimated[key]["row_count"] == row["row_count"]
        for name in ("orders", "customers"):
            assert estimated[key][f"approx_{name}"] == pytest.approx(
                row[name], rel=0.05, abs=2
            )


def test_approx_missing_keys(shop_data):
    reported = _index_rows_by_key(
        shop_data.result(estimates.approx_missing_keys), "id", "order_id"
    ).keys()
    missing = _index_rows_by_key(
        shop_data.sql(estimates_sql.UNARCHIVED_OLD_ITEMS), "id", "order_id"
    ).keys()
    assert reported <= missing
    assert len(missing - reported) <= 0.02 * len(missing) + 3


def test_heavy_keys(shop_data):
    reported = _index_rows_by_key(
        shop_data.result(estimates.heavy_keys), "table_name", "key_value"
    )
    exact = _index_rows_by_key(
        shop_data.sql(estimates_sql.ROWS_PER_KEY), "table_name", "key_value"
    )
    key_frequencies = {
        key: row["key_rows"] / row["keyed_rows"] for key, row in exact.items()
    }
    assert {key for key in exact if key_frequencies[key] >= 0.01} <= reported.keys()
    for key, row in reported.items():
        assert key_frequencies[key] >= 0.005
        assert row["keyed_rows"] == exact[key]["keyed_rows"]
        assert (
            abs(row["approx_rows"] - exact[key]["key_rows"])
            <= 0.005 * row["keyed_rows"]
        )


def test_transfer_duration_model(shop_data):
    result = shop_data.result(estimates.transfer_duration_model)
    transfers_sql = (
        f"SELECT * EXCLUDE is_training FROM ({estimates_sql.TRANSFER_DURATIONS})"
    )
    expected = shop_data.sql(f"{transfers_sql} WHERE NOT is_training")
    assert_same_rows(result.drop_columns("predicted_seconds"), expected)
    assert all(
        0 <= seconds < math.inf for seconds in result["predicted_seconds"].to_pylist()
    )


def test_duration_model_beats_median_baseline_on_holdout_set(spark, data_root):
    data_dir = data_root / "sf0.01"
    predictions = estimates.transfer_duration_model(spark, str(data_dir)).collect()
    transfers = run_sql(data_dir, estimates_sql.TRANSFER_DURATIONS).to_pylist()
    training_median = statistics.median(
        row["actual_seconds"] for row in transfers if row["is_training"]
    )
    model_mae = statistics.mean(
        abs(row.actual_seconds - row.predicted_seconds) for row in predictions
    )
    assert (
        model_mae
        <= statistics.mean(
            abs(row.actual_seconds - training_median) for row in predictions
        )
        / 2
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in discover_queries() if f"`{name}`" not in query_docs] == []

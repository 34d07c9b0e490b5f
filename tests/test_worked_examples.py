"""Test report queries on small synthetic datasets against hand-computed expected results."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from coldshelf.plans.control import PROGRESS_SCHEMA
from coldshelf.queries import audits, control, streams, tenants
from coldshelf.session import create_literal_df
from tests.edge import at
from tests.support import row_multiset

ORDER_SCHEMA = "id bigint, shop_id bigint, created_at timestamp_ntz, total decimal(12,2), status string"
CHILD = "id bigint, order_id bigint, created_at timestamp_ntz, quantity int, unit_price decimal(12,2)"
SCHEMAS = {
    **dict.fromkeys(
        ["shop_orders", "archive_orders", "call_histories", "activity_log"],
        ORDER_SCHEMA,
    ),
    **dict.fromkeys(["order_items", "archive_order_items", "order_logs"], CHILD),
    "shops": "id bigint",
    "schedules": "id bigint, status string, delete_source_rows int, test_connection int",
    "process_log": PROGRESS_SCHEMA,
}
OLD = at("2025-06-30 23:59:59")
CUTOFF = at("2025-07-01")
NEW = at("2025-07-02")


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query on the given tables. Input rows may omit trailing columns."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            create_literal_df(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return row_multiset(query(spark, str(tmp_path)))

    return run_query


def _after(seconds):
    return CUTOFF + timedelta(seconds=seconds)


def test_run_status(answer):
    schedules = [
        (1, "completed"),
        (2, "completed"),
        (3, "running"),
        (4, "completed", 0, 1),
        (5, "completed", 0, 0),
    ]
    log_rows = [
        *(
            (log_id, 1, table, "completed")
            for log_id, table in enumerate(control.RUN_TABLES)
        ),
        *[
            (11, 2, "shops", "error2"),
            (10, 2, "shops", "completed"),
            (12, 2, "shop_user", "completed"),
        ],
        *[
            (20, 3, "shops", "error1"),
            (21, 3, "shops", "active"),
            (22, 3, "shop_user", "Completed"),
        ],
        *[(30, 5, "job_batches", "error3"), (31, 99, "shops", "error3")],
    ]
    assert answer(
        control.run_status, schedules=schedules, process_log=log_rows
    ) == Counter(
        [
            (1, 7, 0, "completed", False),
            (2, 1, 1, "failed", True),
            (3, 0, 0, "unfinished", False),
            (4, 0, 0, "not_started", False),
            (5, 0, 0, "not_started", True),
        ]
    )


def test_resume_plan(answer):
    schedules = [(1, "running", 1), (2, "running", None), (3, "pending", 1)]
    completed = [
        (0, run, table, "completed")
        for run in (1, 2)
        for table in control.RUN_TABLES
        if table != "shops"
    ]
    log_rows = [
        *completed,
        (1, 1, "order_logs", "error1"),
        (1, 2, "shops", "completed"),
    ]
    assert answer(
        control.resume_plan, schedules=schedules, process_log=log_rows
    ) == Counter(
        [
            (1, 1, "order_logs", "transfer", "error1"),
            (1, 2, "shops", "transfer", "pending"),
            (1, 3, "shop_orders", "delete", "pending"),
        ]
    )


def test_ledger_throughput(answer):
    events = [
        (1, "processing", 999, 0),
        *[(1, "active", None, 10), (1, "error1", 30, 16), (1, "error2", None, 20)],
        *[
            (1, "active", None, 100),
            (1, "processing", 50, 104),
            (1, "completed", 80, 110),
        ],
        *[(2, "active", None, 0), (2, "completed", 40, 30), (2, "active", None, 50)],
    ]
    log_rows = [
        (log_id, run, "shops", status, None, row_count, None, None, _after(seconds))
        for log_id, (run, status, row_count, seconds) in enumerate(events)
    ]
    assert answer(
        control.ledger_throughput, process_log=log_rows[::-1] + log_rows[4:6]
    ) == Counter(
        [
            ("shops", "error1", 1, 30, 10.0, 3.0),
            ("shops", "completed", 2, 120, 40.0, 3.0),
            ("shops", "active", 1, 0, 0.0, None),
        ]
    )


def test_tenant_footprint(answer):
    actual = answer(
        tenants.tenant_footprint,
        shops=[(7,), (8,)],
        shop_orders=[(1, 7, OLD), (2, 7, CUTOFF), (3, None, None)],
        order_items=[(1, 1, NEW), (2, 3, OLD), (3, 404, OLD)],
        order_logs=[(1, 1), (1, 1), (2, 2), (3, None)],
        call_histories=[(1, 9, OLD), (2, 9, NEW)],
    )
    assert actual == Counter(
        [
            (7, True, 2, 1, 3, 0, 6, 4, 0.6, 1),
            (None, False, 1, 1, 0, 0, 2, 0, 0.2, 2),
            (9, False, 0, 0, 0, 2, 2, 1, 0.2, 2),
        ]
    )


def test_growth_forecast(answer):
    rising = [(order_id, 1, at("2026-06-30")) for order_id in range(100)]
    falling = [(order_id, 2, at("2024-07-01")) for order_id in range(100, 200)]
    steady = [
        (200 + month, 3, datetime(2024 + month // 12, month % 12 + 1, 15))
        for month in range(6, 30)
    ]
    excluded = [(300, 4, at("2026-07-01")), (301, None, CUTOFF), (302, 4, None)]
    actual = answer(
        tenants.growth_forecast,
        shop_orders=rising + excluded,
        archive_orders=[*falling, *steady, (302, 4, CUTOFF)],
    )
    assert actual == Counter(
        [(1, 100, 1, -7.333333, 266), (2, 100, -1, 15.666667, 0), (3, 24, 0, 1, 12)]
    )


def test_late_children_by_wait(answer):
    day = 86_400
    items = [
        (1, 1, _after(day)),
        (2, 1, _after(day + 1)),
        (3, 1, _after(8 * day)),
        (4, 2, _after(100 * day)),
    ]
    actual = answer(
        audits.late_children_by_wait,
        shop_orders=[(1, 7, CUTOFF), (2, 7, CUTOFF), (3, 7, None)],
        order_items=[*items, (5, 3, NEW), (6, 404, NEW), (7, 1, None)],
        order_logs=[],
    )
    late_counts_by_wait = {
        1: (3, 2),
        7: (2, 2),
        30: (1, 1),
        90: (1, 1),
        180: (0, 0),
        365: (0, 0),
    }
    expected_items = Counter(
        ("order_items", days, *counts, 4)
        for days, counts in late_counts_by_wait.items()
    )
    assert actual == expected_items + Counter(
        ("order_logs", days, 0, 0, 0) for days in late_counts_by_wait
    )


def test_reconcile_shop_months(answer):
    actual = answer(
        audits.reconcile_shop_months,
        shop_orders=[
            (1, None, OLD, Decimal("1.10")),
            (2, 7, OLD, Decimal(5)),
            (3, 7, CUTOFF),
            (4, 7, NEW, Decimal(9)),
        ],
        archive_orders=[
            (8, None, OLD, Decimal("1.10")),
            (2, 7, OLD, Decimal("5.01")),
            (9, 7, at("2023-12-31")),
        ],
    )
    assert actual == Counter(
        [
            (None, date(2025, 6, 1), 1, 1, Decimal("1.10"), Decimal("1.10"), True),
            (7, date(2025, 6, 1), 1, 1, 5, Decimal("5.01"), False),
            (7, date(2025, 7, 1), 1, 0, 0, 0, False),
        ]
    )


def test_unified_order_history(answer):
    actual = answer(
        audits.unified_order_history,
        shop_orders=[(1, 7, NEW, Decimal(1), "new"), (2, None, None, None, None)],
        archive_orders=[
            (2, 7, OLD, Decimal(2), "stale"),
            (3, 8, OLD, Decimal(3), "paid"),
        ],
        order_items=[
            (1, 3, NEW, 2, Decimal("1.25")),
            (2, 3, NEW, None, Decimal(9)),
            (3, 404, NEW, 1, Decimal(9)),
        ],
        archive_order_items=[(1, 2, OLD, 9, Decimal(9)), (4, 2, OLD, -1, Decimal(4))],
    )
    assert actual == Counter(
        [
            (1, "live", 7, "new", 1, NEW, 0, 0),
            (2, "both", None, None, None, None, 1, -4),
            (3, "archive", 8, "paid", 3, OLD, 2, Decimal("2.50")),
        ]
    )


def test_stream_run_progress(answer):
    log_rows = [
        *[(1, 1, "shops", "active", 10), (2, 1, "shops", "processing", None, 9)],
        *[(200, 1, "shops", "active", 8)] * 2,
        *[
            (3, 1, "order_logs", "active", 8),
            (70, 1, "order_logs", "processing", None, 2),
        ],
        *[(71, 1, "order_logs", "error1"), (4, 2, "shops", "error3", None, 5)],
    ]
    assert answer(streams.stream_run_progress, process_log=log_rows) == Counter(
        [
            (1, "shops", 2, "active", 8, 0, 0.0),
            (1, "order_logs", 1, "error1", 8, 2, 0.25),
            (2, "shops", 0, "error3", 0, 5, None),
        ]
    )


def test_stream_retention_census(answer):
    orders = [
        (1, 7, OLD),
        (2, 7, CUTOFF),
        (3, 7, NEW),
        (4, 7, None),
        (5, 7, at("2025-06-01")),
    ]
    calls = [(1, 7, CUTOFF)]
    actual = answer(
        streams.stream_retention_census,
        shop_orders=orders,
        call_histories=calls,
        activity_log=[],
    )
    assert actual == Counter(
        [
            ("shop_orders", date(2025, 6, 1), 2, 2, 0, OLD),
            ("shop_orders", date(2025, 7, 1), 2, 0, 1, NEW),
            ("shop_orders", None, 1, 0, 0, None),
            ("call_histories", date(2025, 7, 1), 1, 0, 0, CUTOFF),
        ]
    )

"""SQL fragments shared by the reference queries for the shop database."""

CUTOFF = "TIMESTAMP '2025-07-01'"
NOW = "TIMESTAMP '2026-10-01'"
IN_WINDOW = "BETWEEN TIMESTAMP '2025-07-01' AND TIMESTAMP '2026-07-01'"
IN_LISTED_SHOPS = "IN (2444, 2023, 1789)"

TRANSACTIONAL = """transactional(table_name) AS (
    VALUES ('shop_orders'), ('order_items'), ('order_logs'), ('call_histories'), ('activity_log')
)"""


def _timed_rows_cte(orders_table: str, items_table: str) -> str:
    return f"""timed AS (
    SELECT 'shop_orders' AS table_name, id, created_at, created_at AS decided_at, shop_id,
           true AS has_parent
    FROM {orders_table}
    UNION ALL
    SELECT 'order_items', c.id, c.created_at, o.created_at, o.shop_id, o.id IS NOT NULL
    FROM {items_table} c LEFT JOIN {orders_table} o ON o.id = c.order_id
    UNION ALL
    SELECT 'order_logs', c.id, c.created_at, o.created_at, o.shop_id, o.id IS NOT NULL
    FROM order_logs c LEFT JOIN {orders_table} o ON o.id = c.order_id
    UNION ALL SELECT 'call_histories', id, created_at, created_at, shop_id, true FROM call_histories
    UNION ALL SELECT 'activity_log', id, created_at, created_at, NULL, true FROM activity_log
)"""


# Every transactional row with its effective timestamp and shop. Child rows inherit both from their order.
LIVE_ROWS = _timed_rows_cte("shop_orders", "order_items")
FULL_ARCHIVE_ROWS = _timed_rows_cte("archive_orders", "archive_order_items")

FOR_LISTED_SHOPS = f"(decided_at {IN_WINDOW} AND (shop_id {IN_LISTED_SHOPS} OR table_name = 'activity_log'))"

ARCHIVED_ROWS = """archived AS (
    SELECT 'shop_orders' AS table_name, id, created_at FROM archive_orders
    UNION ALL SELECT 'order_items', id, created_at FROM archive_order_items
)"""


def table_counts_cte(predicate: str) -> str:
    """Build CTEs counting each copied table's live rows, rows matching `predicate`, and post-copy archive rows."""
    return f"""{TRANSACTIONAL}, {LIVE_ROWS}, {ARCHIVED_ROWS},
chosen AS (SELECT * FROM timed WHERE {predicate}),
merged AS (SELECT table_name, id FROM chosen UNION SELECT table_name, id FROM archived),
counts AS (
    SELECT table_name, true AS is_transactional,
           (SELECT count(*) FROM timed r WHERE r.table_name = t.table_name) AS live_rows,
           (SELECT count(*) FROM chosen r WHERE r.table_name = t.table_name) AS selected_rows,
           (SELECT count(*) FROM merged r WHERE r.table_name = t.table_name) AS archived_rows
    FROM transactional t
    UNION ALL SELECT 'shops', false, count(*), count(*), count(*) FROM shops
    UNION ALL SELECT 'shop_user', false, count(*), count(*), count(*) FROM shop_user
)"""


WINDOW_COUNTS = table_counts_cte(f"decided_at {IN_WINDOW}")


def orders_after_copy_sql(window_filter: str) -> str:
    """Build a query for the archived orders after upserting the live orders in a time window."""
    return f"""SELECT * FROM shop_orders WHERE created_at {window_filter}
UNION ALL
SELECT * FROM archive_orders
WHERE id NOT IN (SELECT id FROM shop_orders WHERE created_at {window_filter})"""


def _parse_bound_sql(column: str) -> str:
    parsed = f"try_cast({column} AS TIMESTAMP)"
    return f"""CASE WHEN year({parsed}) >= 1 AND {column} IN (
        strftime({parsed}, '%Y-%m-%d'), strftime({parsed}, '%Y-%m-%d %H:%M:%S')) THEN {parsed} END"""


# CTEs for schedules with parsed window bounds, the subset that transfers rows, and the queue of due runs.
SCHEDULES = f"""parsed AS (
    SELECT id, status, start_time, batch_size, sleep_time,
           {_parse_bound_sql("start_date")} AS window_start, {_parse_bound_sql("end_date")} AS window_end,
           coalesce(delete_source_rows, 0) <> 0 AS is_move,
           coalesce(test_connection, 0) <> 0 AS is_test
    FROM schedules
),
transfers AS (
    SELECT * FROM parsed WHERE NOT is_test AND window_start IS NOT NULL AND window_end IS NOT NULL
),
queue AS (
    SELECT *, row_number() OVER (ORDER BY start_time, id) AS run_no
    FROM transfers WHERE status IS DISTINCT FROM 'completed' AND start_time <= {NOW}
)"""

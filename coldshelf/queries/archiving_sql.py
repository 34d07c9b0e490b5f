"""Reference SQL for the queries in `archiving`."""

from coldshelf.queries.shop_sql import (
    ARCHIVED_ROWS,
    CUTOFF,
    FOR_LISTED_SHOPS,
    IN_WINDOW,
    IN_LISTED_SHOPS,
    LIVE_ROWS,
    WINDOW_COUNTS,
    orders_after_copy_sql,
)

ARCHIVE_COPY = f"""
WITH {WINDOW_COUNTS}
SELECT table_name, selected_rows AS target_total_rows, selected_rows AS converted_rows,
       archived_rows AS dest_total_rows, 'completed' AS status
FROM counts
"""

ARCHIVE_COPY_SHOPS = f"""
WITH {LIVE_ROWS}, {ARCHIVED_ROWS},
chosen AS (
    SELECT DISTINCT table_name, id, created_at FROM timed WHERE {FOR_LISTED_SHOPS}
    UNION ALL SELECT 'shops', id, created_at FROM shops
)
SELECT *, true AS copied FROM chosen
UNION ALL SELECT *, false FROM archived ANTI JOIN chosen USING (table_name, id)
"""

ARCHIVE_COPY_TABLES = orders_after_copy_sql(
    "BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2026-07-01'"
)

ARCHIVE_COPY_TABLES_SHOPS = f"""
WITH new_orders AS (SELECT id FROM shop_orders WHERE created_at {IN_WINDOW} AND shop_id {IN_LISTED_SHOPS}),
new_items AS (SELECT * FROM order_items WHERE order_id IN (FROM new_orders)),
all_orders AS (FROM new_orders UNION SELECT id FROM archive_orders)
SELECT *, coalesce(order_id IN (FROM all_orders), false) AS order_archived
FROM (FROM new_items UNION ALL FROM archive_order_items ANTI JOIN new_items USING (id))
"""

ARCHIVE_MOVE = f"""
WITH {WINDOW_COUNTS}
SELECT table_name, selected_rows AS target_total_rows, selected_rows AS converted_rows,
       if(is_transactional, selected_rows, 0) AS deleted_rows,
       live_rows - deleted_rows AS source_total_rows,
       archived_rows AS dest_total_rows, 'completed' AS status
FROM counts
"""

ARCHIVE_MOVE_SHOPS = f"""
WITH {LIVE_ROWS}, {ARCHIVED_ROWS}
SELECT table_name, id, bool_or(NOT is_archived) AS in_live, bool_or(is_archived) AS in_archive
FROM (
    SELECT table_name, id, {FOR_LISTED_SHOPS} IS TRUE AS is_archived FROM timed
    UNION ALL SELECT table_name, id, true FROM archived
)
GROUP BY table_name, id
"""

ARCHIVE_INCOMPLETE_MOVE = f"""
WITH {WINDOW_COUNTS}
SELECT allow_orphans, table_name,
       if(table_name = 'order_logs', 0, selected_rows) AS dest_total_rows,
       if(table_name = 'order_items' OR (table_name = 'shop_orders' AND allow_orphans),
          selected_rows, 0) AS deleted_rows,
       if(table_name = 'order_logs' AND allow_orphans, selected_rows, 0) AS new_orphans
FROM (SELECT *, unnest([false, true]) AS allow_orphans FROM counts)
WHERE table_name IN ('shop_orders', 'order_items', 'order_logs')
"""

ARCHIVE_CONFIGURED_SCHEMA = """
WITH chosen AS (
    SELECT o_orderkey FROM orders
    WHERE o_orderdate BETWEEN TIMESTAMP '1996-07-01' AND TIMESTAMP '1998-07-01'
),
sizes(table_name, n) AS (
    SELECT 'orders', count(*) FROM chosen
    UNION ALL SELECT 'lineitem', count(*) FROM lineitem WHERE l_orderkey IN (FROM chosen)
    UNION ALL SELECT 'customer', count(*) FROM customer
    UNION ALL SELECT 'embeddings', count(*) FROM embeddings
    UNION ALL SELECT 'nation', count(*) FROM nation
)
SELECT table_name, n AS target_total_rows, n AS dest_total_rows, 'completed' AS status FROM sizes
"""

QUARTERLY_BACKFILL = f"""
WITH {LIVE_ROWS},
taken AS (
    SELECT table_name, id,
           CASE WHEN (decided_at {IN_WINDOW}) IS NOT TRUE THEN 5
                WHEN decided_at <= TIMESTAMP '2025-10-01' THEN 1
                WHEN decided_at <= TIMESTAMP '2026-01-01' THEN 2
                WHEN decided_at <= TIMESTAMP '2026-04-01' THEN 3 ELSE 4 END AS taken_by
    FROM timed
),
runs AS (
    SELECT table_name, unnest([1, 2, 3, 4]) AS run_no
    FROM (VALUES ('shop_orders'), ('order_items'), ('order_logs')) names(table_name)
)
SELECT run_no, table_name, count(*) FILTER (taken_by = run_no) AS deleted_rows,
       count(*) FILTER (taken_by > run_no) AS source_total_rows,
       count(DISTINCT id) FILTER (taken_by <= run_no) AS dest_total_rows
FROM runs LEFT JOIN taken USING (table_name) GROUP BY run_no, table_name
"""

UPSERT_MULTI_UNIQUE = f"""
WITH incoming AS (SELECT * FROM shop_orders WHERE created_at {IN_WINDOW})
SELECT * FROM incoming i
WHERE NOT EXISTS (FROM incoming l WHERE l.tracking_code = i.tracking_code AND l.id > i.id)
UNION ALL
SELECT * FROM archive_orders a
WHERE NOT EXISTS (FROM incoming i WHERE i.id = a.id)
  AND NOT EXISTS (FROM incoming i WHERE i.tracking_code = a.tracking_code)
"""

UPSERT_COMPOSITE_KEY = """
SELECT * FROM shop_user
QUALIFY shop_id IS NULL OR user_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY shop_id, user_id ORDER BY created_at DESC NULLS LAST, role_name DESC NULLS LAST
)
"""

APPEND_KEYLESS = "SELECT *, 2 * count(*) AS copies FROM shop_user GROUP BY ALL"


def _repair_counts_sql(name: str, source_table: str, archive_table: str) -> str:
    return f"""
SELECT '{name}' AS table_name, count(*) - count(a.id) AS inserted_rows,
       count(a.id) FILTER (s IS DISTINCT FROM a) AS replaced_rows,
       count(a.id) FILTER (s IS NOT DISTINCT FROM a) AS unchanged_rows,
       count(*) - count(a.id) + (SELECT count(*) FROM {archive_table}) AS dest_total_rows
FROM {source_table} s LEFT JOIN {archive_table} a ON a.id = s.id
"""


ARCHIVE_DELTA_SYNC = f"""
WITH new_orders AS (SELECT * FROM shop_orders WHERE created_at {IN_WINDOW}),
new_items AS (SELECT * FROM order_items WHERE order_id IN (SELECT id FROM new_orders))
{_repair_counts_sql("shop_orders", "new_orders", "archive_orders")}
UNION ALL {_repair_counts_sql("order_items", "new_items", "archive_order_items")}
"""

ORPHAN_SWEEP = """
WITH gone AS (SELECT id FROM archive_orders EXCEPT SELECT id FROM shop_orders)
SELECT 'order_items' AS table_name, id, order_id,
       id IN (SELECT id FROM archive_order_items) AS replaced, 1::BIGINT AS deleted_rows
FROM order_items WHERE order_id IN (FROM gone)
UNION ALL
SELECT 'order_logs', id, order_id, false, count(*)
FROM order_logs WHERE order_id IN (FROM gone) GROUP BY id, order_id
"""

RESTORE_SHOPS = f"""
WITH chosen AS (
    SELECT * FROM archive_orders
    WHERE shop_id {IN_LISTED_SHOPS} AND created_at BETWEEN TIMESTAMP '2023-01-01' AND {CUTOFF}
)
SELECT 'shop_orders' AS table_name, a.id, l.id IS NULL AS restored,
       if(l.id IS NULL, a.created_at, l.created_at) AS created_at
FROM chosen a LEFT JOIN shop_orders l ON l.id = a.id
UNION ALL
SELECT 'order_items', a.id, l.id IS NULL, if(l.id IS NULL, a.created_at, l.created_at)
FROM archive_order_items a LEFT JOIN order_items l ON l.id = a.id
WHERE a.order_id IN (SELECT id FROM chosen)
"""

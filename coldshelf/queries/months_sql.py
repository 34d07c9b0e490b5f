"""Reference SQL for the expected results of `months`."""

from coldshelf.queries.shop_sql import CUTOFF, IN_WINDOW

ARCHIVE_MONTH_FOLDERS = f"""
WITH copied AS (SELECT id, created_at FROM shop_orders WHERE created_at {IN_WINDOW}),
fates AS (
    SELECT created_at, if(id IN (SELECT id FROM copied), 'removed', 'kept') AS fate
    FROM archive_orders
    UNION ALL SELECT created_at, 'added' FROM copied
)
SELECT date_trunc('month', created_at)::DATE AS month_start,
       count(*) FILTER (fate <> 'added') AS rows_before,
       count(*) FILTER (fate = 'removed') AS rows_removed,
       count(*) FILTER (fate = 'added') AS rows_added,
       count(*) FILTER (fate <> 'removed') AS rows_after
FROM fates GROUP BY month_start
"""

EXPIRE_ARCHIVE_MONTHS = """
WITH stored AS (
    SELECT 'archive_orders' AS table_name, created_at FROM archive_orders
    UNION ALL
    SELECT 'archive_order_items', o.created_at
    FROM archive_order_items i LEFT JOIN archive_orders o ON o.id = i.order_id
)
SELECT table_name, date_trunc('month', created_at)::DATE AS month_start, count(*) AS rows_before,
       count(*) FILTER ((created_at < TIMESTAMP '2024-01-15') IS NOT TRUE) AS rows_after,
       CASE rows_after WHEN 0 THEN 'dropped' WHEN rows_before THEN 'untouched'
            ELSE 'rewritten' END AS outcome
FROM stored GROUP BY table_name, month_start
"""

RETENTION_CYCLE = f"""
WITH moved_orders AS (FROM shop_orders WHERE created_at < {CUTOFF}),
moved_items AS (FROM order_items WHERE order_id IN (SELECT id FROM moved_orders)),
all_orders AS (FROM moved_orders UNION ALL FROM archive_orders ANTI JOIN moved_orders USING (id)),
all_items AS (FROM moved_items UNION ALL FROM archive_order_items ANTI JOIN moved_items USING (id)),
began AS (
    SELECT 'shop_orders' AS table_name, id, created_at FROM archive_orders
    UNION ALL
    SELECT 'order_items', i.id, o.created_at
    FROM archive_order_items i LEFT JOIN archive_orders o ON o.id = i.order_id
),
ended AS (
    SELECT 'shop_orders' AS table_name, id, created_at FROM all_orders
    UNION ALL
    SELECT 'order_items', i.id, o.created_at FROM all_items i LEFT JOIN all_orders o ON o.id = i.order_id
)
SELECT e.table_name, e.id, date_trunc('month', e.created_at)::DATE AS month_start,
       b.id IS NOT NULL AND month_start IS DISTINCT FROM date_trunc('month', b.created_at)::DATE AS refiled
FROM ended e LEFT JOIN began b ON (b.table_name, b.id) = (e.table_name, e.id)
WHERE (e.created_at < TIMESTAMP '2024-02-15') IS NOT TRUE
"""

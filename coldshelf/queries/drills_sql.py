"""SQL equivalents of the queries in `drills`."""

from coldshelf.queries.shop_sql import IN_WINDOW, SCHEDULES, WINDOW_COUNTS

_PHASES = f"""{WINDOW_COUNTS},
phases AS (SELECT *, unnest(['copy', 'delete']) AS phase FROM counts WHERE is_transactional)"""

# Omits the error messages because their wording is not stable.
GUARDED_MOVE_PHASES = f"""
WITH {_PHASES}
SELECT table_name, phase,
       CASE WHEN table_name IN ('order_items', 'activity_log') THEN 'completed'
            WHEN phase = 'delete' THEN 'pending'
            WHEN table_name = 'order_logs' THEN 'error1'
            WHEN table_name = 'call_histories' THEN 'error3' ELSE 'completed' END AS status,
       if(status = 'completed', selected_rows, 0) AS phase_rows,
       CASE WHEN phase = 'delete' THEN live_rows - phase_rows
            WHEN status = 'completed' THEN archived_rows ELSE 0 END AS table_rows
FROM phases
"""

ARCHIVE_RESUME = f"""
WITH {_PHASES}
SELECT table_name, phase,
       CASE WHEN phase = 'copy' THEN if(table_name = 'order_logs', 2, 1)
            ELSE if(table_name = 'shop_orders', 3, 2) END AS attempt,
       selected_rows AS phase_rows,
       if(phase = 'copy', archived_rows, live_rows - selected_rows) AS table_rows
FROM phases WHERE table_name IN ('shop_orders', 'order_items', 'order_logs')
"""

ARCHIVE_RUN_TAKEOVER = f"""
WITH {SCHEDULES},
job AS (FROM queue WHERE run_no = 1),
copied AS (SELECT o.* FROM shop_orders o JOIN job ON created_at BETWEEN window_start AND window_end)
SELECT 'archive' AS store, * FROM copied
UNION ALL SELECT 'archive', * FROM archive_orders ANTI JOIN copied USING (id)
UNION ALL SELECT 'live', * FROM shop_orders ANTI JOIN (FROM copied WHERE (SELECT is_move FROM job)) USING (id)
"""

STREAM_MOVE_CHILDREN = f"""
WITH live AS (
    SELECT 'shop_orders' AS table_name, id, NULL::BIGINT AS order_id, created_at, id AS owner FROM shop_orders
    UNION ALL SELECT 'order_items', id, order_id, created_at, order_id FROM order_items
    UNION ALL SELECT 'order_logs', id, order_id, created_at, order_id FROM order_logs
),
earlier AS (
    SELECT 'shop_orders' AS table_name, id, NULL::BIGINT AS order_id, created_at FROM archive_orders
    UNION ALL SELECT 'order_items', id, order_id, created_at FROM archive_order_items
),
moved AS (
    SELECT DISTINCT * EXCLUDE owner FROM live
    WHERE owner IN (SELECT id FROM shop_orders WHERE created_at {IN_WINDOW})
)
SELECT *, count(*) AS copies FROM (
    SELECT 'archive' AS store, * FROM moved
    UNION ALL SELECT 'archive', * FROM earlier ANTI JOIN moved USING (table_name, id)
    UNION ALL SELECT 'live', * EXCLUDE owner FROM live ANTI JOIN moved USING (table_name, id)
) GROUP BY ALL
"""

STREAM_MOVE_RESTART = f"""
SELECT if(created_at {IN_WINDOW}, 'archive', 'live') AS store, * FROM call_histories
"""

STREAM_APPEND_KEYLESS = "SELECT *, count(*) AS copies FROM shop_user GROUP BY ALL"

"""Reference SQL for the exact values that `estimates` approximates."""

from coldshelf.queries.control_sql import ATTEMPT_WRITES
from coldshelf.queries.shop_sql import CUTOFF, LIVE_ROWS

DECIDING_TIMES = f"""
WITH {LIVE_ROWS} SELECT decided_at FROM timed WHERE decided_at IS NOT NULL ORDER BY decided_at
"""

EXACT_DISTINCT_CENSUS = """
SELECT coalesce(side, 'combined') AS scope, coalesce(month, 'all') AS period, count(*) AS row_count,
       count(DISTINCT id) AS orders, count(DISTINCT customer_id) AS customers
FROM (
    SELECT *, strftime(created_at, '%Y-%m') AS month
    FROM (SELECT 'live' AS side, * FROM shop_orders UNION ALL SELECT 'archive', * FROM archive_orders)
    WHERE created_at IS NOT NULL
)
GROUP BY CUBE (side, month) HAVING count(*) > 0
"""

UNARCHIVED_OLD_ITEMS = f"""
SELECT id, order_id FROM order_items ANTI JOIN archive_order_items USING (id)
WHERE order_id IN (SELECT id FROM shop_orders WHERE created_at < {CUTOFF})
"""

ROWS_PER_KEY = """
SELECT table_name, key_value, count(*) AS key_rows,
       (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS keyed_rows
FROM (
    SELECT 'order_items' AS table_name, order_id AS key_value FROM order_items
    UNION ALL SELECT 'order_logs', order_id FROM order_logs
    UNION ALL SELECT 'shop_orders', shop_id FROM shop_orders
    UNION ALL SELECT 'call_histories', shop_id FROM call_histories
)
WHERE key_value IS NOT NULL GROUP BY table_name, key_value
"""

TRANSFER_DURATIONS = f"""
WITH {ATTEMPT_WRITES}
SELECT start_id, table_name,
       (epoch_us(arg_max_null(written_at, id)) - epoch_us(arg_min_null(written_at, id))) / 1e6
           AS actual_seconds,
       arg_min_null(written_at, id) < {CUTOFF} AS is_training
FROM attempt_writes WHERE scheduler_id IN (SELECT id FROM schedules)
GROUP BY start_id, table_name
HAVING arg_max(status, id) = 'completed' AND actual_seconds IS NOT NULL
"""

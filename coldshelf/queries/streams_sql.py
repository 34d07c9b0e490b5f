"""Reference SQL for the final results of `streams`, as batch queries over the full tables."""

from coldshelf.queries.shop_sql import (
    CUTOFF,
    IN_WINDOW,
    IN_LISTED_SHOPS,
    LIVE_ROWS,
    orders_after_copy_sql,
)

ARCHIVE_INCREMENTAL = orders_after_copy_sql(IN_WINDOW)

STREAM_APPLY_WRITES = """
SELECT * EXCLUDE (write_id, written_at), write_id FROM order_writes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, write_id DESC) = 1
UNION ALL SELECT *, NULL FROM archive_orders ANTI JOIN order_writes USING (id)
"""

STREAM_CHILDREN_ARCHIVE = f"""
SELECT DISTINCT c.* FROM order_logs c JOIN shop_orders o ON o.id = c.order_id
WHERE o.created_at {IN_WINDOW} AND o.shop_id {IN_LISTED_SHOPS}
"""

STREAM_ORDER_FAMILIES = f"""
SELECT c.*, o.shop_id, o.created_at AS order_created_at
FROM order_items c JOIN shop_orders o ON o.id = c.order_id WHERE o.created_at {IN_WINDOW}
"""

STREAM_RETENTION_CENSUS = f"""
WITH {LIVE_ROWS}
SELECT table_name, date_trunc('month', created_at)::DATE AS month_start, count(*) AS row_count,
       count(*) FILTER (created_at < {CUTOFF}) AS purge_rows,
       count(*) FILTER (created_at > {CUTOFF}) AS trim_rows, max(created_at) AS newest
FROM timed WHERE table_name NOT IN ('order_items', 'order_logs') GROUP BY ALL
"""

STREAM_RUN_PROGRESS = """
WITH marked AS (
    SELECT *, (id < max(if(status = 'active', id, NULL)) OVER (PARTITION BY scheduler_id, table_name))
                  IS NOT TRUE AS is_current
    FROM process_log
),
folded AS (
    SELECT scheduler_id, table_name, count(DISTINCT id) FILTER (status = 'active') AS attempts,
           arg_max(status, id) AS last_status,
           coalesce(arg_max(target_total_rows, id) FILTER (is_current), 0) AS target_total_rows,
           coalesce(arg_max(converted_rows, id) FILTER (is_current), 0) AS converted_rows
    FROM marked GROUP BY scheduler_id, table_name
)
SELECT *, converted_rows / nullif(target_total_rows, 0) AS done_share FROM folded
"""

STREAM_RUN_STALLS = """
WITH paused AS (
    SELECT *, written_at > INTERVAL 30 MINUTE
                  + lag(written_at) OVER (PARTITION BY scheduler_id ORDER BY written_at) AS resumes
    FROM (SELECT DISTINCT * FROM process_log WHERE written_at IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY scheduler_id ORDER BY written_at) AS stretch
    FROM paused
)
SELECT scheduler_id, min(written_at) AS first_write, max(written_at) AS last_write,
       count(*) AS writes, count(*) FILTER (status IN ('error1', 'error2', 'error3')) AS error_writes
FROM numbered GROUP BY scheduler_id, stretch
"""

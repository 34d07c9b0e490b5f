"""SQL equivalents of the queries in `basics`."""

from coldshelf.queries.shop_sql import (
    CUTOFF,
    FOR_LISTED_SHOPS,
    IN_WINDOW,
    IN_LISTED_SHOPS,
    LIVE_ROWS,
    TRANSACTIONAL,
    WINDOW_COUNTS,
    orders_after_copy_sql,
)

SCAN_FULL_TABLE = "SELECT * FROM shop_user"

SCAN_DATABASE = f"""
WITH {WINDOW_COUNTS}
SELECT table_name, string_agg(column_name, ',' ORDER BY ordinal_position) AS column_names,
       any_value(live_rows) AS row_count
FROM counts JOIN information_schema.columns USING (table_name)
GROUP BY table_name
"""

FILTER_TIME_WINDOW = f"SELECT * FROM shop_orders WHERE created_at {IN_WINDOW}"

FILTER_TENANT = f"SELECT * FROM call_histories WHERE shop_id {IN_LISTED_SHOPS}"

FILTER_BEFORE_CUTOFF = f"SELECT * FROM activity_log WHERE created_at < {CUTOFF}"

FILTER_AFTER_CUTOFF = f"SELECT * FROM activity_log WHERE created_at > {CUTOFF}"

SELECT_BY_POLICY = f"""
WITH {LIVE_ROWS}
SELECT table_name, id, created_at FROM timed WHERE {FOR_LISTED_SHOPS}
UNION ALL SELECT 'shops', id, created_at FROM shops
UNION ALL SELECT 'shop_user', NULL, created_at FROM shop_user
"""

CHILD_IN_WINDOW = f"""
SELECT c.* FROM order_items c JOIN shop_orders o ON o.id = c.order_id
WHERE o.created_at {IN_WINDOW}
"""

CHILD_IN_WINDOW_TENANT = f"""
SELECT c.* FROM order_logs c JOIN shop_orders o ON o.id = c.order_id
WHERE o.created_at {IN_WINDOW} AND o.shop_id {IN_LISTED_SHOPS}
"""

CHILD_BY_CUTOFF = f"""
SELECT if(o.created_at < {CUTOFF}, 'before', 'after') AS side, c.*
FROM order_items c JOIN shop_orders o ON o.id = c.order_id
WHERE o.created_at <> {CUTOFF}
"""

UPSERT_BY_KEY = orders_after_copy_sql(IN_WINDOW)

PROJECT_MOVED_KEYS = f"SELECT id FROM call_histories WHERE created_at {IN_WINDOW}"

DELETE_MOVED_ROWS = (
    f"SELECT * FROM call_histories WHERE (created_at {IN_WINDOW}) IS NOT TRUE"
)

PURGE_BEFORE = (
    f"SELECT * FROM shop_orders WHERE created_at >= {CUTOFF} OR created_at IS NULL"
)

PURGE_CHILDREN_BEFORE = f"""
SELECT * FROM order_items c
WHERE NOT EXISTS (FROM shop_orders o WHERE o.id = c.order_id AND o.created_at < {CUTOFF})
"""

TRIM_AFTER = (
    f"SELECT * FROM archive_orders WHERE created_at <= {CUTOFF} OR created_at IS NULL"
)

TRIM_CHILDREN_AFTER = f"""
SELECT * FROM archive_order_items c
WHERE NOT EXISTS (FROM archive_orders o WHERE o.id = c.order_id AND o.created_at > {CUTOFF})
"""

UNION_LABELLED = f"""
WITH {TRANSACTIONAL}, {LIVE_ROWS}
SELECT table_name, count(id) AS row_count, min(created_at) AS oldest, max(created_at) AS newest
FROM transactional LEFT JOIN timed USING (table_name) GROUP BY table_name
"""

"""Reference SQL for the queries in `audits`."""

from coldshelf.queries.shop_sql import ARCHIVED_ROWS, CUTOFF, LIVE_ROWS

_IN_EARLIER_WINDOW = f"BETWEEN TIMESTAMP '2024-01-01' AND {CUTOFF}"


def _key_audit_sql(table: str, key: str) -> str:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key.split(","))

    def duplicate_keys_sql(relation: str) -> str:
        return f"(SELECT 1 FROM {relation} WHERE {key_not_null} GROUP BY {key} HAVING count(*) > 1)"

    return f"""
    SELECT '{table}' AS table_name, '{key}' AS key_columns, count(*) AS row_count,
           count(*) FILTER (NOT ({key_not_null})) AS null_rows,
           (SELECT count(*) FROM {duplicate_keys_sql(table)}) AS repeated_keys,
           (SELECT count(*) FROM {duplicate_keys_sql(f"(SELECT DISTINCT * FROM {table})")})
               AS conflicting_keys
    FROM {table}"""


KEY_AUDIT = f"""
SELECT *, null_rows = 0 AND conflicting_keys = 0 AS usable FROM (
    {_key_audit_sql("shop_orders", "id")}
    UNION ALL {_key_audit_sql("shop_orders", "tracking_code")}
    UNION ALL {_key_audit_sql("order_items", "id")}
    UNION ALL {_key_audit_sql("order_items", "order_id,product_id")}
    UNION ALL {_key_audit_sql("order_logs", "id")}
    UNION ALL {_key_audit_sql("shop_user", "shop_id,user_id")}
)
"""


def _orphans_sql(child_table: str, parent_table: str, other_store_parent: str) -> str:
    return f"""
SELECT DISTINCT '{child_table}' AS table_name, id, order_id,
       CASE WHEN order_id IS NULL THEN 'null_key'
            WHEN order_id IN (SELECT id FROM {other_store_parent}) THEN 'other_store' ELSE 'nowhere' END AS reason
FROM {child_table} c WHERE NOT EXISTS (FROM {parent_table} o WHERE o.id = c.order_id)
"""


ORPHAN_AUDIT = f"""
{_orphans_sql("order_items", "shop_orders", "archive_orders")}
UNION ALL {_orphans_sql("order_logs", "shop_orders", "archive_orders")}
UNION ALL {_orphans_sql("archive_order_items", "archive_orders", "shop_orders")}
"""

LATE_CHILDREN_BY_WAIT = """
WITH delays AS (
    SELECT table_name, order_id, epoch_us(c.created_at) - epoch_us(o.created_at) AS microseconds
    FROM (
        SELECT 'order_items' AS table_name, order_id, created_at FROM order_items
        UNION ALL SELECT 'order_logs', order_id, created_at FROM order_logs
    ) c
    JOIN shop_orders o ON o.id = c.order_id
)
SELECT table_name, wait_days,
       count(*) FILTER (microseconds > wait_days * 86400000000) AS late_rows,
       count(DISTINCT order_id) FILTER (microseconds > wait_days * 86400000000) AS late_orders,
       count(microseconds) AS timed_rows
FROM (
    SELECT table_name, unnest([1, 7, 30, 90, 180, 365]) AS wait_days
    FROM (VALUES ('order_items'), ('order_logs')) t(table_name)
)
LEFT JOIN delays USING (table_name)
GROUP BY table_name, wait_days
"""

ID_GAP_AUDIT = f"""
WITH {ARCHIVED_ROWS},
ids AS (
    SELECT table_name, id FROM archived
    UNION SELECT 'shop_orders', id FROM shop_orders UNION SELECT 'order_items', id FROM order_items
)
SELECT table_name, id + 1 AS first_missing, next_id - 1 AS last_missing,
       next_id - id - 1 AS missing_ids
FROM (SELECT *, lead(id) OVER (PARTITION BY table_name ORDER BY id) AS next_id FROM ids)
WHERE next_id - 1 > id
"""

RECONCILE_TRANSFER = f"""
WITH {LIVE_ROWS}, {ARCHIVED_ROWS}
SELECT t.table_name, date_trunc('month', decided_at)::DATE AS month_start,
       count(*) AS target_total_rows, count(a.id) AS converted_rows,
       if(count(*) = count(a.id), 'completed', 'error2') AS status
FROM timed t LEFT JOIN archived a ON a.table_name = t.table_name AND a.id = t.id
WHERE t.table_name IN ('shop_orders', 'order_items') AND decided_at {_IN_EARLIER_WINDOW}
GROUP BY t.table_name, month_start
"""

RECONCILE_SHOP_MONTHS = f"""
SELECT shop_id, date_trunc('month', created_at)::DATE AS month_start,
       count(*) FILTER (live) AS live_rows, count(*) FILTER (NOT live) AS archive_rows,
       coalesce(sum(total) FILTER (live), 0) AS live_total,
       coalesce(sum(total) FILTER (NOT live), 0) AS archive_total,
       live_rows = archive_rows AND live_total = archive_total AS balanced
FROM (SELECT *, true AS live FROM shop_orders UNION ALL SELECT *, false FROM archive_orders)
WHERE created_at {_IN_EARLIER_WINDOW}
GROUP BY shop_id, month_start
"""

_ORDER_COLUMNS = "created_at customer_id note parent_order_id shop_id status total tracking_code updated_at"
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(l.{column} IS DISTINCT FROM a.{column}, '{column}', NULL)"
    for column in _ORDER_COLUMNS.split()
)

ARCHIVE_CONTENT_DIFF = f"""
SELECT id, 'live_only' AS difference, NULL AS changed_columns
FROM shop_orders ANTI JOIN archive_orders USING (id)
UNION ALL SELECT id, 'archive_only', NULL FROM archive_orders ANTI JOIN shop_orders USING (id)
UNION ALL
SELECT id, 'changed', concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS changed
FROM shop_orders l JOIN archive_orders a USING (id) WHERE changed <> ''
"""

# Digest values are omitted because only their equality matters.
DAILY_AGREEMENT = """
WITH copies AS (
    SELECT created_at::DATE AS created_day,
           count(*) FILTER (live) AS live_rows, count(*) FILTER (NOT live) AS archive_rows
    FROM (SELECT *, true AS live FROM order_items UNION ALL SELECT *, false FROM archive_order_items)
    GROUP BY id, order_id, product_id, quantity, unit_price, created_at
)
SELECT created_day, sum(live_rows)::BIGINT AS live_rows, sum(archive_rows)::BIGINT AS archive_rows,
       bool_and(live_rows = archive_rows) AS identical
FROM copies GROUP BY created_day
"""


def _at_risk_rows_sql(live_table: str, archive_table: str, order_id_column: str) -> str:
    return f"""
    SELECT '{live_table}' AS table_name, coalesce(l.id, a.id) AS id,
           l.id IS NOT NULL AS is_live, a.id IS NOT NULL AS is_archived,
           (l.{order_id_column} IN (FROM old_orders)) IS TRUE AS purged,
           (a.{order_id_column} IN (FROM new_orders)) IS TRUE AS trimmed, l IS DISTINCT FROM a AS differs
    FROM {live_table} l FULL JOIN {archive_table} a ON a.id = l.id"""


RETENTION_LOSS_CHECK = f"""
WITH old_orders AS (SELECT id FROM shop_orders WHERE created_at < {CUTOFF}),
new_orders AS (SELECT id FROM archive_orders WHERE created_at > {CUTOFF})
SELECT table_name, id,
       CASE WHEN (purged OR NOT is_live) AND (trimmed OR NOT is_archived) THEN 'lost'
            WHEN purged AND differs THEN 'stale' END AS risk,
       CASE WHEN NOT trimmed THEN 'purge' WHEN NOT purged THEN 'trim' ELSE 'both' END AS cause
FROM (
    {_at_risk_rows_sql("shop_orders", "archive_orders", "id")}
    UNION ALL {_at_risk_rows_sql("order_items", "archive_order_items", "order_id")}
)
WHERE risk IS NOT NULL
"""

UNIFIED_ORDER_HISTORY = """
WITH items AS (FROM order_items UNION ALL FROM archive_order_items ANTI JOIN order_items USING (id)),
history AS (
    SELECT *, if(id IN (SELECT id FROM archive_orders), 'both', 'live') AS store FROM shop_orders
    UNION ALL SELECT *, 'archive' FROM archive_orders ANTI JOIN shop_orders USING (id)
)
SELECT h.id, store, shop_id, status, total, h.created_at, count(i.id) AS item_rows,
       coalesce(sum(quantity::DECIMAL(20, 0) * unit_price), 0)::DECIMAL(38, 2) AS item_amount
FROM history h LEFT JOIN items i ON i.order_id = h.id GROUP BY ALL
"""

# The expected spot-check result for every order that could be sampled.
OLD_ORDER_VERDICTS = f"""
SELECT l.id, date_trunc('month', l.created_at)::DATE AS month_start,
       count(*) OVER (PARTITION BY month_start) AS month_orders,
       CASE WHEN a.id IS NULL THEN 'missing'
            WHEN l IS DISTINCT FROM a THEN 'differs' ELSE 'same' END AS verdict
FROM shop_orders l LEFT JOIN archive_orders a ON a.id = l.id WHERE l.created_at < {CUTOFF}
"""

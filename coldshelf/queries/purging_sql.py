"""Reference SQL for the expected results of `purging`."""

from coldshelf.queries.shop_sql import (
    CUTOFF,
    IN_WINDOW,
    LIVE_ROWS,
    NOW,
    TRANSACTIONAL,
    FULL_ARCHIVE_ROWS,
)

PURGE_DATABASE = f"""
WITH {LIVE_ROWS}
SELECT table_name, id, created_at, count(*) AS copies
FROM timed WHERE (decided_at < {CUTOFF}) IS NOT TRUE GROUP BY ALL
"""

TRIM_DATABASE = f"""
WITH {FULL_ARCHIVE_ROWS}
SELECT table_name, id, created_at, count(*) AS copies
FROM timed WHERE (decided_at > {CUTOFF}) IS NOT TRUE GROUP BY ALL
"""

SPLIT_DATABASE = f"""
WITH {TRANSACTIONAL}, {LIVE_ROWS}
SELECT table_name, count(id) AS rows_before,
       count(id) FILTER (decided_at IS NULL OR decided_at >= {CUTOFF}) AS live_rows,
       count(id) FILTER (decided_at IS NULL OR decided_at <= {CUTOFF}) AS archive_rows,
       count(id) FILTER (decided_at IS NULL OR decided_at = {CUTOFF}) AS both_rows
FROM transactional LEFT JOIN timed USING (table_name) GROUP BY table_name
UNION ALL SELECT 'shops', count(*), count(*), count(*), count(*) FROM shops
UNION ALL SELECT 'shop_user', count(*), count(*), count(*), count(*) FROM shop_user
UNION ALL SELECT 'job_batches', count(*), count(*), count(*), count(*) FROM job_batches
"""

VERIFIED_PURGE = f"""
WITH same_orders AS (FROM shop_orders INTERSECT FROM archive_orders),
unverified AS (FROM order_items EXCEPT FROM archive_order_items),
candidates AS (
    SELECT id, (SELECT count(*) FROM order_items WHERE order_id = o.id) AS item_rows,
           (SELECT count(*) FROM unverified WHERE order_id = o.id) AS unverified_items
    FROM shop_orders o WHERE created_at < {CUTOFF}
)
SELECT *, CASE WHEN id NOT IN (SELECT id FROM archive_orders) THEN 'order_missing'
               WHEN id NOT IN (SELECT id FROM same_orders) THEN 'order_differs'
               WHEN unverified_items > 0 THEN 'items_unverified' ELSE 'purged' END AS outcome
FROM candidates
"""

PURGE_BY_SHOP_RETENTION = f"""
WITH {LIVE_ROWS},
with_cutoffs AS (
    SELECT table_name, shop_id, decided_at,
           if(retention_days > 0, {NOW} - to_days(retention_days), {CUTOFF}) AS cutoff
    FROM timed LEFT JOIN shops ON shops.id = shop_id WHERE table_name <> 'activity_log'
)
SELECT table_name, shop_id, cutoff, count(*) FILTER (decided_at < cutoff) AS deleted_rows,
       count(*) - deleted_rows AS kept_rows
FROM with_cutoffs GROUP BY table_name, shop_id, cutoff
"""

CASCADE_PURGE = f"""
WITH RECURSIVE doomed AS (
    SELECT id, 0 AS depth, id AS root_id FROM shop_orders WHERE created_at < {CUTOFF}
    UNION ALL
    SELECT o.id, depth + 1, root_id FROM shop_orders o JOIN doomed d ON o.parent_order_id = d.id
    WHERE (o.created_at < {CUTOFF}) IS NOT TRUE
)
SELECT *, (SELECT count(*) FROM order_items WHERE order_id = d.id) AS item_rows,
       (SELECT count(*) FROM order_logs WHERE order_id = d.id) AS log_rows
FROM doomed d
"""

PURGE_WHOLE_CHAINS = f"""
WITH RECURSIVE links AS (
    SELECT id, parent_order_id AS parent FROM shop_orders
    WHERE parent_order_id IN (SELECT id FROM shop_orders)
),
above AS (
    SELECT id, parent AS ancestor FROM links
    UNION SELECT a.id, l.parent FROM above a JOIN links l ON l.id = a.ancestor
),
tops AS (
    SELECT id FROM above WHERE id = ancestor
    UNION SELECT id FROM shop_orders ANTI JOIN links USING (id)
),
labels AS (SELECT id, min(ancestor) AS label FROM above WHERE ancestor IN (FROM tops) GROUP BY id),
chained AS (
    SELECT id, created_at, min(id) OVER chain AS chain_id, count(*) OVER chain AS chain_orders,
           bool_and((created_at < {CUTOFF}) IS TRUE) OVER chain AS purged
    FROM shop_orders LEFT JOIN labels USING (id) WINDOW chain AS (PARTITION BY coalesce(label, id))
)
SELECT id, chain_id, chain_orders, purged,
       if(purged, (SELECT count(*) FROM order_items WHERE order_id = c.id), 0) AS deleted_items
FROM chained c WHERE created_at < {CUTOFF}
"""

SLICE_REFERENCE_CLOSURE = f"""
WITH RECURSIVE reached AS (
    SELECT id, parent_order_id, [id] AS path FROM shop_orders WHERE created_at {IN_WINDOW}
    UNION ALL
    SELECT o.id, o.parent_order_id, list_append(path, o.id)
    FROM reached r JOIN shop_orders o ON o.id = r.parent_order_id
    WHERE NOT list_contains(path, o.id) AND (o.created_at {IN_WINDOW}) IS NOT TRUE
)
SELECT id, (min(len(path)) - 1)::INT AS hops,
       (SELECT count(*) FROM order_items WHERE order_id = r.id) AS item_rows
FROM reached r GROUP BY id
"""


def _published_summary_sql(
    table_name: str, id_sum: str = "sum(id)", purged: str = "false"
) -> str:
    return f"""
SELECT '{table_name}' AS table_name,
       (SELECT string_agg(column_name, ',' ORDER BY column_index)
        FROM duckdb_columns() WHERE table_name = '{table_name}') AS column_names,
       count(*) AS row_count, {id_sum}::DECIMAL(38, 0) AS id_sum,
       min(created_at) AS oldest, max(created_at) AS newest
FROM {table_name} WHERE ({purged}) IS NOT TRUE"""


_BEFORE_CUTOFF = f"created_at < {CUTOFF}"
_ORDER_BEFORE_CUTOFF = (
    f"order_id IN (SELECT id FROM shop_orders WHERE {_BEFORE_CUTOFF})"
)

PUBLISH_PLAIN_TABLES = " UNION ALL ".join(
    [
        *(
            _published_summary_sql(name, purged=_BEFORE_CUTOFF)
            for name in ("shop_orders", "call_histories", "activity_log")
        ),
        *(
            _published_summary_sql(name, purged=_ORDER_BEFORE_CUTOFF)
            for name in ("order_items", "order_logs")
        ),
        *(
            _published_summary_sql(name, id_sum="NULL")
            for name in ("shop_user", "job_batches")
        ),
        _published_summary_sql("shops"),
    ]
)

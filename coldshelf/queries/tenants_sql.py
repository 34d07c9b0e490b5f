"""Reference SQL for the expected results of `tenants`."""

from coldshelf.queries.shop_sql import CUTOFF, LIVE_ROWS, TRANSACTIONAL

TENANT_EXPORT = f"""
WITH {TRANSACTIONAL}, {LIVE_ROWS},
owned AS (
    SELECT table_name, shop_id FROM timed
    UNION ALL SELECT 'shops', id FROM shops
    UNION ALL SELECT 'shop_user', shop_id FROM shop_user
    UNION ALL SELECT 'activity_log', o.shop_id
    FROM activity_log JOIN shop_orders o ON o.id = subject_id AND subject_type = 'order'
),
exports AS (
    SELECT unnest([2444, 2023, 1789])::BIGINT AS shop_id, table_name
    FROM (FROM transactional UNION ALL VALUES ('shops'), ('shop_user'))
)
SELECT e.shop_id, e.table_name, count(owned.shop_id) AS row_count
FROM exports e LEFT JOIN owned USING (shop_id, table_name) GROUP BY ALL
"""

OFFBOARD_CLOSED_SHOPS = f"""
WITH {LIVE_ROWS}
SELECT shop_id, table_name, count(*) AS deleted_rows, count(DISTINCT id) AS archived_rows
FROM timed WHERE shop_id IN (SELECT id FROM shops WHERE lower(trim(status, ' ')) = 'closed')
GROUP BY ALL
"""

TENANT_FOOTPRINT = f"""
WITH {LIVE_ROWS}
SELECT shop_id, (shop_id IN (SELECT id FROM shops)) IS TRUE AS known_shop,
       count(*) FILTER (table_name = 'shop_orders') AS order_rows,
       count(*) FILTER (table_name = 'order_items') AS item_rows,
       count(*) FILTER (table_name = 'order_logs') AS log_rows,
       count(*) FILTER (table_name = 'call_histories') AS call_rows,
       count(*) AS total_rows, count(*) FILTER (decided_at < {CUTOFF}) AS purgeable_rows,
       count(*) / sum(count(*)) OVER () AS row_share,
       rank() OVER (ORDER BY count(*) DESC) AS size_rank
FROM timed WHERE has_parent AND table_name <> 'activity_log' GROUP BY shop_id
"""

GROWTH_FORECAST = """
WITH kept AS (
    SELECT shop_id, datediff('month', TIMESTAMP '2024-07-01', created_at) AS month
    FROM (FROM shop_orders UNION ALL FROM archive_orders ANTI JOIN shop_orders USING (id))
    WHERE shop_id IS NOT NULL
      AND created_at >= TIMESTAMP '2024-07-01' AND created_at < TIMESTAMP '2026-07-01'
),
monthly AS (
    SELECT grid.shop_id, grid.month, count(kept.month) AS n
    FROM (SELECT shop_id, unnest(range(24)) AS month FROM (SELECT DISTINCT shop_id FROM kept)) grid
    LEFT JOIN kept USING (shop_id, month) GROUP BY ALL
),
lines AS (
    SELECT shop_id, sum(n)::BIGINT AS history_rows,
           regr_slope(n, month) AS b, regr_intercept(n, month) AS a
    FROM monthly GROUP BY shop_id
)
SELECT shop_id, history_rows, round(b, 6) + 0 AS slope, round(a, 6) + 0 AS intercept,
       round(list_sum([greatest(a + b * m, 0) FOR m IN range(24, 36)]), 6) AS forecast_rows
FROM lines
"""

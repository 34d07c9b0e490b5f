"""SQL equivalents of the queries in `counts`."""

from coldshelf.queries.shop_sql import (
    CUTOFF,
    FOR_LISTED_SHOPS,
    IN_WINDOW,
    LIVE_ROWS,
    NOW,
    TRANSACTIONAL,
    FULL_ARCHIVE_ROWS,
    WINDOW_COUNTS,
)

CENSUS_TRANSACTIONAL = f"""
WITH {TRANSACTIONAL}, {LIVE_ROWS}
SELECT table_name, count(id) AS row_count
FROM transactional LEFT JOIN timed USING (table_name) GROUP BY table_name
"""

CENSUS_ALL_TABLES = f"""
WITH {WINDOW_COUNTS}
SELECT table_name, live_rows AS row_count FROM counts
UNION ALL SELECT 'job_batches', count(*) FROM job_batches
"""

PREVIEW_PURGE = f"""
WITH {TRANSACTIONAL}, {LIVE_ROWS}
SELECT table_name, count(*) FILTER (decided_at < {CUTOFF}) AS row_count
FROM transactional LEFT JOIN timed USING (table_name) GROUP BY table_name
"""

PREVIEW_TRIM = f"""
WITH {TRANSACTIONAL}, {FULL_ARCHIVE_ROWS}
SELECT table_name, count(*) FILTER (decided_at > {CUTOFF}) AS row_count
FROM transactional LEFT JOIN timed USING (table_name) GROUP BY table_name
"""

COUNT_TARGET_ROWS = f"""
WITH {TRANSACTIONAL}, {LIVE_ROWS}
SELECT table_name, if(table_name IN ('order_items', 'order_logs'), 'child', 'dated') AS policy,
       count(id) AS total_rows,
       count(*) FILTER (decided_at {IN_WINDOW}) AS target_total_rows,
       count(*) FILTER ({FOR_LISTED_SHOPS}) AS target_shop_rows
FROM transactional LEFT JOIN timed USING (table_name) GROUP BY table_name
UNION ALL SELECT 'shops', 'full', count(*), count(*), count(*) FROM shops
UNION ALL SELECT 'shop_user', 'full', count(*), count(*), count(*) FROM shop_user
UNION ALL SELECT 'job_batches', 'excluded', count(*), 0, 0 FROM job_batches
"""

COUNT_DESTINATION_ROWS = f"""
WITH {WINDOW_COUNTS}
SELECT table_name, archived_rows AS dest_total_rows
FROM counts WHERE table_name IN ('shop_orders', 'order_items')
"""

CUTOFF_SWEEP = f"""
WITH {TRANSACTIONAL}, {LIVE_ROWS}
SELECT cutoff, table_name,
       count(*) FILTER (decided_at < cutoff) AS before_rows,
       count(*) FILTER (decided_at = cutoff) AS at_rows,
       count(*) FILTER (decided_at > cutoff) AS after_rows,
       count(id) FILTER (decided_at IS NULL) AS undated_rows
FROM (
    SELECT *, unnest(generate_series(TIMESTAMP '2024-01-01', {NOW}, INTERVAL 1 MONTH)) AS cutoff
    FROM transactional
) LEFT JOIN timed USING (table_name)
GROUP BY cutoff, table_name
"""

BATCH_PROGRESS = f"""
WITH {LIVE_ROWS},
ids AS (
    SELECT table_name, id FROM timed WHERE decided_at {IN_WINDOW} UNION SELECT 'shops', id FROM shops
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY id) AS n,
           count(*) OVER (PARTITION BY table_name) AS target
    FROM ids
)
SELECT table_name, (n - 1) // 1000 + 1 AS batch_id, min(id) AS first_id, max(id) AS last_id,
       count(*) AS batch_rows, max(n) AS moved, if(table_name = 'shops', 0, max(n)) AS deleted, target
FROM numbered GROUP BY table_name, batch_id, target
"""

BALANCED_ID_RANGES = f"""
WITH {LIVE_ROWS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY id) - 1 AS n,
           (count(*) OVER (PARTITION BY table_name) + 15) // 16 AS size
    FROM (SELECT DISTINCT table_name, id FROM timed WHERE decided_at {IN_WINDOW})
)
SELECT table_name, (n // size + 1)::INT AS range_no, min(id) AS first_id, max(id) AS last_id,
       count(*) AS id_count
FROM numbered GROUP BY table_name, range_no
"""

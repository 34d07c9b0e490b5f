"""SQL equivalents of the queries in `control`."""

from coldshelf.queries.shop_sql import (
    LIVE_ROWS,
    SCHEDULES,
    TRANSACTIONAL,
    WINDOW_COUNTS,
    table_counts_cte,
)

# Per-table row counts for the window of the first schedule in the queue.
FIRST_DUE_COUNTS = f"""{SCHEDULES}, job AS (FROM queue WHERE run_no = 1),
{table_counts_cte("decided_at BETWEEN (SELECT window_start FROM job) AND (SELECT window_end FROM job)")}
"""

ARCHIVE_SCHEDULED_RUN = f"""
WITH {FIRST_DUE_COUNTS}
SELECT (SELECT id FROM job) AS scheduler_id, table_name, selected_rows AS target_total_rows,
       if((SELECT is_move FROM job) AND is_transactional, selected_rows, 0) AS deleted_rows,
       archived_rows AS dest_total_rows
FROM counts WHERE EXISTS (FROM job)
"""

# Omits the number of writes, which depends on batching.
PROGRESS_LOG_COUNTS = f"""
WITH {WINDOW_COUNTS}
SELECT table_name, 'active' AS status, selected_rows AS target_total_rows,
       NULL::BIGINT AS converted_rows, NULL::BIGINT AS dest_total_rows
FROM counts
UNION ALL SELECT table_name, 'processing', NULL, selected_rows, archived_rows FROM counts WHERE selected_rows > 0
UNION ALL SELECT table_name, 'completed', NULL, selected_rows, archived_rows FROM counts
"""

SCHEDULE_QUEUE_DRAIN = f"""
WITH {SCHEDULES},
families AS (
    SELECT created_at, (SELECT count(*) FROM order_items WHERE order_id = o.id) AS items,
           (SELECT min(run_no) FROM queue
            WHERE is_move AND o.created_at BETWEEN window_start AND window_end) AS taken_by
    FROM shop_orders o
)
SELECT q.id AS scheduler_id, run_no, count(items) AS order_rows,
       coalesce(sum(items), 0)::BIGINT AS item_rows,
       (SELECT count(*) FROM families) - (SELECT count(*) FROM families WHERE taken_by <= q.run_no)
           AS live_orders
FROM queue q LEFT JOIN families
    ON created_at BETWEEN window_start AND window_end AND coalesce(taken_by, 1e18::BIGINT) >= run_no
GROUP BY q.id, run_no
"""

SCHEDULE_VALIDATION = f"""
WITH {SCHEDULES}
SELECT id AS scheduler_id, window_start, window_end, coalesce(batch_size, 1000) AS batch_size,
       is_move,
       CASE WHEN window_start IS NULL THEN 'bad_start' WHEN window_end IS NULL THEN 'bad_end'
            WHEN window_start > window_end THEN 'backwards' WHEN batch_size < 1 THEN 'bad_batch_size'
            WHEN is_test THEN 'test_only' ELSE 'ok' END AS verdict
FROM parsed
"""

SCHEDULE_BACKLOG = f"""
WITH {SCHEDULES}, {TRANSACTIONAL}, {LIVE_ROWS},
asked AS (
    SELECT *, unnest((SELECT list(table_name) FROM transactional)) AS table_name
    FROM transfers WHERE status IS DISTINCT FROM 'completed'
)
SELECT a.id AS scheduler_id, a.table_name, count(t.id) AS target_total_rows
FROM asked a LEFT JOIN timed t
    ON t.table_name = a.table_name AND decided_at BETWEEN window_start AND window_end
GROUP BY ALL
"""

COVERAGE_GAPS = f"""
WITH {SCHEDULES},
done AS (FROM transfers WHERE status = 'completed' AND window_start <= window_end),
gaps AS (
    SELECT DISTINCT window_end AS gap_start,
           (SELECT min(window_start) FROM done WHERE window_start > d.window_end) AS gap_end
    FROM done d
    WHERE NOT EXISTS (FROM done WHERE window_start <= d.window_end AND window_end > d.window_end)
)
SELECT gap_start, gap_end, count(o.id) AS live_orders,
       count(o.id) FILTER (o.id NOT IN (SELECT id FROM archive_orders)) AS unarchived_orders
FROM gaps LEFT JOIN shop_orders o ON o.created_at > gap_start AND o.created_at < gap_end
WHERE gap_end IS NOT NULL GROUP BY gap_start, gap_end
"""

LATE_ROWS_AFTER_RUNS = f"""
WITH {SCHEDULES},
covered AS (
    SELECT o.id, o.updated_at, max({{'started': s.start_time, 'id': s.id}}) AS run
    FROM shop_orders o JOIN transfers s ON o.created_at BETWEEN window_start AND window_end
    WHERE s.status = 'completed' AND s.start_time IS NOT NULL GROUP BY ALL
)
SELECT id, run.id AS scheduler_id, run.started AS run_started, updated_at,
       id IN (SELECT id FROM archive_orders) AS archived
FROM covered WHERE updated_at > run.started
"""

RUN_REPORT = """
WITH marked AS (
    SELECT *, last_value(nullif(status, 'error2') IGNORE NULLS) OVER in_order AS last_other,
           max(if(status = 'active', id, NULL)) OVER (PARTITION BY scheduler_id, table_name) AS reset
    FROM (SELECT DISTINCT * FROM process_log)
    WINDOW in_order AS (PARTITION BY scheduler_id, table_name ORDER BY id)
)
SELECT scheduler_id, table_name,
       coalesce(arg_max(target_total_rows, id), 0) AS target_total_rows,
       coalesce(arg_max(converted_rows, id), 0) AS converted_rows,
       coalesce(arg_max(dest_total_rows, id), 0) AS dest_total_rows,
       arg_max(status, id) AS status, arg_max(error_msg, id) AS error_msg,
       arg_max_null(written_at, id) AS updated_at
FROM marked
WHERE (id < reset) IS NOT TRUE AND (status = 'error2' AND last_other = 'error1') IS NOT TRUE
GROUP BY scheduler_id, table_name
"""

_TABLE_STATES = """run_tables(place, table_name) AS (
    VALUES (1, 'shop_orders'), (2, 'activity_log'), (3, 'call_histories'), (4, 'order_items'),
           (5, 'order_logs'), (6, 'shop_user'), (7, 'shops')
),
states AS (
    SELECT scheduler_id, table_name, arg_max(status, id) AS state
    FROM process_log JOIN run_tables USING (table_name) GROUP BY ALL
)"""

RUN_STATUS = f"""
WITH {_TABLE_STATES}
SELECT s.id AS scheduler_id, count(*) FILTER (state = 'completed') AS completed_tables,
       count(*) FILTER (state IN ('error1', 'error2', 'error3')) AS failed_tables,
       CASE WHEN count(state) = 0 THEN 'not_started' WHEN failed_tables > 0 THEN 'failed'
            WHEN completed_tables = 7 THEN 'completed' ELSE 'unfinished' END AS outcome,
       (s.status = 'completed' AND coalesce(test_connection, 0) = 0 AND outcome <> 'completed')
           IS TRUE AS falsely_closed
FROM schedules s LEFT JOIN states ON states.scheduler_id = s.id
GROUP BY s.id, s.status, test_connection
"""

RESUME_PLAN = f"""
WITH {_TABLE_STATES},
steps AS (
    SELECT scheduler_id, place, table_name, 'transfer' AS phase,
           coalesce(state, 'pending') AS last_status
    FROM (SELECT id AS scheduler_id, unnest(range(1, 8)) AS place FROM schedules
          WHERE status = 'running')
    JOIN run_tables USING (place) LEFT JOIN states USING (scheduler_id, table_name)
    WHERE last_status <> 'completed'
    UNION ALL
    SELECT id, 8, 'shop_orders', 'delete', 'pending'
    FROM schedules WHERE status = 'running' AND delete_source_rows <> 0
)
SELECT scheduler_id, (row_number() OVER (PARTITION BY scheduler_id ORDER BY place))::INT AS step_no,
       table_name, phase, last_status
FROM steps
"""

ATTEMPT_WRITES = """attempt_writes AS (
    SELECT *, max(if(status = 'active', id, NULL))
                  OVER (PARTITION BY scheduler_id, table_name ORDER BY id) AS start_id
    FROM (SELECT DISTINCT * FROM process_log) QUALIFY start_id IS NOT NULL
)"""

LEDGER_THROUGHPUT = f"""
WITH {ATTEMPT_WRITES},
tried AS (
    SELECT table_name, if(bool_or(status = 'error1'), 'error1', arg_max(status, id)) AS outcome,
           coalesce(max(converted_rows), 0) AS n,
           coalesce(epoch_us(max(written_at)) - epoch_us(min(written_at)), 0) AS micros
    FROM attempt_writes GROUP BY scheduler_id, table_name, start_id
)
SELECT table_name, outcome, count(*) AS attempts, sum(n)::BIGINT AS converted_rows,
       sum(micros) / 1e6 AS seconds, sum(n) / nullif(seconds, 0) AS rows_per_second
FROM tried GROUP BY table_name, outcome
"""

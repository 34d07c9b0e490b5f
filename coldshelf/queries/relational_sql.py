"""Reference SQL for the expected results of `relational`."""

from coldshelf.queries.shop_sql import IN_WINDOW, IN_LISTED_SHOPS

JDBC_SOURCE = f"SELECT * FROM call_histories WHERE created_at {IN_WINDOW} AND shop_id {IN_LISTED_SHOPS}"


def _summary_sql(store: str, table: str, amount_column: str, subquery: str) -> str:
    return f"""
SELECT '{store}' AS store, '{table}' AS table_name, count(*) AS row_count,
       coalesce(sum({amount_column}), 0) AS amount, min(created_at) AS oldest, max(created_at) AS newest
FROM ({subquery})
"""


def _live_and_archive_summary_sql(
    table: str, archive_table: str, moved_cte: str, amount_column: str
) -> str:
    remaining_sql = f"FROM {table} ANTI JOIN {moved_cte} USING (id)"
    merged_sql = f"FROM {moved_cte} UNION ALL FROM {archive_table} ANTI JOIN {moved_cte} USING (id)"
    summaries = _summary_sql("live", table, amount_column, remaining_sql), _summary_sql(
        "archive", table, amount_column, merged_sql
    )
    return "UNION ALL".join(summaries)


ARCHIVE_MOVE_DATABASE = f"""
WITH moved_orders AS (SELECT * FROM shop_orders WHERE created_at {IN_WINDOW}),
moved_items AS (SELECT * FROM order_items WHERE order_id IN (SELECT id FROM moved_orders))
{_live_and_archive_summary_sql("shop_orders", "archive_orders", "moved_orders", "total")}
UNION ALL {_live_and_archive_summary_sql("order_items", "archive_order_items", "moved_items", "unit_price")}
"""

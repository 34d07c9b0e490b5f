"""A synthetic database small enough to verify by hand, with a row for every boundary condition."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coldshelf import Policies, Scope

POLICIES_TOML = """
orders = { kind = "dated", key = "id", time = "created_at", tenant = "shop_id" }
items = { kind = "child", key = "id", parent = "orders", foreign_key = "order_id" }
comments = { kind = "child", key = "id", parent = "orders", foreign_key = "order_id" }
activity = { kind = "dated", key = "id", time = "created_at" }
batches = { kind = "excluded" }
"""
POLICIES = Policies.from_toml(POLICIES_TOML)

CUTOFF = "2025-07-01"
WINDOW = Scope.between(CUTOFF, "2026-07-01")
LISTED_WINDOW = Scope.between(CUTOFF, "2026-07-01", ["2444", "2023", "1789"])

ORDER_SCHEMA = "id bigint, shop_id bigint, created_at timestamp_ntz"
ITEM_SCHEMA = "id bigint, order_id bigint, created_at timestamp_ntz"

_TABLES = {
    ("orders", "shop_id"): [
        (1, 2444, "2025-06-30 23:59:59"),
        (2, 2444, "2025-07-01 00:00:00"),
        (3, 2023, "2025-12-15 12:00:00"),
        (4, 9999, "2026-01-10 08:00:00"),
        (5, 1789, "2026-07-01 00:00:00"),
        (6, 1789, "2026-07-01 00:00:01"),
        (7, 2444, None),
        (8, None, "2025-09-01 00:00:00"),
    ],
    ("items", "order_id"): [
        (11, 1, "2025-08-01"),
        (12, 2, "2025-07-01"),
        (13, 3, "2027-01-01"),
        (14, 3, "2025-12-15"),
        (15, 4, "2026-01-10"),
        (16, 7, "2025-08-01"),
        (17, 404, "2025-08-01"),
        (18, None, "2025-08-01"),
    ],
    ("comments", "order_id"): [],
    ("activity", "user_id"): [
        (21, 1, "2025-01-01"),
        (22, 1, "2025-08-01"),
        (23, 1, None),
    ],
    ("shops", "owner_id"): [
        (shop_id, 1, "2020-01-01") for shop_id in (1789, 2023, 2444, 9999)
    ],
    ("batches", "size"): [(31, 1, "2025-08-01")],
}

ALL_IDS = {
    "orders": [1, 2, 3, 4, 5, 6, 7, 8],
    "items": [*range(11, 19)],
    "activity": [21, 22, 23],
}
IN_WINDOW = {"orders": [2, 3, 4, 5, 8], "items": [12, 13, 14, 15], "activity": [22]}
IN_LISTED_WINDOW = {"orders": [2, 3, 5], "items": [12, 13, 14], "activity": [22]}
BEFORE_CUTOFF = {"orders": [1], "items": [11], "activity": [21]}
AFTER_CUTOFF = {"orders": [3, 4, 5, 6, 8], "items": [13, 14, 15], "activity": [22]}


def all_ids_except(excluded_ids: dict[str, list[int]]) -> dict[str, list[int]]:
    return {
        name: sorted(set(ALL_IDS[name]) - set(excluded_ids.get(name, ())))
        for name in ALL_IDS
    }


def at(timestamp: str | None) -> datetime | None:
    return timestamp and datetime.fromisoformat(timestamp)


def write_tables(folder: Path) -> Path:
    for (table_name, column_name), rows in _TABLES.items():
        schema = pa.schema(
            {
                "id": pa.int64(),
                column_name: pa.int64(),
                "created_at": pa.timestamp("us"),
            }
        )
        records = [
            dict(zip(schema.names, (row_id, value, at(created_at))))
            for row_id, value, created_at in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table_name}.parquet"
        )
    return folder

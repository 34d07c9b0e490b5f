"""Generate synthetic shop databases: one with edge-case rows and one with empty tables.

Edge cases include nulls in every nullable column, timestamps on and around each boundary, negative
and very large IDs, skewed keys (a single order, shop, code or run covers a third of its table),
cyclic parent references, duplicate rows, and ledger writes with arbitrary status transitions.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_BOUNDARY_DATES = (
    "2024-01-01",
    "2024-01-15",
    "2025-07-01",
    "2025-10-01",
    "2026-07-01",
    "2026-10-01",
)
_DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30)
_EDGE_CASE_STRINGS = (
    "",
    " ",
    "NULL",
    "\\N",
    "\\\\N",
    "a\\",
    'say "hi", twice',
    "a\r\nb\n",
    "\\n",
    "é",
    "é",
    "📦",
)
_EDGE_CASE_STRINGS += ("long " * 20 + "a", "long " * 20 + "b")
_STATUSES = (
    "active",
    "processing",
    "completed",
    "error1",
    "error2",
    "error2",
    "error3",
    "Active",
)
_MALFORMED_DATES = (
    "",
    "2025-02-30",
    " 2025-07-01",
    "2025-07-01\n",
    "0000-00-00 00:00:00",
    "2025-7-1",
)


class _EdgeCaseGenerator(random.Random):
    def __init__(self, schemas: dict[str, pa.Schema], seed: int):
        super().__init__(seed)
        self.schemas = schemas

    def time(self) -> datetime:
        if self.random() < 0.3:
            offset = timedelta(microseconds=self.choice((-1, 0, 0, 1)))
            return datetime.fromisoformat(self.choice(_BOUNDARY_DATES)) + offset
        if self.random() < 0.05:
            return _DST_GAP_TIMESTAMP
        return datetime(2023, 10, 1) + timedelta(hours=12 * self.randrange(2200))

    def value(self, data_type: pa.DataType):
        if pa.types.is_timestamp(data_type):
            return self.time()
        if pa.types.is_decimal(data_type):
            return Decimal(self.choice(("0.00", "-5.25", "12.50", "9999999999.99")))
        if pa.types.is_floating(data_type):
            return self.choice((0.0, 0.1, -1e300))
        if pa.types.is_binary(data_type):
            return self.choice((b"", b"\x00", b"\xff\n"))
        return self.choice(
            _EDGE_CASE_STRINGS
            if pa.types.is_string(data_type)
            else (-1, 0, 1, 5, 30, 400)
        )

    def ids(self, count: int) -> list[int]:
        candidates = [*range(-70, 3 * count), *range(2**40, 2**40 + count)]
        return self.sample(candidates, count)

    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def row(self, table: str, fixed_values: dict, **nullable_values) -> dict:
        """Generate a row with `fixed_values`; every other column has a 10% chance of being set to null."""
        values = {
            field.name: self.value(field.type) for field in self.schemas[table]
        } | nullable_values
        return {
            name: None if self.random() < 0.1 else values[name] for name in values
        } | fixed_values

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        )
        return self.sample(rows, len(rows))

    def split(self, rows: list[dict]) -> tuple[list[dict], list[dict]]:
        """Split rows into overlapping live and archived sets, changing one column in some archived rows."""
        archived = []
        for row in rows[len(rows) // 5 :]:
            column = self.choice([name for name in row if name != "id"])
            archived.append(
                row | {column: self.choice(rows)[column]}
                if self.random() < 0.3
                else row
            )
        return rows[: -len(rows) // 5], archived

    def schedule(self, run_id: int) -> dict:
        start = self.time().replace(microsecond=0)
        end = start + timedelta(
            days=self.choice((-1, 0, 3, 30, 90)), seconds=self.choice((0, -1))
        )
        bounds = [
            (
                self.choice(_MALFORMED_DATES)
                if self.random() < 0.1
                else str(timestamp).removesuffix(" 00:00:00")
            )
            for timestamp in (start, end)
        ]
        return self.row(
            "schedules",
            {"id": run_id, "start_date": bounds[0], "end_date": bounds[1]},
            status=self.choice(
                ("completed", "completed", "running", "pending", "Completed")
            ),
            test_connection=self.choice((0, 0, 0, 0, 2)),
            delete_source_rows=self.choice((0, 1, -1)),
        )

    def ledger_write(self, row_id: int, run_ids: list[int]) -> dict:
        table = self.skewed(("order_logs", "shop_orders", "shops", "Shops"))
        written_at = datetime(2025, 6, 30, 12) + timedelta(
            minutes=30 * self.randrange(90)
        )
        fixed_values = {
            "scheduler_id": self.skewed(run_ids),
            "status": self.choice(_STATUSES),
        }
        return self.row(
            "process_log",
            {"id": row_id, "table_name": table, **fixed_values},
            written_at=written_at + timedelta(microseconds=self.choice((0, 0, 1))),
        )

    def tables(self) -> dict[str, list[dict]]:
        shop_ids = (2444, 2023, 1789, 1, 2, 3, 4)
        order_ids = self.ids(240)
        run_ids = self.ids(90)
        order_refs = order_ids + [-999]
        orders = [
            self.row(
                "shop_orders",
                {"id": order_id},
                shop_id=self.skewed(shop_ids + (404,)),
                parent_order_id=self.choice(
                    (None, None, order_id, previous_id, self.skewed(order_refs))
                ),
                status=self.choice(("shipped", "Shipped ")),
                tracking_code=self.skewed(("HOT", "hot", "", *map(str, range(200)))),
            )
            for order_id, previous_id in zip(order_ids, order_ids[-1:] + order_ids)
        ]
        for start, cycle_length in ((10, 2), (20, 4), (30, 21)):
            for offset in range(cycle_length):
                orders[start + offset]["parent_order_id"] = order_ids[
                    start + (offset + 1) % cycle_length
                ]

        def make_rows(table: str, count: int, **choices) -> list[dict]:
            return [
                self.row(
                    table,
                    {"id": row_id},
                    **{k: self.skewed(v) for k, v in choices.items()},
                )
                for row_id in self.ids(count)
            ]

        tables = {
            "order_logs": self.with_repeats(
                make_rows("order_logs", 300, order_id=order_refs)
            ),
            "call_histories": make_rows("call_histories", 80, shop_id=shop_ids),
            "activity_log": make_rows(
                "activity_log",
                80,
                subject_id=order_refs,
                subject_type=("order", "Order"),
            ),
            "shop_user": self.with_repeats(
                make_rows("shop_user", 60, shop_id=shop_ids)
            ),
            "shops": [
                self.row(
                    "shops",
                    {"id": shop_id},
                    status=self.choice((" CLOSED", "closed\t", "active")),
                )
                for shop_id in shop_ids
            ],
            "job_batches": [self.row("job_batches", {"id": "only"})],
            "schedules": [self.schedule(run_id) for run_id in run_ids],
            "process_log": self.with_repeats(
                [self.ledger_write(row_id, run_ids[:20]) for row_id in self.ids(500)]
            ),
        }
        tables["shop_orders"], tables["archive_orders"] = self.split(orders)
        items = make_rows("order_items", 400, order_id=order_refs)
        tables["order_items"], tables["archive_order_items"] = self.split(items)
        writes = [
            self.row(
                "order_writes",
                {
                    "write_id": write_id,
                    "written_at": self.time(),
                    "id": self.skewed(order_refs),
                },
            )
            for write_id in self.ids(300)
        ]
        return tables | {"order_writes": self.with_repeats(writes)}


def _write(
    folder: Path, schemas: dict[str, pa.Schema], tables: dict[str, list[dict]]
) -> Path:
    for name, schema in schemas.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return folder


def _read_schemas(sample_folder: Path) -> dict[str, pa.Schema]:
    return {file.stem: pq.read_schema(file) for file in sample_folder.glob("*.parquet")}


def write_edge_case_tables(folder: Path, sample_folder: Path, seed: int = 7) -> Path:
    """Write edge-case tables to `folder` using the table schemas in `sample_folder`."""
    schemas = _read_schemas(sample_folder)
    return _write(folder, schemas, _EdgeCaseGenerator(schemas, seed).tables())


def write_empty_tables(folder: Path, sample_folder: Path) -> Path:
    return _write(folder, _read_schemas(sample_folder), {})

"""Database fault injection for testing job failure and recovery."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from coldshelf.sources.base import Database, Table


class SimulatedCrash(BaseException):
    """A simulated process crash. Like `KeyboardInterrupt`, it bypasses `except Exception` handlers."""


def make_failing_action(
    error: BaseException, on_call: int | None = None
) -> Callable[[], None]:
    """Return a callback that raises `error` on every call, or only on call number `on_call` (1-based)."""
    call_counter = count(1)

    def maybe_raise() -> None:
        if on_call in (None, next(call_counter)):
            raise error

    return maybe_raise


@dataclass(frozen=True)
class Fault:
    """An action injected immediately before or after a specific operation on a table.

    Attributes:
        operation: The name of a `Table` method, or `open` to intercept `Database.table`.
    """

    table: str
    operation: str
    action: Callable[[], None]
    after: bool = False

    def around(self, operation: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            if not self.after:
                self.action()
            result = operation(*args, **kwargs)
            if self.after:
                self.action()
            return result

        return wrapper


class FaultInjectingDatabase(Database):
    """A wrapper that delegates to another database and injects a single configured fault."""

    def __init__(self, database: Database, fault: Fault):
        self._database = database
        self._interruption = fault
        self.spark = database.spark
        self.location = database.location
        self.tables_at_once = database.tables_at_once
        self.keeps_pace = database.keeps_pace

    def table_names(self) -> list[str]:
        return self._database.table_names()

    def table(self, name: str) -> Table:
        fault = self._interruption
        if name != fault.table:
            return self._database.table(name)
        if fault.operation == "open":
            return fault.around(self._database.table)(name)
        table = self._database.table(name)
        setattr(table, fault.operation, fault.around(getattr(table, fault.operation)))
        return table

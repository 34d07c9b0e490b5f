"""Scopes select the rows of dated tables that a job processes. Child rows inherit their parent's scope."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from coldshelf.errors import InvalidJob
from coldshelf.functions.times import BOUND_PATTERN, timestamp_ntz_literal
from coldshelf.policy import TablePolicy

Bound = str | date | datetime


def parse_bound(bound: Bound) -> datetime:
    """Parse a bound into a naive datetime. A date is interpreted as midnight."""
    if isinstance(bound, datetime) and bound.tzinfo is None:
        return bound
    error = InvalidJob(f"{bound!r} is not a real YYYY-MM-DD or YYYY-MM-DD HH:MM:SS")
    if not re.fullmatch(BOUND_PATTERN, str(bound)):
        raise error
    try:
        return datetime.fromisoformat(str(bound))
    except ValueError:
        raise error from None


def parse_tenants(tenants: Iterable[int | str]) -> tuple[int, ...]:
    """Parse integer or string tenant IDs into sorted, deduplicated integers."""
    raw_ids = (
        [tenants] if isinstance(tenants, str) else [str(tenant) for tenant in tenants]
    )
    for raw_id in raw_ids:
        if not re.fullmatch(r"-?[0-9]+", raw_id) or int(raw_id).bit_length() > 63:
            raise InvalidJob(f"{raw_id!r} is not a tenant id")
    return tuple(sorted({int(raw_id) for raw_id in raw_ids}))


@dataclass(frozen=True)
class Scope:
    """A time range and tenant filter. Create one with `between`, `before` or `after`.

    A null timestamp or tenant never matches a filter on that column. An empty tenant list means
    all tenants.
    """

    start: datetime | None = None
    end: datetime | None = None
    inclusive: bool = True
    tenants: tuple[int, ...] = ()

    @classmethod
    def between(
        cls, start: Bound, end: Bound, tenants: Iterable[int | str] = ()
    ) -> Scope:
        """Create a scope with inclusive bounds. An end date includes only 00:00:00 of that day."""
        return cls(parse_bound(start), parse_bound(end), True, parse_tenants(tenants))

    @classmethod
    def before(cls, cutoff: Bound) -> Scope:
        """Create a scope for rows strictly before the cutoff, which a purge deletes."""
        return cls(end=parse_bound(cutoff), inclusive=False)

    @classmethod
    def after(cls, cutoff: Bound) -> Scope:
        """Create a scope for rows strictly after the cutoff, which a trim deletes."""
        return cls(start=parse_bound(cutoff), inclusive=False)

    @classmethod
    def of_tenants(cls, tenants: Iterable[int | str]) -> Scope:
        """Create a scope for all rows of the given tenants, including those with null timestamps."""
        return cls(tenants=parse_tenants(tenants))

    def __str__(self) -> str:
        opening, closing = "[]" if self.inclusive else "()"
        tenants = ",".join(map(str, self.tenants)) or "all"
        return f"{opening}{self.start or ''} .. {self.end or ''}{closing} of tenants {tenants}"

    def covers(self, timestamp: Column) -> Column:
        """Build the time range predicate. A null timestamp yields null unless the range is unbounded."""
        in_range = lit(True)
        if self.start is not None:
            in_range &= (
                timestamp >= timestamp_ntz_literal(self.start)
                if self.inclusive
                else timestamp > timestamp_ntz_literal(self.start)
            )
        if self.end is not None:
            in_range &= (
                timestamp <= timestamp_ntz_literal(self.end)
                if self.inclusive
                else timestamp < timestamp_ntz_literal(self.end)
            )
        return in_range

    def condition(self, policy: TablePolicy) -> Column:
        """Build the filter for a dated table, comparing raw columns to allow predicate pushdown."""
        predicate = self.covers(col(policy.time))
        if self.tenants and policy.tenant:
            predicate &= col(policy.tenant).isin(*self.tenants)
        return predicate

    def select(self, name: str, df: DataFrame, policy: TablePolicy) -> DataFrame:
        return df.filter(self.condition(policy))


@dataclass(frozen=True)
class Selection:
    """A scope that cannot be expressed as a predicate, such as tenants listed in another table.

    Attributes:
        label: Identifies the selection in the ledger.
        select: Takes a dated table's name, DataFrame and policy, and returns the selected rows.
    """

    label: str
    select: Callable[[str, DataFrame, TablePolicy], DataFrame]

    def __str__(self) -> str:
        return self.label

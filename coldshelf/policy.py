"""Table policies: row selection rules and parent-child dependencies between tables."""

from __future__ import annotations

import tomllib
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from enum import StrEnum
from importlib import resources
from itertools import groupby

from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from coldshelf.errors import InvalidJob


class Kind(StrEnum):
    DATED = "dated"
    CHILD = "child"
    FULL = "full"
    EXCLUDED = "excluded"


@dataclass(frozen=True)
class TablePolicy:
    """Archiving configuration for one table.

    Attributes:
        kind: `dated` rows are filtered by their own time and tenant, `child` rows by their parent's.
            A `full` table is copied entirely and never deleted from; an `excluded` table is skipped.
        key: The primary key columns. A table without a key is appended to, not upserted.
        time: The date or timestamp column of a dated table.
        tenant: The tenant column. A dated table without one ignores tenant filters.
        parent: The parent of a child table.
        foreign_key: The child columns that reference the parent's key.
        repeats: Whether the table may contain exact duplicates, including the key. These are
            deduplicated on copy, which requires a shuffle that other tables skip.
        unique: Additional unique keys of the archived table.
    """

    kind: Kind = Kind.FULL
    key: tuple[str, ...] = ()
    time: str | None = None
    tenant: str | None = None
    parent: str | None = None
    foreign_key: tuple[str, ...] = ()
    repeats: bool = False
    unique: tuple[tuple[str, ...], ...] = ()

    @classmethod
    def from_settings(cls, settings: Mapping) -> TablePolicy:
        """Build a policy from configuration, where a key may be one name or a list of names."""
        normalized = {
            "kind": Kind(settings.get("kind", Kind.FULL)),
            "key": _to_name_tuple(settings.get("key", ())),
            "foreign_key": _to_name_tuple(settings.get("foreign_key", ())),
            "unique": tuple(_to_name_tuple(key) for key in settings.get("unique", ())),
        }
        return cls(**{**settings, **normalized})

    @property
    def transactional(self) -> bool:
        """Whether moves and purges delete from the table."""
        return self.kind in (Kind.DATED, Kind.CHILD)

    @property
    def columns(self) -> set[str]:
        referenced_columns = {
            *self.key,
            *self.foreign_key,
            self.time,
            self.tenant,
        }.union(*self.unique)
        return referenced_columns - {None}


def _to_name_tuple(value: str | Iterable[str]) -> tuple[str, ...]:
    return (value,) if isinstance(value, str) else tuple(value)


class Policies:
    """The table policies for one database. Undeclared tables default to `full`."""

    def __init__(self, declared: Mapping[str, TablePolicy]):
        self._declared = dict(declared)
        for name in self:
            self._check_declaration(name)
        for name in self:
            self.lineage(name)

    @classmethod
    def from_toml(cls, text: str) -> Policies:
        """Parse policies from TOML with one section per table and keys matching `TablePolicy` fields."""
        try:
            sections = tomllib.loads(text).items()
            declared = {
                name: TablePolicy.from_settings(section) for name, section in sections
            }
        except (AttributeError, TypeError, ValueError) as error:
            raise InvalidJob(f"unusable table policies: {error}") from error
        return cls(declared)

    @classmethod
    def preset(cls, name: str) -> Policies:
        """Load policies from the bundled `presets/<name>.toml` file."""
        file = resources.files(__package__) / "presets" / f"{name}.toml"
        if not file.is_file():
            raise InvalidJob(f"no such preset: {name}")
        return cls.from_toml(file.read_text(encoding="utf-8"))

    def __or__(self, overrides: Mapping[str, TablePolicy]) -> Policies:
        return Policies(self._declared | dict(overrides))

    def __iter__(self) -> Iterator[str]:
        return iter(self._declared)

    def __contains__(self, name: object) -> bool:
        return name in self._declared

    def __getitem__(self, name: str) -> TablePolicy:
        return self._declared.get(name, TablePolicy())

    def only(self, names: Iterable[str]) -> Policies:
        """Return the policies restricted to the given tables."""
        return Policies({name: self[name] for name in names if name in self})

    def transactional(self) -> list[str]:
        return [name for name in self if self[name].transactional]

    def with_tenants(self) -> list[str]:
        """Return the transactional tables that are tenant-scoped, directly or through an ancestor."""
        return [name for name in self.transactional() if self[self.root(name)].tenant]

    def root(self, name: str) -> str:
        """Return the root table whose time and tenant columns are used to filter `name`."""
        return self.lineage(name)[-1]

    def children(self, parent: str) -> list[str]:
        return [name for name in self if self[name].parent == parent]

    def family(self, parent: str) -> list[str]:
        """Return a table and all of its descendants."""
        return [name for name in self if parent in self.lineage(name)]

    def lineage(self, name: str) -> list[str]:
        """Return a table followed by its ancestors, nearest first."""
        path = [name]
        while parent := self[path[-1]].parent:
            if parent in path:
                raise InvalidJob(f"the parents of {name} form a loop")
            path.append(parent)
        return path

    def with_parents(self, names: Iterable[str]) -> list[str]:
        """Return the given tables and the ancestors needed to filter their rows."""
        return sorted({table for name in names for table in self.lineage(name)})

    def require_keys(self, names: Iterable[str]) -> None:
        """Raise `InvalidJob` if any of the tables has no key to look up rows by."""
        if keyless := [name for name in names if not self[name].key]:
            raise InvalidJob(f"this job needs a key for {', '.join(keyless)}")

    def require_dated(self, name: str) -> TablePolicy:
        """Require a dated, keyed table and return its policy, for jobs that select descendants by its key."""
        if self[name].kind != Kind.DATED:
            raise InvalidJob(f"{name} is not a dated table")
        self.require_keys([name])
        return self[name]

    def write_order(self, names: Iterable[str]) -> list[list[str]]:
        """Return groups of tables that can be written concurrently, parents before children."""
        return _group_by_level(names, lambda name: len(self.lineage(name)))

    def delete_order(self, names: Iterable[str]) -> list[list[str]]:
        """Return groups of tables that can be deleted from concurrently, children before parents."""
        return _group_by_level(names, self._height)

    def requested(
        self, available: Collection[str], selected: Collection[str] = ()
    ) -> list[str]:
        """Return the selected tables (all available tables by default), omitting excluded ones."""
        if unknown := sorted(set(selected) - set(available)):
            raise InvalidJob(f"no such table: {', '.join(unknown)}")
        names = dict.fromkeys(selected or available)
        return [name for name in names if self[name].kind != Kind.EXCLUDED]

    def check(
        self, available: Collection[str], schemas: Mapping[str, StructType]
    ) -> None:
        """Validate the policies against the available tables and the given schemas."""
        for name in self:
            if name not in available and self[name].kind != Kind.EXCLUDED:
                raise InvalidJob(f"a policy names the missing table {name}")
        for name, schema in schemas.items():
            policy = self[name]
            if missing := sorted(policy.columns - set(schema.names)):
                raise InvalidJob(f"{name} has no column {', '.join(missing)}")
            time_types = (DateType, TimestampNTZType, TimestampType)
            if policy.time and not isinstance(schema[policy.time].dataType, time_types):
                raise InvalidJob(f"{name}.{policy.time} is not a date or a timestamp")

    def _height(self, name: str) -> int:
        return max(
            (self._height(child) + 1 for child in self.children(name)), default=0
        )

    def _check_declaration(self, name: str) -> None:
        policy = self[name]
        if policy.kind == Kind.DATED and not policy.time:
            raise InvalidJob(f"the dated table {name} needs a time column")
        if (policy.kind == Kind.CHILD) != bool(policy.parent):
            raise InvalidJob(
                f"{name} must name a parent if, and only if, it is a child"
            )
        if policy.parent:
            parent = self[policy.parent]
            if not parent.transactional:
                raise InvalidJob(
                    f"the parent of {name} must be a declared dated or child table"
                )
            if not parent.key or len(parent.key) != len(policy.foreign_key):
                raise InvalidJob(
                    f"the foreign key of {name} must match the key of its parent"
                )


def _group_by_level(names: Iterable[str], get_level) -> list[list[str]]:
    return [
        list(group) for _, group in groupby(sorted(names, key=get_level), get_level)
    ]

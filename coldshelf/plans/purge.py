"""Cascading deletes of a slice from a single database."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from coldshelf.operators.joins import matching
from coldshelf.operators.selection import as_foreign_keys
from coldshelf.policy import Kind, Policies
from coldshelf.scope import Bound, Scope, Selection
from coldshelf.scratch import materialize
from coldshelf.sources.base import Database, Table


def purge_before(
    database: Database, policies: Policies, cutoff: Bound
) -> dict[str, int]:
    """Delete all rows strictly older than the cutoff, typically from the live database."""
    return delete_slice(database, policies, Scope.before(cutoff))


def trim_after(database: Database, policies: Policies, cutoff: Bound) -> dict[str, int]:
    """Delete all rows strictly newer than the cutoff, typically from the archive."""
    return delete_slice(database, policies, Scope.after(cutoff))


def delete_slice(
    database: Database, policies: Policies, scope: Scope | Selection
) -> dict[str, int]:
    """Delete a slice from every transactional table and return the deleted row count per table.

    Children are deleted before their parents, so the remaining child rows can always be found
    through their parent and rerunning an interrupted delete gives the same result.
    """
    deleter = CascadeDeleter(database, policies)
    return (
        deleter.of_scope(scope)
        if isinstance(scope, Scope)
        else deleter.of_selection(scope)
    )


class CascadeDeleter:
    """Deletes rows from dated tables, cascades to their children, and counts deleted rows per table.

    Tables are opened once, so a delete computed from `rows` applies to that same snapshot.
    A versioned store rejects the delete if those rows were modified concurrently.
    """

    def __init__(self, database: Database, policies: Policies):
        self.database = database
        self.policies = policies.only(policies.transactional())
        available = database.table_names()
        self.tables = database.for_tables(
            database.table, set(self.policies) & set(available)
        )
        self.policies.check(
            available, {name: t.schema for name, t in self.tables.items()}
        )
        self.dated = [
            name for name in self.policies if self.policies[name].kind == Kind.DATED
        ]

    @classmethod
    def in_family(
        cls, database: Database, policies: Policies, parent: str
    ) -> CascadeDeleter:
        """Create a deleter for one dated table and its descendants."""
        policies.require_dated(parent)
        return cls(database, policies.only(policies.family(parent)))

    @property
    def rows(self) -> dict[str, DataFrame]:
        return {name: table.rows for name, table in self.tables.items()}

    def of_scope(self, scope: Scope) -> dict[str, int]:
        parents = [name for name in self.dated if self.policies.children(name)]
        keys = {
            name: self.tables[name].stable(self._keys(name, scope)) for name in parents
        }
        return self._delete(
            keys, lambda t: t.delete_where(scope.condition(self.policies[t.name]))
        )

    def of_selection(self, selection: Selection) -> dict[str, int]:
        self.policies.require_keys(self.dated)
        return self.of_keys(
            self.database.for_tables(
                lambda name: materialize(self._keys(name, selection)), self.dated
            )
        )

    def of_keys(self, keys: dict[str, DataFrame]) -> dict[str, int]:
        return self._delete(keys, lambda table: table.delete(keys[table.name]))

    def _keys(self, name: str, scope: Scope | Selection) -> DataFrame:
        policy = self.policies[name]
        return scope.select(name, self.tables[name].rows, policy).select(*policy.key)

    def _delete(
        self, dated_keys: dict[str, DataFrame], delete_dated: Callable[[Table], int]
    ) -> dict[str, int]:
        def get_foreign_keys(child: str) -> DataFrame:
            parent = self.policies[child].parent
            if parent in self.dated:
                parents_to_delete_df = dated_keys[parent]
            else:
                parents_to_delete_df = matching(
                    self.tables[parent].rows, get_foreign_keys(parent)
                )
            return as_foreign_keys(parents_to_delete_df, self.policies, child)

        def delete_rows(name: str) -> int:
            table = self.tables[name]
            return (
                delete_dated(table)
                if name in self.dated
                else table.delete(get_foreign_keys(name))
            )

        deleted_counts = {}
        for names in self.policies.delete_order(self.policies):
            deleted_counts |= self.database.for_tables(delete_rows, names)
        return deleted_counts

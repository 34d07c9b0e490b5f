"""Exception types raised by coldshelf."""

from __future__ import annotations

from collections.abc import Sequence


class ColdshelfError(Exception):
    """Base class for all coldshelf errors."""


class InvalidJob(ColdshelfError, ValueError):
    """A job, policy or setting is invalid. Raised before anything is written."""


class SchemaMismatch(ColdshelfError):
    """The schema of the incoming rows does not match the target table."""

    def __init__(self, table: str, columns: Sequence[str]):
        super().__init__(
            f"columns of {table} differ in name or type: {', '.join(columns)}"
        )
        self.columns = list(columns)


class VerificationFailed(ColdshelfError):
    """Stored data does not match what a job wrote or expected to find."""


class ConcurrentChange(ColdshelfError):
    """A concurrent writer modified a table or took over a run."""


class DatabaseError(ColdshelfError):
    """A relational database rejected a connection or a statement."""


def format_error(error: BaseException) -> str:
    """Format an exception as a single line, omitting any JVM stack trace."""
    message = " ".join(str(error).split("\n\tat ")[0].split())
    return f"{type(error).__name__}: {message}"

"""Persisted status values for a table within a run and for the run as a whole."""

from enum import StrEnum


class Status(StrEnum):
    PENDING = "pending"
    ACTIVE = "active"
    PROCESSING = "processing"
    COMPLETED = "completed"
    WRITE_FAILED = "error1"
    COUNTS_DISAGREE = "error2"
    OTHER_FAILURE = "error3"


class Outcome(StrEnum):
    NOT_STARTED = "not_started"
    FAILED = "failed"
    COMPLETED = "completed"
    UNFINISHED = "unfinished"


FAILURE_STATUSES = (Status.WRITE_FAILED, Status.COUNTS_DISAGREE, Status.OTHER_FAILURE)

# The status of a schedule that a worker has claimed and not yet completed.
RUNNING = "running"

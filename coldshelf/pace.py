"""Throttling settings for a job."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

from coldshelf.errors import InvalidJob

DEFAULT_BATCH_SIZE = 1000


@dataclass(frozen=True)
class Pace:
    """The number of rows per commit and the pause after each commit."""

    batch_size: int = DEFAULT_BATCH_SIZE
    pause_seconds: float = 0

    def __post_init__(self):
        if self.batch_size < 1 or self.pause_seconds < 0:
            raise InvalidJob(
                "the batch size must be positive, and the pause must not be negative"
            )


def throttle_polling(
    read_pace: Callable[[], Pace], every_seconds: float = 5
) -> Callable[[], Pace]:
    """Wrap `read_pace` to run at most once per interval, since polling can take longer than a small batch."""
    cached_read = lru_cache(maxsize=1)(lambda time_bucket: read_pace())
    return lambda: cached_read(time.monotonic() // every_seconds)

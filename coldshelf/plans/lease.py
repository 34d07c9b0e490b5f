"""An exclusive lease on a run, which expires unless its holder keeps renewing it.

Workers on different machines cannot see each other's processes, so a worker is considered alive until
its lease expires. Each acquisition or renewal writes the next journal record, which only one writer can do.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from coldshelf.files import Folder, Journal

log = logging.getLogger(__name__)

_RENEWALS_PER_TTL = 3


class Lease:
    def __init__(
        self, folder: Folder, holder: int, ttl: timedelta, clock: Callable[[], datetime]
    ):
        self._journal = Journal(folder)
        self._holder = holder
        self._term = ttl
        self._clock = clock
        self._number = 0

    def acquire(self) -> bool:
        """Acquire the lease if it is free or has expired."""
        self._number = self._journal.last_number()
        if self._number:
            expires_at = datetime.fromisoformat(
                self._journal.read(self._number)["until"]
            )
            if expires_at > self._clock():
                return False
        return self._hold_for(self._term)

    @contextmanager
    def kept(self) -> Iterator[None]:
        """Renew an acquired lease while the block runs, and release it afterwards.

        A block aborted by an interrupt or an exit may have left Spark jobs running, so
        its lease is left to expire instead.
        """
        stop_event = threading.Event()
        renewal_thread = threading.Thread(
            target=self._renew_until, args=(stop_event,), daemon=True
        )
        renewal_thread.start()
        should_release = False
        try:
            yield
            should_release = True
        except Exception:
            should_release = True
            raise
        finally:
            stop_event.set()
            renewal_thread.join()
            if should_release:
                self._hold_for(timedelta(0))

    def _renew_until(self, stop_event: threading.Event) -> None:
        while not stop_event.wait(self._term.total_seconds() / _RENEWALS_PER_TTL):
            if not self._hold_for(self._term):
                log.warning("worker %d has lost its lease", self._holder)
                return

    def _hold_for(self, ttl: timedelta) -> bool:
        record = {"holder": self._holder, "until": (self._clock() + ttl).isoformat()}
        if not self._journal.write(self._number + 1, record):
            return False
        self._number += 1
        return True

"""Failure detection for an idle heartbeat stream.

Deadlines use event time, which advances only when a heartbeat arrives. Without a watchdog, a
fleet-wide or network outage would leave every machine in its last status indefinitely.
"""

import time
from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from pulsekeep.streaming.processor import LivenessJob


class SilenceWatchdog:
    """Advances a job's event time past all deadlines after `patience_s` seconds without input.

    While heartbeats arrive or the job is processing a backlog, the watchdog has no effect on
    the results. It reads deadlines from the job's checkpoint and needs no persistent state, so
    it works after a restart during an idle period and covers machines loaded by a warm start.
    Any message, even a late one, resets the idle timer. Event time advances only as far as
    needed, so heartbeats from recovering machines are not treated as late data.
    """

    def __init__(
        self,
        job: LivenessJob,
        query: StreamingQuery,
        patience_s: float,
        clock: Callable[[], float] = time.monotonic,
    ) -> None:
        self._job = job
        self._query = query
        self._patience_s = patience_s
        self._clock = clock
        self._last_fed_batch = -1
        self._silent_since: float | None = clock()

    def guard(self) -> None:
        """Poll the query until it terminates."""
        while not self._query.awaitTermination(self._patience_s / 4):
            self.check()

    def check(self) -> bool:
        """Poll the query once and return True if this advanced its event time."""
        nonempty_batch_ids = [
            progress.batchId
            for progress in self._query.recentProgress
            if progress.numInputRows
        ]
        latest_batch_id = max(nonempty_batch_ids, default=self._last_fed_batch)
        if (
            latest_batch_id != self._last_fed_batch
            or self._query.status["isDataAvailable"]
        ):
            self._last_fed_batch, self._silent_since = latest_batch_id, self._clock()
        if (
            self._silent_since is None
            or self._clock() - self._silent_since < self._patience_s
        ):
            return False
        self._silent_since = None
        return self._job.expire_tracked_machines()

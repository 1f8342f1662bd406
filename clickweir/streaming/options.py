"""Streaming job options for late events, malformed lines and stop conditions."""

from dataclasses import dataclass, replace
from datetime import timedelta
from enum import Enum

from clickweir.functions.time import SECOND

# A watermark delay longer than the entire calendar range, so no event is ever late.
FOREVER = timedelta(days=10_000 * 366)


class StopCondition(Enum):
    """Determines when a streaming job run terminates."""

    STOPPED = "stopped"
    """Run until stopped externally."""

    IDLE = "idle"
    """Stop after processing available input. Open windows and timers persist to the next run."""

    END = "end"
    """Stop after processing available input and finalizing all state. Closes the feed permanently."""


@dataclass(frozen=True)
class StreamOptions:
    """Options shared by all streaming jobs.

    Attributes:
        delay: watermark delay, i.e. how long to wait in event time for out-of-order events.
        until: stop condition for the run.
        every: trigger interval for a job that runs until it is stopped.
        strict: fail on a malformed line instead of quarantining it.
        console: also print results to the console with their output label.
        health_log: path of a table to which each micro-batch's metrics are appended.
    """

    delay: timedelta = SECOND
    until: StopCondition = StopCondition.STOPPED
    every: timedelta = 5 * SECOND
    strict: bool = False
    console: bool = False
    health_log: str | None = None

    def for_delivery(self, is_last: bool) -> "StreamOptions":
        """Return a copy for one incremental run, closing the feed after the last delivery."""
        return replace(self, until=StopCondition.END if is_last else StopCondition.IDLE)


LIVE = StreamOptions()
"""Process a live feed with a one-second watermark delay."""

BACKLOG = StreamOptions(delay=FOREVER, until=StopCondition.END)
"""Process a bounded feed in any order: no events are late, and all windows close at the end."""

"""Windows that buffer events in the state store until the watermark closes the periods they affect."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweir.functions.time import SECOND, interval_text
from clickweir.streaming.job import EVENT_TIME
from clickweir.streaming.options import FOREVER, StreamOptions

# Shorter periods reduce latency but keep more copies of each event in state. Latency does not
# matter for a backlog, so it uses long periods.
LIVE_PERIODS_PER_HORIZON = 4
HORIZONS_PER_BACKLOG_PERIOD = 1024


@dataclass(frozen=True)
class Periods:
    """Consecutive event-time periods, each with a lookback of ``reach``."""

    length: timedelta
    reach: timedelta

    @classmethod
    def of(cls, options: StreamOptions, lookback: timedelta) -> "Periods":
        """Create periods sized for the job's options, with a minimum length of one second."""
        if options.delay == FOREVER:
            return cls(max(lookback * HORIZONS_PER_BACKLOG_PERIOD, SECOND), lookback)
        return cls(max(lookback // LIVE_PERIODS_PER_HORIZON, SECOND), lookback)

    def window(self) -> Column:
        """Return a sliding ``window`` that ends with each period and includes its lookback."""
        duration = self.reach + self.length
        offset = -self.reach % self.length
        return F.window(
            EVENT_TIME, *map(interval_text, (duration, self.length, offset))
        )

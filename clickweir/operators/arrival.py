"""Reconstruct, from archived events, the watermark a streaming job had when each event arrived.

Events arrive in ``seq`` order. An event's watermark is the maximum event time of all earlier
arrivals, minus a delay. The first event has no watermark.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.time import add_duration, window_end, window_start
from clickweir.operators.timeline import Max, Min, Timeline
from clickweir.storage import materialize


def with_arrival_watermark(
    events: DataFrame, delay: timedelta, feeds: Sequence[str] = ()
) -> DataFrame:
    """Add ``watermark`` to every event, tracked per feed as identified by the ``feeds`` columns."""
    timeline = Timeline.of(materialize(events), feeds, ["seq"])
    return timeline.before(watermark=Max(add_duration("ts", -delay))).rows


def with_max_event_time(batch: DataFrame, initial_micros: int | None) -> DataFrame:
    """Add ``clock`` to a stored batch: the running max ``ts``, seeded with ``initial_micros``."""
    timeline = Timeline.of(batch, [], ["seq"]).before(clock=Max(F.col("ts")))
    initial_ts = F.timestamp_micros(F.lit(initial_micros).cast("long"))
    return timeline.rows.withColumn("clock", F.greatest("clock", "ts", initial_ts))


class ArrivalWatermark:
    """A feed's watermark, stored as the first arrival of each distinct timestamp.

    There are far fewer timestamps than events, and they determine lateness without sorting events.
    """

    def __init__(self, feed: DataFrame, delay: timedelta):
        self._delay = delay
        self._ticks = materialize(feed.groupBy("ts").agg(F.min("seq").alias("seq")))

    def with_lateness(self, events: DataFrame) -> DataFrame:
        """Add the hourly ``window_end`` and a ``late`` flag for arrivals after the window closed."""
        event_windows = self._ticks.select(
            window_end("ts").alias("window_end"), F.lit(None).alias("seq")
        )
        closed_windows = self._ticks.select(
            window_start(add_duration("ts", -self._delay)), "seq"
        )
        windows = (
            event_windows.union(closed_windows)
            .groupBy("window_end")
            .agg(F.min("seq").alias("seq"))
        )
        # There is only one row per calendar hour, too few to be worth partitioning.
        windows = (
            Timeline.unsplit(windows, [], ["window_end"])
            .after(later=Min(F.col("seq")))
            .rows
        )
        closing_seqs = materialize(
            windows.selectExpr("window_end", "least(seq, later) as closed_by")
        )
        return (
            events.withColumn("window_end", window_end("ts"))
            .join(closing_seqs, "window_end")
            .selectExpr(
                *events.columns, "window_end", "(seq > closed_by) is true as late"
            )
        )

    def late_among(self, events: DataFrame) -> DataFrame:
        """Return the events late for their hourly window, with ``window_end`` and ``watermark``."""
        late_events = self.with_lateness(events).filter("late")
        combined = late_events.unionByName(self._ticks, allowMissingColumns=True)
        return with_arrival_watermark(combined, self._delay).filter("late").drop("late")

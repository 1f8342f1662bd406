"""Streaming sliding windows that avoid replicating each event into all of its windows.

Each batch counts its events per pane and appends the counts to a state table, where they expire
with their last window. When windows close, the operators in ``operators.windows`` sum their panes.
A late event is still counted in any of its windows that remain open.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.time import micros
from clickweir.operators.ranking import sliding_top_n, top_n_per_window
from clickweir.operators.windows import (
    SPAN_COLUMNS,
    SlidingWindow,
    clip_spans,
    build_count_spans,
    sum_spans,
)
from clickweir.sinks.parts import VersionedTable
from clickweir.storage import materialize
from clickweir.streaming.end_mark import END_MARKER_THRESHOLD_MICROS, drop_end_marker
from clickweir.streaming.job import StreamJob


@dataclass(frozen=True)
class TriggeredWindows:
    """The complete ``spans`` of the windows that a batch closes or updates with late events."""

    batch_id: int
    spans: DataFrame
    keys: Sequence[str]
    window: SlidingWindow
    are_few: bool

    def counts(self) -> DataFrame:
        """Return the counts as ``window_start``, ``window_end``, the key columns and ``cnt``."""
        return sum_spans(self.spans, self.keys, self.window)

    def top(self, n: int) -> DataFrame:
        """Return the top ``n`` keys per window. Pruning keys is not worth the cost for a few windows."""
        (key,) = self.keys
        if self.are_few:
            return top_n_per_window(self.counts(), key, n)
        return sliding_top_n(self.spans, key, self.window, n)


@dataclass(frozen=True)
class OpenWindows:
    """Pane state for windows that are open or still within the allowed lateness."""

    panes: VersionedTable
    keys: Sequence[str]
    window: SlidingWindow
    lateness: timedelta = timedelta(0)

    def first_correctable(self, now: int) -> int:
        """Return the index of the first window still accepting events at ``now`` (epoch microseconds)."""
        return self.window.last_ended_by(now - micros(self.lateness)) + 1

    def advance(
        self, spans: DataFrame, max_ts: int, now: int, batch_id: int
    ) -> TriggeredWindows | None:
        """Append a batch's spans, with event times up to ``max_ts``, and advance to ``now``.

        Triggers the newly closed windows, plus previously closed ones starting from the first that
        the batch updates. The stored panes are only read if a window is triggered.
        """
        spans = spans.select(*self.keys, *SPAN_COLUMNS, "cnt")
        state = self.panes.contents(before=batch_id)
        last_due = self.window.last_ended_by(now)
        expires_at = min(
            max_ts + micros(self.window.size + self.lateness),
            END_MARKER_THRESHOLD_MICROS,
        )
        self.panes.append(
            batch_id, spans, now, expires_at, lambda df, _: self._summed(df)
        )
        if not state:
            due_spans = clip_spans(spans, last=last_due)
            return TriggeredWindows(
                batch_id, due_spans, self.keys, self.window, are_few=False
            )
        if (first_due := self._first_due(spans, state.as_of)) > last_due:
            return None
        due_spans = clip_spans(
            spans.unionByName(state.rows(spans.schema)), first_due, last_due
        )
        if has_few_windows := last_due - first_due < self.window.overlap:
            due_spans = self._summed(due_spans)
        return TriggeredWindows(
            batch_id, due_spans, self.keys, self.window, has_few_windows
        )

    def _summed(self, spans: DataFrame) -> DataFrame:
        return spans.groupBy(*self.keys, *SPAN_COLUMNS).agg(F.sum("cnt").alias("cnt"))

    def _first_due(self, spans: DataFrame, previous_watermark: int) -> int:
        first_open = self.window.last_ended_by(previous_watermark) + 1
        if self.first_correctable(previous_watermark) == first_open:
            return first_open
        corrections = clip_spans(
            spans, self.first_correctable(previous_watermark), first_open
        )
        first_corrected = corrections.agg(F.min("first_window")).first()[0]
        return first_open if first_corrected is None else first_corrected


def on_closed_windows(
    job: StreamJob,
    events: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    handler: Callable[[TriggeredWindows], None],
    allowed_lateness: timedelta = timedelta(0),
) -> None:
    """Count events per key and call ``handler`` with the windows as they close.

    For ``allowed_lateness`` after it closes, a window is re-emitted whenever late events may change
    it. Events that arrive too late for all of their windows are counted in the ``late`` output.
    """
    open_windows = OpenWindows(job.carried("panes"), keys, window, allowed_lateness)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        count_spans = build_count_spans(
            batch_df, keys, window, cnt=F.count("*"), ts=F.max("ts")
        )
        spans = materialize(count_spans, job.spark)
        state = open_windows.panes.contents(batch_id)
        is_late = F.col("last_window") < (
            state and open_windows.first_correctable(state.as_of)
        )
        max_ts, has_late_events = spans.agg(
            F.unix_micros(F.max("ts")), F.bool_or(is_late)
        ).first()
        if max_ts is None:
            return
        if has_late_events:
            job.emit_late(spans.filter(is_late).drop(*SPAN_COLUMNS), batch_id)
        watermark = max_ts - micros(job.options.delay)
        watermark = max(watermark, state.as_of) if state else watermark
        if triggered := open_windows.advance(
            drop_end_marker(spans, "ts"), max_ts, watermark, batch_id
        ):
            handler(triggered)

    job.for_each_batch(
        "panes", job.with_end_mark(events.select(*keys, "ts")), process_batch
    )

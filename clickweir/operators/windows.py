"""Counts and sums over tumbling and sliding event-time windows.

Windows are epoch-aligned, start-inclusive and end-exclusive. Empty windows produce no rows.

Spark's built-in sliding ``window`` duplicates every event into each of its windows: 720 times for a
one-hour window with a five-second slide. This module first pre-aggregates events into *spans*, rows
whose values apply to the windows numbered ``first_window`` to ``last_window``. A running sum over
the span boundaries then gives every window's total, at a cost independent of the overlap.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.time import HOUR, MICROSECOND, floor_div, interval_text, micros
from clickweir.operators.skew import get_parallelism

SPAN_COLUMNS = ("first_window", "last_window")

# Larger blocks split fewer spans; smaller blocks distribute a key across more tasks.
_OVERLAPS_PER_BLOCK = 8


@dataclass(frozen=True)
class SlidingWindow:
    """Windows of ``size``, numbered so that window ``n`` starts ``n`` slides after the epoch."""

    size: timedelta
    slide: timedelta

    def __post_init__(self):
        if self.size <= timedelta(0) or self.slide <= timedelta(0):
            raise ValueError("a window's size and slide must be positive")

    @property
    def overlap(self) -> int:
        """The maximum number of windows that one event can belong to."""
        return -(-self.size // self.slide)

    @property
    def pane(self) -> timedelta:
        """The size of the largest tumbling window that never crosses a sliding window boundary."""
        return math.gcd(micros(self.size), micros(self.slide)) * MICROSECOND

    def first_ending_after(self, ts: Column | str) -> Column:
        """Return the index of the first window that is still open at ``ts``."""
        return floor_div(
            F.unix_micros(ts) - micros(self.size - self.slide), micros(self.slide)
        )

    def last_ended_by(self, epoch_micros: int) -> int:
        """Return the index of the last window that ends at or before ``epoch_micros``."""
        return (epoch_micros - micros(self.size)) // micros(self.slide)

    def span(self, ts: Column | str = "ts") -> list[Column]:
        """Return ``first_window`` and ``last_window`` columns for the windows containing ``ts``."""
        last = floor_div(F.unix_micros(ts), micros(self.slide))
        return [
            self.first_ending_after(ts).alias("first_window"),
            last.alias("last_window"),
        ]

    def bounds(self, index_col: str = "window_no") -> list[Column]:
        """Return the ``window_start`` and ``window_end`` columns for a window index."""
        start = F.col(index_col) * micros(self.slide)
        return [
            F.timestamp_micros(start).alias("window_start"),
            F.timestamp_micros(start + micros(self.size)).alias("window_end"),
        ]


def tumbling_aggregate(
    events: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, Column],
    size: timedelta = HOUR,
    time: str = "ts",
) -> DataFrame:
    """Compute named aggregates per tumbling window and key on a table or watermarked stream."""
    return (
        events.groupBy(F.window(time, interval_text(size)), *keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .select("window_start", "window_end", *keys, *aggregates)
    )


def window_sum(
    events: DataFrame,
    keys: Sequence[str],
    value: str,
    size: timedelta = HOUR,
    time: str = "ts",
) -> DataFrame:
    """Compute ``cnt`` and ``<value>_sum`` per tumbling window and key."""
    aggregates = {"cnt": F.count("*"), f"{value}_sum": F.sum(value)}
    return tumbling_aggregate(events, keys, aggregates, size, time)


def window_count(
    events: DataFrame, keys: Sequence[str], window: SlidingWindow
) -> DataFrame:
    """Return ``window_start``, ``window_end``, the keys and ``cnt`` per sliding window and key."""
    return sum_spans(build_count_spans(events, keys, window), keys, window)


def build_count_spans(
    events: DataFrame, keys: Sequence[str], window: SlidingWindow, **counts: Column
) -> DataFrame:
    """Build one span per key and pane with the named aggregates (default: event count ``cnt``)."""
    counts = counts or {"cnt": F.count("*")}
    return (
        events.filter("ts is not null")
        .groupBy(*keys, *window.span())
        .agg(*(expr.alias(name) for name, expr in counts.items()))
    )


def clip_spans(
    spans: DataFrame,
    first: Column | int | None = None,
    last: Column | int | None = None,
) -> DataFrame:
    """Clip spans to the windows ``first`` through ``last``. A null bound means unbounded."""
    clipped_bounds = {
        "first_window": F.greatest("first_window", F.lit(first)),
        "last_window": F.least("last_window", F.lit(last)),
    }
    return spans.withColumns(clipped_bounds).filter("first_window <= last_window")


def sum_spans(
    spans: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    counts: Sequence[str] = ("cnt",),
) -> DataFrame:
    """Sum ``counts`` per window and key, keeping only rows with a positive total."""
    blocks = split_into_blocks(spans, _OVERLAPS_PER_BLOCK * window.overlap)
    return sum_blocks(blocks, keys, window, counts)


def sum_spans_at_windows(
    spans: DataFrame, targets: DataFrame, keys: Sequence[str], window: SlidingWindow
) -> DataFrame:
    """Return the total ``cnt``, possibly 0, for each key and ``window_no`` in ``targets``."""
    block_size = _OVERLAPS_PER_BLOCK * window.overlap
    block = floor_div(F.col("window_no"), block_size)
    probes = targets.withColumns(
        {"block": block, "since": F.col("window_no"), "cnt": F.lit(0)}
    )
    running_spec = Window.partitionBy(*keys, "block").orderBy("since")
    return (
        _spans_to_deltas(split_into_blocks(spans, block_size), keys, ["cnt"])
        .unionByName(probes, allowMissingColumns=True)
        .select(*keys, "window_no", F.sum("cnt").over(running_spec).alias("cnt"))
        .filter("window_no is not null")
    )


def split_into_blocks(spans: DataFrame, block_size: int) -> DataFrame:
    """Split spans so that each fits in one ``block`` of ``block_size`` consecutive windows."""
    blocks = F.sequence(
        *(floor_div(F.col(bound), block_size) for bound in SPAN_COLUMNS)
    )
    start = F.col("block") * block_size
    return clip_spans(
        spans.withColumn("block", F.explode(blocks)), start, start + (block_size - 1)
    )


def sum_blocks(
    spans: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    counts: Sequence[str] = ("cnt",),
) -> DataFrame:
    """Compute ``sum_spans`` for spans that are already split into blocks.

    A task sorts one key and block at a time. The rows to sort are bounded by the number of panes
    in a block, regardless of key skew.
    """
    block_spec = Window.partitionBy(*keys, "block").orderBy("since")
    running_spec = block_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A few deltas can explode into many windows, so their size must not set the partition count.
    deltas = _spans_to_deltas(spans, keys, counts).repartition(
        get_parallelism(spans.sparkSession), *keys, "block"
    )
    running_totals = deltas.select(
        *keys,
        "since",
        F.lead("since").over(block_spec).alias("until"),
        *(F.sum(name).over(running_spec).alias(name) for name in counts),
    )
    return (
        running_totals.filter(f"since < until and {' + '.join(counts)} > 0")
        .withColumn("window_no", F.expr("explode(sequence(since, until - 1))"))
        .select(*window.bounds(), *keys, *counts)
    )


def _spans_to_deltas(
    spans: DataFrame, keys: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Emit two deltas per span: add its counts at its first window, subtract after its last."""
    start_cols = ", ".join(f"{name} as {name}" for name in counts)
    end_cols = ", ".join(f"-{name} as {name}" for name in counts)
    structs = f"struct(first_window as since, {start_cols}), struct(last_window + 1 as since, {end_cols})"
    return spans.selectExpr(*keys, "block", f"inline(array({structs}))")


def trailing_count(
    events: DataFrame, keys: Sequence[str], period: timedelta
) -> DataFrame:
    """Count events per key at each distinct ``ts`` (``cnt``) and in its trailing period (``load``).

    Each key is partitioned into time blocks. Timestamps near the end of a block are replicated to
    the next one, so that every block can be summed independently.
    """
    lookback = micros(period) - 1
    block_micros = 32 * micros(period)
    ts_micros = F.unix_micros("ts")
    primary_block = floor_div(ts_micros, block_micros)
    blocks = F.sequence(primary_block, floor_div(ts_micros + lookback, block_micros))
    trailing_spec = (
        Window.partitionBy(*keys, "block").orderBy(ts_micros).rangeBetween(-lookback, 0)
    )
    return (
        events.groupBy(*keys, "ts")
        .agg(F.count("*").alias("cnt"))
        .withColumn("block", F.explode(blocks))
        .withColumn("load", F.sum("cnt").over(trailing_spec))
        .filter(F.col("block") == primary_block)
        .drop("block")
    )

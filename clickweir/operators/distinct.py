"""Exact, running and hashed-bitmap distinct counts per window. Null ids are ignored."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.bitmap import Bitmap, bits_set, word_index, bitmap_word_agg
from clickweir.functions.nulls import known
from clickweir.functions.time import HOUR, interval_text, window_end
from clickweir.operators.timeline import EVENT_ORDER, Timeline, Sum
from clickweir.operators.windows import (
    SPAN_COLUMNS,
    SlidingWindow,
    build_count_spans,
    sum_spans,
)
from clickweir.storage import materialize


def window_distinct(
    events: DataFrame, id_column: str, size: timedelta = HOUR, time: str = "ts"
) -> DataFrame:
    """Count distinct ``ids`` per tumbling ``window_end`` in a batch or a watermarked stream.

    Events are first grouped by window and id, then counted. This two-stage aggregation is
    supported on streams and distributes a window's ids across the cluster.
    """
    window_ids = events.groupBy(F.window(time, interval_text(size)), id_column).count()
    distinct_counts = window_ids.groupBy("window").agg(F.count(id_column).alias("ids"))
    return distinct_counts.selectExpr("window.end as window_end", "ids")


def sliding_distinct(
    events: DataFrame, keys: Sequence[str], id_column: str, window: SlidingWindow
) -> DataFrame:
    """Return the event count ``cnt`` and exact distinct count ``ids`` per sliding window and key.

    Each pane of an id adds 1 only to the windows that the id's previous pane does not cover.
    This turns the distinct count into a sum and avoids exploding ids into their windows.
    """
    id_window = Window.partitionBy(*keys, id_column).orderBy(*SPAN_COLUMNS)
    first_new_window = F.greatest(
        "first_window", F.lag("last_window").over(id_window) + 1
    )
    panes = (
        build_count_spans(events, [*keys, id_column], window)
        .withColumn("first_new", first_new_window)
        .groupBy(*keys, *SPAN_COLUMNS, "first_new")
        .agg(F.sum("cnt").alias("cnt"), F.count(id_column).alias("ids"))
    )
    spans = panes.selectExpr(
        *keys,
        "last_window",
        "stack(2, first_window, cnt, 0L, first_new, 0L, ids) as (first_window, cnt, ids)",
    )
    return sum_spans(spans, keys, window, ["cnt", "ids"])


def running_distinct(
    events: DataFrame,
    id_column: str,
    size: timedelta = HOUR,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Return ``seq``, ``ts``, ``window_end`` and the window's running distinct ``ids`` per event.

    ``order`` defaults to event time; pass only ``seq`` for arrival order.
    """
    windowed = events.select(
        "seq", "ts", window_end("ts", size).alias("window_end"), id_column
    )
    first_seen = (
        windowed.filter(known(id_column))
        .groupBy("window_end", id_column)
        .agg(F.min(F.struct(*order)).alias("first"))
        .selectExpr("window_end", "first.*", "false as is_event")
    )
    # To avoid a join, an id's first occurrence is a marker row that sorts just before its event.
    event_rows = windowed.drop(id_column).withColumn("is_event", F.lit(True))
    combined = materialize(event_rows.unionByName(first_seen, allowMissingColumns=True))
    timeline = Timeline.of(combined, ["window_end"], [*order, "is_event"])
    return (
        timeline.before(ids=Sum(~F.col("is_event")))
        .rows.filter("is_event")
        .drop("is_event")
    )


def window_bitmaps(
    events: DataFrame,
    id_column: str,
    bitmap: Bitmap,
    size: timedelta = HOUR,
    time: str = "ts",
) -> DataFrame:
    """Build tumbling-window bitmaps as ``window_end``, ``word_no``, ``word``. Supports streams."""
    bit = F.col("bit")
    return (
        events.filter(known(id_column))
        .withColumn("bit", bitmap.bit(id_column))
        .groupBy(F.window(time, interval_text(size)), word_index(bit).alias("word_no"))
        .agg(bitmap_word_agg(bit).alias("word"))
        .selectExpr("window.end as window_end", "word_no", "word")
    )


def merge_bitmaps(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's bitmaps with a bitwise OR. Duplicate bitmaps do not affect the result."""
    return words.groupBy(*keys, "word_no").agg(F.bit_or("word").alias("word"))


def count_bits(words: DataFrame, keys: Sequence[str], output_column: str) -> DataFrame:
    """Count the set bits per group as ``output_column``. Expects one bitmap per group."""
    return words.groupBy(*keys).agg(bits_set("word").alias(output_column))

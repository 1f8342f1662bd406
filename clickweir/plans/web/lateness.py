"""Simulate how late requests affect URL counts when processed one at a time in arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.time import add_duration
from clickweir.operators.arrival import with_arrival_watermark
from clickweir.operators.ranking import sliding_top_n
from clickweir.operators.timeline import Timeline, Sum
from clickweir.operators.windows import (
    SPAN_COLUMNS,
    SlidingWindow,
    clip_spans,
    sum_spans_at_windows,
)
from clickweir.plans.web.hot import ALLOWED_LATENESS, LAST_TEN_MINUTES
from clickweir.sources.lines import WEB_LOG
from clickweir.storage import materialize
from clickweir.streaming.options import LIVE


def compute_accepted_spans(
    requests: DataFrame, window: SlidingWindow, max_delay: timedelta
) -> DataFrame:
    """Count requests per URL and window span, excluding windows they arrive too late for.

    A window accepts requests until one arrives with an event time ``max_delay`` past its end.
    """
    watermarked = with_arrival_watermark(requests.select("seq", "ts", "url"), max_delay)
    return _count_in_open_windows(watermarked.select("*", *window.span()), window)


def hot_urls_live_watermark(
    spark: SparkSession,
    data_dir: str,
    window: SlidingWindow = LAST_TEN_MINUTES,
    top: int = 3,
    delay: timedelta = LIVE.delay,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute a live run's final URL rankings, dropping requests beyond the allowed lateness."""
    spans = compute_accepted_spans(
        WEB_LOG.read(spark, data_dir), window, delay + lateness
    )
    return sliding_top_n(materialize(spans), "url", window, top)


def compute_corrected_counts(
    requests: DataFrame, window: SlidingWindow, delay: timedelta, lateness: timedelta
) -> DataFrame:
    """Return the URL's updated ``cnt`` per late request and closed window that still accepts it.

    The watermark is monotonic, so this is the count at window close plus the late requests
    received since. Counts are only computed for windows with corrections.
    """
    watermarked = with_arrival_watermark(requests.select("seq", "ts", "url"), delay)
    watermarked = materialize(
        watermarked.select("seq", "url", "watermark", *window.span())
    )
    correctable = clip_spans(
        watermarked.filter("watermark is not null"),
        first=window.first_ending_after(add_duration("watermark", -lateness)),
        last=window.first_ending_after("watermark") - 1,
    )
    corrections = correctable.selectExpr(
        "url",
        "explode(sequence(first_window, last_window)) as window_no",
        "1L as cnt",
        "seq",
    )
    affected_keys = corrections.select("url", "window_no").distinct()
    counts_at_close = sum_spans_at_windows(
        _count_in_open_windows(watermarked, window), affected_keys, ["url"], window
    )
    # The count at window close has a null seq, so it sorts first.
    history = materialize(
        corrections.unionByName(counts_at_close, allowMissingColumns=True)
    )
    running_counts = Timeline.of(history, ["url", "window_no"], ["seq"]).before(
        was=Sum(F.col("cnt"))
    )
    _, window_end = window.bounds()
    return running_counts.rows.filter("seq is not null").select(
        "seq", window_end, "url", F.expr("was + 1 as cnt")
    )


def url_count_corrections(
    spark: SparkSession,
    data_dir: str,
    window: SlidingWindow = LAST_TEN_MINUTES,
    delay: timedelta = LIVE.delay,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return the URL count corrections caused by late requests in the archived web log."""
    return compute_corrected_counts(
        WEB_LOG.read(spark, data_dir), window, delay, lateness
    )


def _count_in_open_windows(watermarked: DataFrame, window: SlidingWindow) -> DataFrame:
    on_time_spans = clip_spans(
        watermarked, first=window.first_ending_after("watermark")
    )
    return on_time_spans.groupBy("url", *SPAN_COLUMNS).agg(F.count("*").alias("cnt"))

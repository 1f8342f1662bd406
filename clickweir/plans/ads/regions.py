"""Regional counts of clicks that pass the quota: per sliding hour, and daily down to city level."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.time import DAY, HOUR, SECOND, window_day
from clickweir.operators.quota import PASS
from clickweir.operators.windows import (
    SPAN_COLUMNS,
    SlidingWindow,
    clip_spans,
    build_count_spans,
    sum_spans,
)
from clickweir.plans.ads.quota import (
    DAILY_LIMIT,
    build_click_quota,
    get_blacklist_warnings,
)
from clickweir.plans.wording import DAILY_LIMIT_EXCEEDED
from clickweir.sinks.days import ALL_DAYS, DayRange, overwrite_day_partitions
from clickweir.sources.streams import Source
from clickweir.sources.tables import AD_CLICK_EVENTS
from clickweir.storage import new_temp_path
from clickweir.streaming.archive import replay, process_backlog
from clickweir.streaming.job import StreamJob
from clickweir.streaming.options import LIVE, StreamOptions
from clickweir.streaming.quota import QuotaBatch, on_admitted
from clickweir.streaming.sliding import OpenWindows

LAST_HOUR_WINDOW = SlidingWindow(HOUR, 5 * SECOND)

_PASSED_CONDITION = f"status = '{PASS}'"


def stream_ad_clicks_by_province(
    spark: SparkSession,
    source: Source,
    output: str,
    limit: int = DAILY_LIMIT,
    window: SlidingWindow = LAST_HOUR_WINDOW,
    message: str = DAILY_LIMIT_EXCEEDED,
    options: StreamOptions = LIVE,
    by_arrival: bool = False,
) -> DataFrame:
    """Append passed clicks per closed window and province to ``count``, and warnings to ``black``.

    A late click consumes quota and counts toward its windows that are still open; if none are, it
    goes to ``late``. ``by_arrival`` skips the watermark delay: clicks consume quota in arrival
    order, and each click closes the windows that end at or before its timestamp.
    """
    job = StreamJob("ad_clicks_by_province", spark, source, output, options)
    open_windows = OpenWindows(job.carried("panes"), ["province"], window)
    first_open, (_, last_window) = window.first_ending_after("clock"), window.span()

    def write_batch(batch: QuotaBatch) -> None:
        job.emit(
            "black",
            get_blacklist_warnings(batch.admitted, limit, message),
            batch.batch_id,
        )
        if not (
            late_clicks := batch.arrived.filter(last_window < first_open)
        ).isEmpty():
            job.emit_late(late_clicks, batch.batch_id)
        passed = clip_spans(
            batch.admitted.filter(_PASSED_CONDITION).select("*", *window.span()),
            first_open,
        )
        spans = passed.groupBy("province", *SPAN_COLUMNS).agg(F.count("*").alias("cnt"))
        if closed_windows := open_windows.advance(
            spans, batch.now, batch.now, batch.batch_id
        ):
            job.emit(
                "count", closed_windows.counts().drop("window_start"), batch.batch_id
            )

    clicks = job.read(AD_CLICK_EVENTS)
    on_admitted(
        job, clicks, build_click_quota(limit), write_batch, window.size, by_arrival
    )
    job.run()
    return job.result("count", "window_end timestamp, province string, cnt bigint")


def ad_clicks_by_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored clicks and count the passed clicks per sliding window and province."""
    return process_backlog(
        stream_ad_clicks_by_province, spark, AD_CLICK_EVENTS, data_dir
    )


def ad_clicks_live_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding window counts per province, processing each stored click on arrival."""
    job = partial(stream_ad_clicks_by_province, by_arrival=True)
    return replay(job, spark, AD_CLICK_EVENTS, data_dir, LIVE)


def count_clicks_by_province(
    clicks: DataFrame,
    limit: int = DAILY_LIMIT,
    window: SlidingWindow = LAST_HOUR_WINDOW,
) -> DataFrame:
    """Count passed (``cnt``) and ``blocked`` clicks per sliding window and province.

    Blocked clicks are derived as total minus passed, so a click flood is counted but never sorted.
    """
    quota = build_click_quota(limit)
    all_clicks = quota.countable(clicks).selectExpr(
        "province", "ts", "0 as cnt", "1 as blocked"
    )
    passed = (
        quota.admit(clicks)
        .filter(_PASSED_CONDITION)
        .selectExpr("province", "ts", "1", "-1")
    )
    counts = {"cnt": F.sum("cnt"), "blocked": F.sum("blocked")}
    spans = build_count_spans(all_clicks.union(passed), ["province"], window, **counts)
    return sum_spans(spans, ["province"], window, list(counts)).drop("window_start")


def ad_clicks_by_province_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: DayRange = ALL_DAYS,
    limit: int = DAILY_LIMIT,
    window: SlidingWindow = LAST_HOUR_WINDOW,
) -> DataFrame:
    """Backfill passed and blocked click counts per province for the windows ending in ``days``."""
    # Look back an extra day: the quota status of a window's first click depends on its whole day.
    clicks = days.events(
        AD_CLICK_EVENTS.read(spark, data_dir), before=window.size + DAY
    )
    output = output or new_temp_path(spark, "province_clicks")
    counts = count_clicks_by_province(clicks, limit, window)
    return overwrite_day_partitions(
        counts, output, window_day(), clicks, days, window.size
    )


def rollup_clicks_by_region(clicks: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Count daily passed clicks and their distinct users at city, province and total level."""
    group_cols = ["day", "province", "city"]
    level_sql = (
        "case grouping_id() when 0 then 'city' when 1 then 'province' else 'total' end"
    )
    return (
        build_click_quota(limit)
        .admit(clicks)
        .filter(_PASSED_CONDITION)
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            F.expr(level_sql).alias("level"),
            F.count("*").alias("cnt"),
            F.count_distinct("user_id").alias("users"),
        )
        .select("day", "level", "province", "city", "cnt", "users")
    )


def ad_click_geo_rollup(
    spark: SparkSession, data_dir: str, limit: int = DAILY_LIMIT
) -> DataFrame:
    """Roll up the stored clicks that pass the quota per day: by city, by province and in total."""
    return rollup_clicks_by_region(AD_CLICK_EVENTS.read(spark, data_dir), limit)

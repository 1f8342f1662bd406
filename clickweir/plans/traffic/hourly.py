"""Combined hourly traffic metrics for the streaming dashboard and batch backfills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.bitmap import Bitmap, bits_set, word_index, bitmap_word_agg
from clickweir.functions.time import window_day
from clickweir.operators.ranking import top_n_per_window
from clickweir.operators.windows import tumbling_aggregate
from clickweir.plans.clickstream import page_views
from clickweir.plans.traffic.bitmaps import VISITOR_BITMAP
from clickweir.sinks.days import ALL_DAYS, DayRange, overwrite_day_partitions
from clickweir.sources.lines import CLICKSTREAM
from clickweir.sources.streams import Source
from clickweir.sources.tables import BEHAVIOR_EVENTS
from clickweir.storage import materialize, new_temp_path
from clickweir.streaming.archive import process_backlog
from clickweir.streaming.end_mark import drop_end_marker
from clickweir.streaming.job import EVENT_TIME, StreamJob
from clickweir.streaming.options import LIVE, StreamOptions

DASHBOARD_SCHEMA = (
    "window_end timestamp, pv bigint, uv bigint, bitmap_uv bigint, "
    "top_item_id bigint, top_item_cnt bigint"
)


def compute_traffic_metrics(
    views_per_user: DataFrame, bitmap: Bitmap = VISITOR_BITMAP
) -> DataFrame:
    """Compute ``pv``, ``uv`` and ``bitmap_uv`` per window.

    Expects one row with a view count ``cnt`` per ``window_end`` and ``user_id``.
    """
    bit = F.col("bit")
    return (
        views_per_user.withColumn("bit", bitmap.bit("user_id"))
        .groupBy("window_end", word_index(bit))
        .agg(
            F.sum("cnt").alias("pv"),
            F.count("user_id").alias("uv"),
            bitmap_word_agg(bit).alias("word"),
        )
        .groupBy("window_end")
        .agg(
            F.sum("pv").alias("pv"),
            F.sum("uv").alias("uv"),
            F.zeroifnull(bits_set("word")).alias("bitmap_uv"),
        )
    )


def hourly_traffic_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: DayRange = ALL_DAYS,
    bitmap: Bitmap = VISITOR_BITMAP,
) -> DataFrame:
    """Backfill hourly page views and exact and bitmap visitor counts for the given date range."""
    events = days.events(BEHAVIOR_EVENTS.read(spark, data_dir))
    views_per_user = tumbling_aggregate(
        page_views(events), ["user_id"], {"cnt": F.count("*")}
    )
    output = output or new_temp_path(spark, "traffic")
    return overwrite_day_partitions(
        compute_traffic_metrics(views_per_user, bitmap),
        output,
        window_day(),
        events,
        days,
    )


def stream_dashboard(
    spark: SparkSession,
    source: Source,
    output: str,
    bitmap: Bitmap = VISITOR_BITMAP,
    options: StreamOptions = LIVE,
) -> DataFrame:
    """Append each closed hour's views, visitors and top item to ``dashboard``.

    All metrics share a single consumer of the source.
    """
    job = StreamJob("dashboard", spark, source, output, options)
    views = page_views(job.read_lines(CLICKSTREAM, single_consumer=True))
    # Stack each view into a user row and an item row so that one aggregation covers all metrics.
    stacked_views = views.selectExpr(
        "ts", "stack(2, user_id, null, null, item_id) as (user_id, item_id)"
    )
    counts = tumbling_aggregate(
        job.watermarked(stacked_views),
        ["user_id", "item_id"],
        {"cnt": F.count("*")},
        time=EVENT_TIME,
    )

    def emit_metrics(batch_df: DataFrame, batch_id: int) -> None:
        closed_windows = materialize(drop_end_marker(batch_df), spark)
        if closed_windows.isEmpty():
            return
        traffic = compute_traffic_metrics(
            closed_windows.filter("user_id is not null"), bitmap
        )
        top_items = top_n_per_window(
            closed_windows.filter("item_id is not null"), "item_id", 1
        ).selectExpr("window_end", "item_id as top_item_id", "cnt as top_item_cnt")
        job.emit("dashboard", traffic.join(top_items, "window_end"), batch_id)

    job.for_each_batch("dashboard", counts, emit_metrics)
    job.run()
    return job.result("dashboard", DASHBOARD_SCHEMA)


def clickstream_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly dashboard metrics from the archived clickstream topic."""
    return process_backlog(stream_dashboard, spark, CLICKSTREAM.table, data_dir)

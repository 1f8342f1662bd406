"""Maintain a keyed table of hourly view counts per item, including arbitrarily late events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.time import HOUR
from clickweir.operators.windows import tumbling_aggregate
from clickweir.plans.clickstream import page_views
from clickweir.sinks.keyed import KeyedTableSpec
from clickweir.sources.lines import CLICKSTREAM
from clickweir.sources.streams import Source
from clickweir.streaming.archive import replay
from clickweir.streaming.job import StreamJob
from clickweir.streaming.options import LIVE, StreamOptions

ITEM_COUNTS = KeyedTableSpec(
    "counts",
    "window_end timestamp, item_id bigint, cnt bigint",
    keys=("window_end", "item_id"),
    combine={"cnt": "sum"},
)


def stream_item_counts(
    spark: SparkSession,
    source: Source,
    output: str,
    size: timedelta = HOUR,
    options: StreamOptions = LIVE,
) -> DataFrame:
    """Add each micro-batch's views to the stored counts per item and window.

    The table is the only state, so no watermark is needed and late events are never dropped.
    """
    job = StreamJob("item_counts", spark, source, output, options)
    table = ITEM_COUNTS.open(spark, output)

    def upsert_counts(views: DataFrame, batch_id: int) -> None:
        batch_counts = tumbling_aggregate(
            views, ["item_id"], {"cnt": F.count("*")}, size
        )
        table.upsert(batch_counts, batch_id)
        job.show("added", batch_counts)

    views = page_views(job.read_lines(CLICKSTREAM))
    job.for_each_batch("counts", views.select("item_id", "ts"), upsert_counts)
    job.run()
    return table.read()


def item_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the clickstream topic in batches and return the hourly view counts per item."""
    return replay(stream_item_counts, spark, CLICKSTREAM.table, data_dir)

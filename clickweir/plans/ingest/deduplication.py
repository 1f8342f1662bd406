"""Streaming deduplication of redelivered clickstream events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.sinks.keyed import KeyedTableSpec
from clickweir.sources.lines import CLICKSTREAM
from clickweir.sources.streams import Source
from clickweir.storage import materialize
from clickweir.streaming.archive import process_backlog
from clickweir.streaming.end_mark import drop_end_marker
from clickweir.streaming.job import StreamJob
from clickweir.streaming.options import LIVE, StreamOptions
from clickweir.streaming.repeats import deduplicate_per_window

EVENT_COUNTS_LAYOUT = KeyedTableSpec(
    "counts",
    "window_end timestamp, behavior string, cnt bigint",
    keys=("window_end", "behavior"),
    combine={"cnt": "sum"},
)


def stream_deduplicated_events(
    spark: SparkSession, source: Source, output: str, options: StreamOptions = LIVE
) -> DataFrame:
    """Write deduplicated events to ``clean`` and upsert ``counts`` per hour and behavior.

    An event stays in state until its hourly window closes. After that, all events for that hour
    are treated as late.
    """
    job = StreamJob("deduplicated_events", spark, source, output, options)
    counts_table = EVENT_COUNTS_LAYOUT.open(spark, output)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = materialize(drop_end_marker(batch), spark)
        job.emit("clean", new_events.select(*CLICKSTREAM.columns), batch_id)
        counts_table.upsert(
            new_events.groupBy(*EVENT_COUNTS_LAYOUT.keys).agg(
                F.count("*").alias("cnt")
            ),
            batch_id,
        )

    events = job.watermarked(job.read_lines(CLICKSTREAM))
    job.for_each_batch(
        "distinct",
        deduplicate_per_window(events, CLICKSTREAM.columns),
        write_batch,
        "update",
    )
    job.run()
    return counts_table.read()


def deduplicated_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events per hour and behavior in the archived clickstream topic."""
    return process_backlog(
        stream_deduplicated_events, spark, CLICKSTREAM.table, data_dir
    )

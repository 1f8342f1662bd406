"""Common streaming job components: sources, quarantine, watermarks, sinks and checkpoints.

Each job owns one output directory. It contains a subdirectory per output label, ``quarantine``, and
underscore-prefixed directories for checkpoints and state. Restarting a job with the same directory
resumes it from its checkpoints.
"""

import logging
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickweir import settings, storage
from clickweir.functions.time import interval_text
from clickweir.sinks.console import print_rows
from clickweir.sinks.parts import VersionedTable
from clickweir.sinks.quarantine import build_quarantine_rows
from clickweir.sinks.tables import append_batch, read_table
from clickweir.sources.lines import LineFeed
from clickweir.sources.streams import ParquetFolder, Source
from clickweir.sources.tables import Table
from clickweir.streaming.defaults import get_query_defaults
from clickweir.streaming.end_mark import (
    read_end_marker_stream,
    mark_feed_closed,
    write_end_marker,
    fail_if_feed_closed,
    drop_end_marker,
)
from clickweir.streaming.health import HealthMonitor
from clickweir.streaming.options import StreamOptions, StopCondition

logger = logging.getLogger(__name__)

EVENT_TIME = "event_time"

_POLL_SECONDS = 1

BatchHandler = Callable[[DataFrame, int], None]


def event_time(ts: Column) -> Column:
    """Clamp a timestamp so it is later than Spark's initial watermark, the Unix epoch."""
    return F.greatest(ts, F.timestamp_millis(F.lit(1)))


@dataclass(frozen=True)
class _QuerySpec:
    name: str
    writer: DataStreamWriter
    mode: str = "append"


class StreamJob:
    """A group of streaming queries that transform a source into a job's outputs."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        source: Source,
        output: str,
        options: StreamOptions,
    ):
        self.spark = spark
        self.options = options
        self._output = output.rstrip("/")
        self._sources = [source]
        self._stages: list[list[_QuerySpec]] = [[]]
        self._monitor = HealthMonitor(spark, name, options.health_log)

    def path(self, label: str) -> str:
        """Return the output path for ``label``."""
        return f"{self._output}/{label}"

    def read(self, table: Table, source: Source | None = None) -> DataFrame:
        """Read the primary source, or an additional one, as a stream with the table's schema."""
        if source is not None:
            self._sources.append(source)
        stream = (source or self._sources[0]).stream(self.spark, table.schema)
        return fail_if_feed_closed(stream, self._output)

    def read_lines(self, feed: LineFeed, single_consumer: bool = False) -> DataFrame:
        """Parse raw lines into typed events, quarantining malformed lines.

        The quarantine runs as a separate query. Kafka and text sources are still read and parsed
        only once: parsed lines are staged in the job's directory, where both queries read them.
        Parquet is cheaper to read twice than to copy, so it is only staged with ``single_consumer``.
        """
        parsed_df = feed.parse(self.read(feed.table))
        if self.options.strict:
            return feed.accepted(parsed_df, strict=True)
        if single_consumer or not isinstance(self._sources[0], ParquetFolder):
            parsed_df = self._land(feed.storable(parsed_df))
        self.write_files("quarantine", build_quarantine_rows(feed, parsed_df))
        return feed.accepted(parsed_df)

    def with_end_mark(self, events: DataFrame) -> DataFrame:
        """Drop events with a null ``ts`` and union the rest with the end marker stream.

        The marker is null in every other column, so apply filters before this step, not after it.
        """
        # The state schema must be nullable even in batches that do not contain the marker.
        nullable_exprs = (
            f"nvl2(ts, {name}, null) as {name}" for name in events.columns
        )
        markers = read_end_marker_stream(self.spark, self._output)
        timestamped_events = events.filter("ts is not null").selectExpr(*nullable_exprs)
        return timestamped_events.unionByName(markers, allowMissingColumns=True)

    def watermarked(
        self, events: DataFrame, extra_delay: timedelta = timedelta(0)
    ) -> DataFrame:
        """Apply ``with_end_mark`` and set a watermark on ``event_time``, derived from ``ts``."""
        return (
            self.with_end_mark(events)
            .withColumn(EVENT_TIME, event_time(F.col("ts")))
            .withWatermark(EVENT_TIME, interval_text(self.options.delay + extra_delay))
        )

    def carried(self, name: str) -> VersionedTable:
        """Return a versioned table for persisting state across micro-batches."""
        return VersionedTable(self.spark, self.path(f"_carried/{name}"))

    def write_files(
        self, label: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> None:
        """Append a stream to the labelled output using Spark's exactly-once file sink."""
        writer = df.writeStream.format("parquet").option("path", self.path(label))
        self._stages[-1].append(_QuerySpec(label, writer.partitionBy(*partition_by)))

    def append_closed_windows(
        self, label: str, windowed_df: DataFrame, time: str = "window_end"
    ) -> None:
        """Write each window of an aggregation with ``emit`` once the watermark finalizes it."""

        def emit_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.emit(label, drop_end_marker(batch_df, time), batch_id)

        self.for_each_batch(label, windowed_df, emit_batch)

    def for_each_batch(
        self,
        query_name: str,
        df: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
    ) -> None:
        """Register a ``foreachBatch`` handler, which must be idempotent and consume the full batch."""
        writer = df.writeStream.outputMode(mode).foreachBatch(
            storage.scratch_scope()(handler)
        )
        self._stages[-1].append(_QuerySpec(query_name, writer, mode))

    def emit(self, label: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch's results to the labelled output exactly once."""
        if self.options.console:
            df = storage.materialize(df, self.spark)
        append_batch(df, self.path(label), batch_id)
        self.show(label, df)

    def emit_late(self, df: DataFrame, batch_id: int) -> None:
        """Log a warning about late rows and append them to the ``late`` output."""
        logger.warning("batch %d has late input; see %s", batch_id, self.path("late"))
        self.emit("late", df, batch_id)

    def show(self, label: str, df: DataFrame) -> None:
        """Print rows with their label if console output is enabled."""
        if self.options.console:
            print_rows(df, label)

    def result(self, label: str, schema: str) -> DataFrame:
        """Read all rows written to the labelled output so far."""
        return read_table(self.spark, self.path(label), schema)

    def run(self) -> None:
        """Run all queries until the stop condition is met. If one fails, stop the others."""
        if self.options.until is StopCondition.STOPPED:
            specs = [spec for stage in self._stages for spec in stage]
            self._run(specs, processingTime=interval_text(self.options.every))
            return
        if self.options.until is StopCondition.END:
            # Drain rate-limited sources first so the end marker is not read ahead of their events.
            if any(source.batch_limit for source in self._sources):
                self._catch_up()
            write_end_marker(self.spark, self._output)
        self._catch_up()
        if self.options.until is StopCondition.END:
            mark_feed_closed(self.spark, self._output)

    def _checkpoint(self, query_name: str) -> str:
        return self.path(f"_checkpoints/{query_name}")

    def _land(self, df: DataFrame) -> DataFrame:
        self.write_files("landed", df)
        self._stages.append([])
        storage.make_folder(self.spark, self.path("landed"))
        return self.spark.readStream.schema(df.schema).parquet(self.path("landed"))

    def _catch_up(self) -> None:
        for specs in self._stages:
            self._run(specs, availableNow=True)

    def _run(self, specs: list[_QuerySpec], **trigger) -> None:
        queries: dict[str, StreamingQuery] = {}
        should_stop = any if self.options.until is StopCondition.STOPPED else all
        with ExitStack() as cleanup:
            cleanup.callback(self._monitor.observe, queries)
            for spec in specs:
                queries[spec.name] = self._start(spec, trigger)
                cleanup.callback(queries[spec.name].stop)
            while not should_stop(
                [q.awaitTermination(_POLL_SECONDS) for q in queries.values()]
            ):
                self._monitor.observe_if_due(queries)

    def _start(self, spec: _QuerySpec, trigger: dict) -> StreamingQuery:
        checkpoint_dir = self._checkpoint(spec.name)
        defaults = get_query_defaults(
            self.spark, self.options, checkpoint_dir, spec.mode
        )
        with settings.applied(self.spark, defaults, overrule=False):
            return spec.writer.trigger(**trigger).start(
                checkpointLocation=checkpoint_dir
            )

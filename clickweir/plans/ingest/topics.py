"""Consume a topic into a raw archive, or tail it from the latest offset."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir import storage
from clickweir.functions.time import utc_day, window_start
from clickweir.plans.clickstream import VIEW
from clickweir.sources.lines import CLICKSTREAM
from clickweir.sources.replay import Replay
from clickweir.sources.streams import KafkaTopic, Source
from clickweir.sources.tables import ACCESS_LINES, BEHAVIOR_LINES, MESSAGE_SCHEMA, Table
from clickweir.streaming.archive import replay
from clickweir.streaming.job import StreamJob
from clickweir.streaming.options import LIVE, StreamOptions, StopCondition


def stream_topic_archive(
    spark: SparkSession,
    source: Source,
    output: str,
    topic: str,
    options: StreamOptions = LIVE,
) -> DataFrame:
    """Archive every raw message exactly once, resuming from the checkpoint."""
    job = StreamJob(f"{topic}_archive", spark, source, f"{output}/{topic}", options)
    messages = job.read(Table(topic, MESSAGE_SCHEMA)).select(
        F.lit(topic).alias("topic"), "seq", "received_at", "line"
    )
    job.write_files(
        "messages", messages.withColumn("day", utc_day("received_at")), ("day",)
    )
    job.run()
    return job.result("messages", f"topic string, {MESSAGE_SCHEMA}")


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Summarize an archive by topic and arrival hour, for reconciliation with the broker."""
    return archive.groupBy(
        "topic", window_start("received_at").alias("hour_start")
    ).agg(
        F.count("*").alias("messages"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.expr("sum(zeroifnull(octet_length(line))) as line_bytes"),
    )


def topic_archive_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the clickstream and web log topics with a restart halfway, and return a summary."""
    archives = (
        replay(
            partial(stream_topic_archive, topic=table.name),
            spark,
            table,
            data_dir,
            deliveries=2,
        )
        for table in (BEHAVIOR_LINES, ACCESS_LINES)
    )
    return summarize_archive(reduce(DataFrame.union, archives))


def stream_topic_tail(
    spark: SparkSession,
    source: Source,
    output: str,
    group: str = "tail",
    options: StreamOptions = LIVE,
) -> DataFrame:
    """Print and store each clickstream micro-batch's counts, labelled with the consumer group.

    Each group tracks its own offsets. A new group starts after the latest message.
    """
    group_dir = f"{output}/{group}"
    if isinstance(source, KafkaTopic):
        source = replace(source, group=group, starting_offsets="latest")
    elif not storage.exists(spark, f"{group_dir}/_attached"):
        # File sources have no latest offset, so skip the existing files with a no-op batch.
        skip_job = StreamJob(
            group, spark, source, group_dir, StreamOptions(until=StopCondition.IDLE)
        )
        skip_job.for_each_batch(
            "tail", skip_job.read(BEHAVIOR_LINES), lambda lines, batch_id: None
        )
        skip_job.run()
        storage.touch(spark, f"{group_dir}/_attached")
    job = StreamJob(group, spark, source, group_dir, replace(options, console=True))

    def emit_batch_counts(lines: DataFrame, batch_id: int) -> None:
        job.emit(group, _arrivals(lines), batch_id)

    job.for_each_batch("tail", job.read(BEHAVIOR_LINES), emit_batch_counts)
    job.run()
    return (
        job.result(
            group,
            "hour_start timestamp, messages bigint, malformed bigint, views bigint",
        )
        .groupBy(F.lit(group).alias("label"), "hour_start")
        .agg(*(F.sum(name).alias(name) for name in ("messages", "malformed", "views")))
    )


def _arrivals(lines: DataFrame) -> DataFrame:
    return (
        CLICKSTREAM.parse(lines)
        .groupBy(window_start("received_at").alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.count("reason").alias("malformed"),
            F.expr(f"count_if(reason is null and behavior = '{VIEW}') as views"),
        )
    )


def topic_tail_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe a new consumer group to the clickstream and report on subsequent messages."""
    topic_replay = Replay(BEHAVIOR_LINES.read(spark, data_dir), deliveries=2)
    output = storage.new_temp_path(spark, "tail")
    options = StreamOptions(until=StopCondition.IDLE)
    summary = stream_topic_tail(spark, topic_replay.source, output, options=options)
    for _ in topic_replay:
        summary = stream_topic_tail(spark, topic_replay.source, output, options=options)
    return summary

"""Health logging for streaming jobs and detection of stalled feeds."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.time import add_duration
from clickweir.plans.traffic.views import stream_page_views
from clickweir.plans.web.sessions import stream_web_sessions
from clickweir.sinks.tables import read_table
from clickweir.sources.tables import ACCESS_LINES, BEHAVIOR_LINES
from clickweir.storage import new_temp_path
from clickweir.streaming.archive import replay
from clickweir.streaming.health import HEALTH_SCHEMA, STALL_TIMEOUT, read_health_log
from clickweir.streaming.options import LIVE


def stream_health_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stall_timeout: timedelta = STALL_TIMEOUT,
) -> DataFrame:
    """Replay the behavior and access log topics and return per-batch input and state metrics."""
    log_path = output or new_temp_path(spark, "health")
    options = replace(LIVE, health_log=log_path)
    replay(stream_page_views, spark, BEHAVIOR_LINES, data_dir, options, deliveries=2)
    replay(stream_web_sessions, spark, ACCESS_LINES, data_dir, options, deliveries=2)
    return read_health_log(spark, log_path, stall_timeout)


def get_feed_status(
    spark: SparkSession, log_path: str, stall_timeout: timedelta = STALL_TIMEOUT
) -> DataFrame:
    """Return each query's latest health log entry and whether it is currently ``stalled``.

    Comparing against the current time also detects jobs that have crashed and stopped logging.
    """
    metric_cols = (
        "observed_at",
        "rows_per_second",
        "watermark",
        "state_rows",
        "state_bytes",
    )
    last_input_ts = "nvl(max(if(input_rows > 0, observed_at, null)), min(observed_at))"
    return (
        read_table(spark, log_path, HEALTH_SCHEMA)
        .groupBy("job", "step")
        .agg(
            F.max(F.struct(*metric_cols)).alias("latest"),
            F.sum("dropped_late").alias("dropped_late"),
            (
                F.current_timestamp()
                > add_duration(F.expr(last_input_ts), stall_timeout)
            ).alias("stalled"),
        )
        .select("job", "step", "latest.*", "dropped_late", "stalled")
    )

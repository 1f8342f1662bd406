"""Alert on accounts whose login failure streak is still active when a timer fires."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweir.functions.time import DAY, SECOND, micros, utc_day
from clickweir.operators.streaks import StreakRule
from clickweir.plans.logins import FAILED
from clickweir.plans.wording import FAILURE_STREAK
from clickweir.sinks.days import ALL_DAYS, DayRange, overwrite_day_partitions
from clickweir.sinks.tables import write_partition
from clickweir.sources.streams import Source
from clickweir.sources.tables import LOGIN_EVENTS
from clickweir.storage import new_temp_path, scratch_scope
from clickweir.streaming.archive import replay, process_backlog
from clickweir.streaming.job import StreamJob
from clickweir.streaming.options import LIVE, StreamOptions
from clickweir.streaming.streaks import on_streaks, on_streaks_by_arrival

MAX_FAILURES = 2
TIMER_DELAY = 2 * SECOND
SCHEMA = "user_id bigint, alert_ts timestamp, msg string"
LIVE_SCHEMA = (
    "user_id bigint, last_seq bigint, alert_ts timestamp, failures bigint, msg string"
)


def build_failure_streak_rule(
    max_failures: int = MAX_FAILURES, timer: timedelta = TIMER_DELAY
) -> StreakRule:
    """Build a rule that alerts if an account's streak exceeds ``max_failures`` when its timer fires."""
    return StreakRule("user_id", F.expr(FAILED), max_failures, timer)


def streak_alerts(logins: DataFrame) -> DataFrame:
    """Return the alerts for a full login history using the default rule."""
    return build_failure_streak_rule().alerts(logins)


def stream_login_fail_streaks(
    spark: SparkSession,
    source: Source,
    output: str,
    max_failures: int = MAX_FAILURES,
    timer: timedelta = TIMER_DELAY,
    message: str = FAILURE_STREAK,
    options: StreamOptions = LIVE,
    by_arrival: bool = False,
) -> DataFrame:
    """Append an alert to ``alerts`` for every streak, even if the account has no further events.

    Attempts are processed in event-time order, and those past the allowed lateness go to ``late``.
    With ``by_arrival`` they are processed in arrival order, none is late, and alerts also include
    the failure count (``failures``) and the last failure's sequence number (``last_seq``).
    """
    job = StreamJob("login_fail_streaks", spark, source, output, options)
    register_handler, schema = (
        (on_streaks_by_arrival, LIVE_SCHEMA) if by_arrival else (on_streaks, SCHEMA)
    )

    def emit_alerts(streaks: DataFrame, batch_id: int) -> None:
        alerts = streaks.withColumn("msg", F.lit(message)).select(
            StructType.fromDDL(schema).names
        )
        job.emit("alerts", alerts, batch_id)

    register_handler(
        job,
        job.read(LOGIN_EVENTS).drop("ip"),
        build_failure_streak_rule(max_failures, timer),
        emit_alerts,
    )
    job.run()
    return job.result("alerts", schema)


def login_fail_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the stored login attempts as a stream and return the failure streak alerts."""
    return process_backlog(stream_login_fail_streaks, spark, LOGIN_EVENTS, data_dir)


def login_fail_streaks_live_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored login attempts in arrival order and return the failure streak alerts."""
    job = partial(stream_login_fail_streaks, by_arrival=True)
    return replay(job, spark, LOGIN_EVENTS, data_dir, LIVE)


@scratch_scope()
def login_fail_streaks_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: DayRange = ALL_DAYS,
    max_failures: int = MAX_FAILURES,
    timer: timedelta = TIMER_DELAY,
    resume: bool = False,
) -> DataFrame:
    """Backfill the streak alerts for ``days``, each with the streak that triggered it.

    A streak can start arbitrarily far back, so all earlier history is read. A run with an end date
    also saves its end-of-day state, from which the next run can ``resume`` instead.
    """
    output = output or new_temp_path(spark, "streaks")
    rule = build_failure_streak_rule(max_failures, timer)
    state_path = f"{output}/_closing"
    initial_state = None
    if resume and days.first:
        initial_state = spark.read.parquet(f"{state_path}/day={days.first - DAY}")
    logins = days.events(
        LOGIN_EVENTS.read(spark, data_dir), timedelta(0) if resume else None
    )
    if days.last:
        next_midnight_micros = micros(days.last + DAY - date(1970, 1, 1))
        alerts, final_state = rule.advance(
            logins, initial_state, next_midnight_micros - 1
        )
        write_partition(final_state, state_path, "day", days.last)
    else:
        alerts = rule.alerts(logins, initial_state)
    return overwrite_day_partitions(
        alerts, output, utc_day("alert_ts"), logins, days, timer
    )

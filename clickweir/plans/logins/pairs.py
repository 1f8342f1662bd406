"""Warn about two consecutive login failures in quick succession."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.text import format_template
from clickweir.functions.time import SECOND, utc_day
from clickweir.operators.patterns import SequencePattern
from clickweir.plans.logins import FAILED
from clickweir.plans.wording import FAILURE_PAIR
from clickweir.sinks.days import ALL_DAYS, DayRange, overwrite_day_partitions
from clickweir.sources.streams import Source
from clickweir.sources.tables import LOGIN_EVENTS
from clickweir.storage import new_temp_path, scratch_scope
from clickweir.streaming.archive import process_backlog
from clickweir.streaming.job import StreamJob
from clickweir.streaming.options import LIVE, StreamOptions
from clickweir.streaming.patterns import on_pattern_outcomes

MAX_FAILURE_GAP = 2 * SECOND
WARNING_SCHEMA = "user_id bigint, first_seq bigint, first_ts timestamp, second_ts timestamp, msg string"


def build_failure_pair_pattern(within: timedelta = MAX_FAILURE_GAP) -> SequencePattern:
    """Build a pattern for two consecutive failures on one account, less than ``within`` apart."""
    return SequencePattern(
        ["user_id"], F.expr(FAILED), F.expr(FAILED), within, adjacent=True
    )


def failure_pairs(logins: DataFrame, within: timedelta = MAX_FAILURE_GAP) -> DataFrame:
    """Return both attempts of each failure pair. Pairs overlap: three quick failures yield two."""
    return (
        build_failure_pair_pattern(within)
        .matches(logins)
        .selectExpr(
            "user_id",
            "seq as first_seq",
            "next.seq as second_seq",
            "ts as first_ts",
            "next.ts as second_ts",
            "ip as first_ip",
            "next.ip as second_ip",
        )
    )


def stream_login_fail_pairs(
    spark: SparkSession,
    source: Source,
    output: str,
    within: timedelta = MAX_FAILURE_GAP,
    message: str = FAILURE_PAIR,
    options: StreamOptions = LIVE,
) -> DataFrame:
    """Append a warning to ``warnings`` for every pair of failures.

    ``message`` may use ``{first}`` and ``{second}``, the two timestamps in epoch milliseconds.
    """
    job = StreamJob("login_fail_pairs", spark, source, output, options)
    message_col = format_template(
        message, first=F.unix_millis("first_ts"), second=F.unix_millis("second_ts")
    )

    def emit_warnings(outcomes: DataFrame, batch_id: int) -> None:
        pairs = outcomes.filter("matched").selectExpr(
            "user_id", "seq as first_seq", "ts as first_ts", "next.ts as second_ts"
        )
        job.emit("warnings", pairs.withColumn("msg", message_col), batch_id)

    on_pattern_outcomes(
        job,
        [job.read(LOGIN_EVENTS).drop("ip")],
        build_failure_pair_pattern(within),
        emit_warnings,
    )
    job.run()
    return job.result("warnings", WARNING_SCHEMA)


def login_fail_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the stored login attempts as a stream and return the failure pair warnings."""
    return process_backlog(stream_login_fail_pairs, spark, LOGIN_EVENTS, data_dir)


@scratch_scope()
def login_fail_pairs_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: DayRange = ALL_DAYS,
    within: timedelta = MAX_FAILURE_GAP,
) -> DataFrame:
    """Backfill the failure pairs that start within ``days``, including both attempts' IPs."""
    logins = days.events(LOGIN_EVENTS.read(spark, data_dir), after=within)
    output = output or new_temp_path(spark, "failure_pairs")
    return overwrite_day_partitions(
        failure_pairs(logins, within), output, utc_day("first_ts"), logins, days
    )

"""Order payment status, timeout detection and payment latency."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweir.functions.time import SECOND, time_diff, utc_day, window_end
from clickweir.operators.patterns import SequencePattern
from clickweir.plans.orders import CREATED, PAID
from clickweir.plans.wording import ORDER_PAID, ORDER_TIMED_OUT
from clickweir.sinks.days import ALL_DAYS, DayRange, overwrite_day_partitions
from clickweir.sinks.quarantine import parse_and_quarantine
from clickweir.sources.lines import ORDER_FILES
from clickweir.sources.streams import Source, TextFolder
from clickweir.storage import materialize, new_temp_path, scratch_scope
from clickweir.streaming.archive import process_backlog
from clickweir.streaming.job import StreamJob
from clickweir.streaming.options import LIVE, StreamOptions
from clickweir.streaming.patterns import on_pattern_outcomes

PAYMENT_TIMEOUT = 15 * SECOND
STATUS_SCHEMA = (
    "create_seq bigint, order_id bigint, create_ts timestamp, deadline timestamp, "
    "pay_ts timestamp, tx_id string, msg string"
)


def payment(within: timedelta = PAYMENT_TIMEOUT) -> SequencePattern:
    """Build the pattern for an order creation followed by a payment in less than ``within``."""
    return SequencePattern(["order_id"], F.expr(CREATED), F.expr(PAID), within)


def payment_status(outcomes: DataFrame, *extra_cols: Column) -> DataFrame:
    """Project ``payment`` pattern outcomes to ``STATUS_SCHEMA`` plus any extra columns."""
    return outcomes.select(
        F.col("seq").alias("create_seq"),
        "order_id",
        F.col("ts").alias("create_ts"),
        "deadline",
        F.expr("if(matched, next.ts, null) as pay_ts"),
        F.expr("if(matched, next.tx_id, null) as tx_id"),
        F.when(F.col("matched"), ORDER_PAID).otherwise(ORDER_TIMED_OUT).alias("msg"),
        *extra_cols,
    )


def stream_order_payments(
    spark: SparkSession,
    source: Source,
    output: str,
    within: timedelta = PAYMENT_TIMEOUT,
    options: StreamOptions = LIVE,
) -> DataFrame:
    """Append each created order to ``pay`` if it is paid on time, otherwise to ``timeout``.

    Rows are keyed by ``create_seq``. For text file sources, the key also includes the path
    ``create_file``, because line numbers are only unique within a file.
    """
    job = StreamJob("order_payments", spark, source, output, options)
    pattern, schema, extra_cols = payment(within), STATUS_SCHEMA, []
    if isinstance(source, TextFolder):
        pattern = replace(pattern, order=[*pattern.order, "file_name"])
        schema, extra_cols = f"{schema}, create_file string", [
            F.col("file_name").alias("create_file")
        ]

    def emit_status(outcomes: DataFrame, batch_id: int) -> None:
        status = materialize(payment_status(outcomes, *extra_cols))
        job.emit("pay", status.filter("pay_ts is not null"), batch_id)
        job.emit("timeout", status.filter("pay_ts is null"), batch_id)

    on_pattern_outcomes(job, [job.read_lines(ORDER_FILES)], pattern, emit_status)
    job.run()
    return job.result("pay", schema).union(job.result("timeout", schema))


def order_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each archived order as paid within 15 seconds or timed out."""
    return process_backlog(stream_order_payments, spark, ORDER_FILES.table, data_dir)


@scratch_scope()
def order_payments_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: DayRange = ALL_DAYS,
    within: timedelta = PAYMENT_TIMEOUT,
    landed: bool = False,
) -> DataFrame:
    """Backfill the payment status (paid or timed out) of orders created in the given date range.

    If ``landed`` is set, ``data_dir`` is an output of ``ingest_archived_order_lines`` and only
    the partitions for that range are read.
    """
    events = days.events(
        ORDER_FILES.read(spark, data_dir, landed).drop("file_name"), after=within
    )
    status = payment_status(payment(within).outcomes(events))
    output = output or new_temp_path(spark, "payments")
    return overwrite_day_partitions(status, output, utc_day("create_ts"), events, days)


def timed_out_orders(
    events: DataFrame, within: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return orders that missed the payment deadline, with ``late_pay_ts`` set if paid late."""
    return (
        payment(within)
        .timeouts(events.select("order_id", "event_type", "ts", "seq"))
        .selectExpr(
            "seq as create_seq",
            "order_id",
            "ts as create_ts",
            "deadline",
            "next.ts as late_pay_ts",
        )
    )


@scratch_scope()
def order_timeouts_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: DayRange = ALL_DAYS,
    within: timedelta = PAYMENT_TIMEOUT,
    strict: bool = False,
    landed: bool = False,
) -> DataFrame:
    """Backfill the ``timeouts`` table from the archive for orders created in the given date range.

    If ``landed`` is set, ``data_dir`` is an output of ``ingest_archived_order_lines`` and
    partitions before that range are pruned.
    """
    output = output or new_temp_path(spark, "order_timeouts")
    if landed:
        events = ORDER_FILES.read(spark, data_dir, landed)
    else:
        lines = ORDER_FILES.table.read(spark, data_dir)
        events = parse_and_quarantine(
            ORDER_FILES, lines, f"{output}/quarantine", strict
        )
    events = days.events(events, after=None)
    timeouts = timed_out_orders(events, within)
    return overwrite_day_partitions(
        timeouts, f"{output}/timeouts", utc_day("create_ts"), events, days
    )


def compute_payment_latency(
    events: DataFrame, within: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Compute order outcome counts and exact payment latency percentiles per creation hour.

    Percentiles come from a histogram with one-second buckets, so no task has to hold a full
    hour of orders.
    """
    hour_window = Window.partitionBy("window_end")
    paid_order_count = F.expr("sum(if(wait is null, 0, orders))")
    histogram = (
        payment(within)
        .outcomes(events.select("order_id", "event_type", "ts", "seq"))
        .withColumns(
            {"window_end": window_end("ts"), "wait": time_diff("ts", "next.ts", SECOND)}
        )
        .groupBy("window_end", "wait", "matched")
        .agg(F.count("*").alias("orders"))
        .withColumns(
            {
                "up_to": paid_order_count.over(hour_window.orderBy("wait")),
                "total": paid_order_count.over(hour_window),
            }
        )
    )
    return histogram.groupBy("window_end").agg(
        F.expr("sum(orders) as created"),
        F.expr("sum(if(matched, orders, 0)) as paid"),
        F.expr("sum(if(matched or wait is null, 0, orders)) as paid_late"),
        F.expr("sum(if(wait is null, orders, 0)) as unpaid"),
        F.expr("min(if(up_to * 100 >= total * 50, wait, null)) as p50_wait_s"),
        F.expr("min(if(up_to * 100 >= total * 95, wait, null)) as p95_wait_s"),
    )


def payment_latency_hourly(
    spark: SparkSession, data_dir: str, within: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Compute hourly payment outcome counts and latency percentiles for archived orders."""
    return compute_payment_latency(ORDER_FILES.read(spark, data_dir), within)

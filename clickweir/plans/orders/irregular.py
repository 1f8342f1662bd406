"""Payment exceptions that need accounting review and are not covered by the timeout job."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.time import add_duration
from clickweir.operators.skew import SaltedJoin
from clickweir.operators.timeline import Max, Timeline
from clickweir.plans.orders import CREATED, PAID
from clickweir.plans.orders.payments import PAYMENT_TIMEOUT
from clickweir.sources.lines import ORDER_FILES
from clickweir.storage import materialize

_PAYMENT_COLUMNS = ("order_id", "tx_id", "ts")


def detect_payment_exceptions(
    events: DataFrame, within: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return one row per distinct payment and exception type (``problem``).

    The types are ``no_create``, ``late``, ``no_tx``, ``double_charge`` (an order with multiple
    transactions) and ``shared_tx`` (a transaction shared by multiple orders).
    """
    order_events = events.filter(f"{CREATED} or {PAID}").selectExpr(
        *_PAYMENT_COLUMNS, f"{PAID} as is_payment"
    )
    order_events = materialize(order_events.distinct())
    payments = order_events.filter("is_payment").select(*_PAYMENT_COLUMNS)
    payments_with_tx = payments.filter("tx_id != ''")
    exceptions_by_type = {
        "no_tx": payments.filter("tx_id = ''"),
        "double_charge": _filter_multi_value_groups(
            payments_with_tx, "tx_id", per="order_id"
        ),
        "shared_tx": _filter_multi_value_groups(
            payments_with_tx, "order_id", per="tx_id"
        ),
    }
    exceptions = _find_orphaned_or_late_payments(order_events, within)
    for exception_type, df in exceptions_by_type.items():
        exceptions = exceptions.unionByName(
            df.withColumn("problem", F.lit(exception_type))
        )
    return exceptions


def payment_exceptions(
    spark: SparkSession, data_dir: str, within: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Find archived payments that are orphaned, late, double-charged or have an invalid tx_id."""
    return detect_payment_exceptions(ORDER_FILES.read(spark, data_dir), within)


def _find_orphaned_or_late_payments(
    order_events: DataFrame, within: timedelta
) -> DataFrame:
    is_late = F.col("ts") >= add_duration("created", within)
    exception_type = F.when(F.col("created").isNull(), "no_create").when(
        is_late, "late"
    )
    return (
        Timeline.of(order_events, ["order_id"], ["ts", "is_payment", "tx_id"])
        .before(created=Max(F.expr("if(is_payment, null, ts)")))
        .rows.withColumn("problem", exception_type)
        .filter("is_payment and problem is not null")
        .select(*_PAYMENT_COLUMNS, "problem")
    )


def _filter_multi_value_groups(
    payments: DataFrame, value_col: str, per: str
) -> DataFrame:
    group_flags = payments.groupBy(per).agg(
        (F.min(value_col) != F.max(value_col)).alias("varies")
    )
    return SaltedJoin(payments, [per]).join(group_flags.filter("varies"), "semi")

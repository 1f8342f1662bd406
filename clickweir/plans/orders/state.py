"""Maintain one current-state row per order from events that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.plans.orders import CREATED, PAID
from clickweir.sinks.keyed import KeyedTableSpec
from clickweir.sources.lines import ORDER_FILES
from clickweir.sources.streams import Source
from clickweir.streaming.archive import replay
from clickweir.streaming.job import StreamJob
from clickweir.streaming.options import LIVE, StreamOptions

# Store events with their sort key (ts, seq) so that late arrivals merge in the correct order.
ORDERS = KeyedTableSpec(
    "orders",
    "order_id bigint, create_ts timestamp, payment struct<ts timestamp, seq bigint, tx_id string>, "
    "latest struct<ts timestamp, seq bigint, event_type string>, events bigint",
    keys=("order_id",),
    combine={"create_ts": "min", "payment": "min", "latest": "max", "events": "sum"},
)


def stream_order_states(
    spark: SparkSession, source: Source, output: str, options: StreamOptions = LIVE
) -> DataFrame:
    """Upsert each batch of order events into the keyed table ``orders``, regardless of lateness."""
    job = StreamJob("order_states", spark, source, output, options)
    table = ORDERS.open(spark, output)

    def upsert_batch(events: DataFrame, batch_id: int) -> None:
        states = events.selectExpr(
            "order_id",
            f"if({CREATED}, ts, null) as create_ts",
            f"if({PAID}, struct(ts, seq, tx_id), null) as payment",
            "struct(ts, seq, event_type) as latest",
            "1 as events",
        )
        agg_exprs = (
            F.expr(f"{agg_func}({name}) as {name}")
            for name, agg_func in ORDERS.combine.items()
        )
        changes = states.groupBy("order_id").agg(*agg_exprs)
        table.upsert(changes, batch_id)
        job.show("merged", changes)

    job.for_each_batch("orders", job.read_lines(ORDER_FILES), upsert_batch)
    job.run()
    return read_current_orders(spark, output)


def read_current_orders(spark: SparkSession, output: str) -> DataFrame:
    """Read each order's current state: creation time, first payment, last event and event count."""
    return (
        ORDERS.open(spark, output)
        .read()
        .selectExpr(
            "order_id",
            "create_ts",
            "payment.ts as pay_ts",
            "payment.tx_id",
            "latest.event_type as last_event",
            "latest.ts as last_ts",
            "events",
        )
    )


def order_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order files in batches and return the current state of each order."""
    return replay(stream_order_states, spark, ORDER_FILES.table, data_dir)

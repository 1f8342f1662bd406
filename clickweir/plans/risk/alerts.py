"""Run multiple detectors from a single entry point and route their alerts by label."""

from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.plans.ads.quota import blacklist
from clickweir.plans.logins.pairs import failure_pairs
from clickweir.plans.logins.streaks import streak_alerts
from clickweir.plans.orders.payments import timed_out_orders
from clickweir.sinks.console import print_rows
from clickweir.sinks.tables import write_by_label
from clickweir.sources.lines import ORDER_FILES
from clickweir.sources.tables import AD_CLICK_EVENTS, LOGIN_EVENTS
from clickweir.storage import materialize, new_temp_path, scratch_scope

# Maps each label to (source, detector function, subject ID column, alert timestamp column).
DETECTORS = {
    "black": (AD_CLICK_EVENTS, blacklist, "user_id", "ts"),
    "login_streak": (LOGIN_EVENTS, streak_alerts, "user_id", "alert_ts"),
    "login_pair": (LOGIN_EVENTS, failure_pairs, "user_id", "second_ts"),
    "timeout": (ORDER_FILES, timed_out_orders, "order_id", "deadline"),
}


@scratch_scope()
def labelled_alert_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    labels: Sequence[str] = tuple(DETECTORS),
    console: bool = False,
) -> DataFrame:
    """Run the selected detectors, write one output per label and return the combined alert feed.

    A rerun overwrites only the outputs of the selected detectors.
    """
    if not labels or not set(labels) <= DETECTORS.keys():
        raise ValueError(
            f"choose detectors among {list(DETECTORS)}, not {list(labels)}"
        )
    selected_detectors = {
        label: detector for label, detector in DETECTORS.items() if label in labels
    }
    inputs = {}
    for table, consumer_count in Counter(
        table for table, *_ in selected_detectors.values()
    ).items():
        df = table.read(spark, data_dir)
        inputs[table] = materialize(df) if consumer_count > 1 else df
    alert_dfs = (
        detect(inputs[table])
        .select(F.lit(label), *columns)
        .toDF("label", "subject_id", "alert_ts")
        for label, (table, detect, *columns) in selected_detectors.items()
    )
    output = output or new_temp_path(spark, "alerts")
    feed = write_by_label(reduce(DataFrame.union, alert_dfs), output, "label", labels)
    if console:
        print_rows(feed.filter(F.col("label").isin(*labels)), F.col("label"))
    return feed

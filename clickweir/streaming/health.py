"""Per-micro-batch metrics for input, state and dropped rows, and detection of stalled feeds."""

import json
import logging
import time
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweir.functions.time import MINUTE, add_duration
from clickweir.sinks.tables import read_table, create_small_dataframe
from clickweir.streaming.end_mark import END_MARKER_FOLDER

logger = logging.getLogger(__name__)

STALL_TIMEOUT = 5 * MINUTE
HEALTH_SCHEMA = (
    "job string, step string, batch_id bigint, observed_at timestamp, input_rows bigint, "
    "rows_per_second double, watermark timestamp, state_rows bigint, state_bytes bigint, "
    "dropped_late bigint"
)

# Spark retains only the last 100 progress reports per query, so they must cover this interval.
_WRITE_INTERVAL_SECONDS = 15


class HealthMonitor:
    """Monitors a job's queries, warns about dropped rows and writes metrics to ``path`` if set."""

    def __init__(self, spark: SparkSession, job: str, path: str | None):
        self._spark = spark
        self._job = job
        self._path = path
        self._seen_until: dict[str, str] = {}
        self._due = time.monotonic() + _WRITE_INTERVAL_SECONDS

    def observe_if_due(self, queries: dict[str, StreamingQuery]) -> None:
        """Call ``observe`` at most once per write interval to avoid writing a file per batch."""
        if time.monotonic() >= self._due:
            self._due = time.monotonic() + _WRITE_INTERVAL_SECONDS
            self.observe(queries)

    def observe(self, queries: dict[str, StreamingQuery]) -> None:
        """Record each query's progress since the previous call."""
        entries = []
        for query_name, query in queries.items():
            for progress in (
                json.loads(report.json) for report in query.recentProgress
            ):
                if progress["timestamp"] > self._seen_until.get(query_name, ""):
                    self._seen_until[query_name] = progress["timestamp"]
                    entries.append(self._entry(query_name, progress))
        for entry in entries:
            if entry["dropped_late"]:
                logger.warning(
                    "%(job)s dropped late input in batch %(batch_id)d "
                    "(%(dropped_late)d rows after pre-aggregation)",
                    entry,
                )
        if entries and self._path:
            metrics_df = create_small_dataframe(
                self._spark, (entry.values() for entry in entries), HEALTH_SCHEMA
            )
            metrics_df.coalesce(1).write.mode("append").parquet(
                f"{self._path}/job={self._job}"
            )

    def _entry(self, query_name: str, progress: dict) -> dict:
        state_operators = progress["stateOperators"]
        sources = (
            s
            for s in progress["sources"]
            if not s["description"].endswith(f"/{END_MARKER_FOLDER}]")
        )
        return {
            "job": self._job,
            "step": query_name,
            "batch_id": progress["batchId"],
            "observed_at": datetime.fromisoformat(progress["timestamp"]),
            "input_rows": sum(source["numInputRows"] for source in sources),
            "rows_per_second": float(
                progress.get("inputRowsPerSecond")
                or progress.get("processedRowsPerSecond")
                or 0
            ),
            "watermark": _parse_watermark(progress),
            "state_rows": sum(op["numRowsTotal"] for op in state_operators),
            "state_bytes": sum(op["memoryUsedBytes"] for op in state_operators),
            "dropped_late": sum(
                op["numRowsDroppedByWatermark"] for op in state_operators
            ),
        }


def _parse_watermark(progress: dict) -> datetime | None:
    """Return the watermark, or None if it is not set yet or the end marker moved it past year 9999."""
    raw_watermark = progress.get("eventTime", {}).get("watermark")
    if raw_watermark is None or raw_watermark.startswith("+"):
        return None
    watermark = datetime.fromisoformat(raw_watermark)
    return watermark if watermark.timestamp() > 0 else None


def read_health_log(
    spark: SparkSession, path: str, stall_timeout: timedelta = STALL_TIMEOUT
) -> DataFrame:
    """Read the health log, setting ``stalled`` where a query had no input for ``stall_timeout``."""
    query_window = Window.partitionBy("job", "step").orderBy("observed_at")
    last_input_at = F.max(F.expr("if(input_rows > 0, observed_at, null)")).over(
        query_window
    )
    idle_since = F.coalesce(last_input_at, F.min("observed_at").over(query_window))
    is_stalled = F.col("observed_at") > add_duration(idle_since, stall_timeout)
    return read_table(spark, path, HEALTH_SCHEMA).withColumn("stalled", is_stalled)

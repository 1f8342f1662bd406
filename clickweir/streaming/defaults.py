"""Default Spark configuration for streaming queries, used for keys the session does not set."""

from pyspark.sql import SparkSession

from clickweir import storage
from clickweir.operators.skew import get_parallelism
from clickweir.streaming.options import StreamOptions

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


def get_query_defaults(
    spark: SparkSession, options: StreamOptions, checkpoint_dir: str, output_mode: str
) -> dict:
    """Return the default query configuration for a checkpoint directory and output mode."""
    defaults = {
        # State partitioning is fixed on the first run, and state must be able to exceed the heap.
        "spark.sql.shuffle.partitions": get_parallelism(spark),
        f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": True,
        # Tracking state row counts costs a lookup per write, and only the health log needs them.
        f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": options.health_log
        is not None,
        # Pre-aggregate a hot key's events into partial sessions before the shuffle.
        f"{_STREAMING_CONF_PREFIX}.sessionWindow.merge.sessions.in.local.partition": True,
        # No-data micro-batches can only produce output in append mode.
        f"{_STREAMING_CONF_PREFIX}.noDataMicroBatches.enabled": output_mode == "append",
    }
    if storage.get_filesystem_scheme(spark, checkpoint_dir) == "file":
        # On mounted file systems, the default manager spawns several processes per rename.
        manager_class = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        defaults[f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass"] = manager_class
    return defaults

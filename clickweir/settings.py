"""Recommended Spark session settings and temporary configuration overrides."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import RLock

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    # Unlike the default type, this one has statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Micro-batches and iterations reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": 2000,
}

_conf_lock = RLock()


def session_builder() -> SparkSession.Builder:
    """Return a session builder with the recommended settings. Jobs also work without them."""
    return SparkSession.builder.config(map=RECOMMENDED_SPARK_CONF)


@contextmanager
def applied(
    spark: SparkSession, settings: dict, overrule: bool = True
) -> Iterator[None]:
    """Apply ``settings`` within the block. If ``overrule`` is false, skip keys already set."""
    with _conf_lock, ExitStack() as stack:
        for name, value in settings.items():
            if (previous_value := spark.conf.get(name, None)) is None:
                stack.callback(spark.conf.unset, name)
            elif overrule:
                stack.callback(spark.conf.set, name, previous_value)
            else:
                continue
            spark.conf.set(name, value)
        yield

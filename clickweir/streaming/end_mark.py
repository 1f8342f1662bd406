"""End-of-stream markers, which signal to an unbounded query that its input is complete.

Alongside its feed, a job reads a directory that stays empty until the feed ends. A single sentinel
row is then written there, with a timestamp that advances any watermark past all real event times.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir import storage
from clickweir.functions.time import micros
from clickweir.streaming.options import FOREVER

END_MARKER_FOLDER = "_end"
# In epoch microseconds, later than any real event. The marker advances the watermark at least this
# far regardless of the delay.
END_MARKER_THRESHOLD_MICROS = micros(2 * FOREVER)

_END_MARKER_MICROS = END_MARKER_THRESHOLD_MICROS + micros(FOREVER)


def read_end_marker_stream(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the job's end marker as a stream with a single ``ts`` column."""
    marker_dir = f"{output_dir}/{END_MARKER_FOLDER}"
    storage.make_folder(spark, marker_dir)
    markers = spark.readStream.schema("at bigint").parquet(marker_dir)
    return markers.selectExpr("timestamp_micros(at) as ts")


def write_end_marker(spark: SparkSession, output_dir: str) -> None:
    """Write the end marker if the job uses one and it has not been written yet."""
    marker_dir = f"{output_dir}/{END_MARKER_FOLDER}"
    if storage.exists(spark, marker_dir) and not storage.exists(
        spark, f"{marker_dir}/_SUCCESS"
    ):
        spark.sql(f"select {_END_MARKER_MICROS} as at").write.mode("append").parquet(
            marker_dir
        )


def mark_feed_closed(spark: SparkSession, output_dir: str) -> None:
    """Record that the job has processed all input up to its end marker, if it uses one."""
    if storage.exists(spark, f"{output_dir}/{END_MARKER_FOLDER}"):
        storage.touch(spark, f"{output_dir}/{END_MARKER_FOLDER}/_closed")


def fail_if_feed_closed(stream: DataFrame, output_dir: str) -> DataFrame:
    """If the feed is closed, make any new row fail its micro-batch, leaving the batch uncommitted."""
    if not storage.exists(
        stream.sparkSession, f"{output_dir}/{END_MARKER_FOLDER}/_closed"
    ):
        return stream
    message = f"input after the end of the feed; all windows in {output_dir} are closed for good: "
    error = F.raise_error(
        F.concat(F.lit(message), F.to_json(F.struct(stream.columns[0])))
    )
    return stream.filter(error.cast("boolean"))


def drop_end_marker(df: DataFrame, time_col: str = "window_end") -> DataFrame:
    """Filter out rows derived from the end marker, based on ``time_col``."""
    return df.filter(f"unix_micros({time_col}) < {END_MARKER_THRESHOLD_MICROS}")

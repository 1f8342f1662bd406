"""Plain Parquet tables: partition overwrites, micro-batch appends and insert-if-absent writes."""

from collections.abc import Collection, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickweir import storage
from clickweir.functions.time import utc_day, window_day


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows via Arrow, so reading it needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the columns in ``schema``, returning an empty DataFrame if the table does not exist."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not storage.exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def list_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """List a table's partition values as strings, based on its partition folders."""
    names = storage.list_folder(spark, path)
    prefix = f"{column}="
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def get_partition_values(df: DataFrame, column: str) -> list[str]:
    """Return the distinct partition values in ``df`` as strings."""
    return [
        value for (value,) in df.selectExpr(f"string({column})").distinct().collect()
    ]


def write_partition(df: DataFrame, path: str, column: str, value: object) -> None:
    """Overwrite one partition with ``df``, even if ``df`` is empty."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def replace_partitions(
    df: DataFrame, path: str, column: str, recomputed: Collection[str] = ()
) -> None:
    """Overwrite the partitions present in ``df`` and empty any other ``recomputed`` partitions."""
    with storage.scratch_scope():
        if recomputed:
            df = storage.materialize(df)
            for value in set(recomputed).difference(get_partition_values(df, column)):
                write_partition(df.limit(0), path, column, value)
        _overwrite_parquet(df, path, column)


def write_by_label(
    df: DataFrame, path: str, column: str, labels: Sequence[str]
) -> DataFrame:
    """Write one ``<column>=<label>`` partition per label in a single pass and return the table.

    A rerun overwrites the partitions of all the given labels, including those with no new rows.
    """
    spark = df.sparkSession
    existing_labels = set(labels).intersection(list_partitions(spark, path, column))
    replace_partitions(df, path, column, existing_labels)
    return read_table(spark, path, df.schema)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch idempotently: a retry overwrites the previous attempt.

    Rows are partitioned by the ``day`` of their window, falling back to the first timestamp column.
    """
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    day = (
        window_day()
        if "window_end" in timestamp_columns
        else utc_day(timestamp_columns[0])
    )
    _overwrite_parquet(
        df.withColumns({"day": day, "batch_id": F.lit(batch_id)}),
        path,
        "day",
        "batch_id",
    )


def insert_missing(
    df: DataFrame, path: str, keys: Sequence[str], partition: str
) -> None:
    """Append the rows whose keys do not yet exist in their target partition.

    Only the key columns of the affected partitions are read. Null keys never match.
    """
    spark = df.sparkSession
    join_keys = [*keys, partition]
    with storage.scratch_scope():
        if list_partitions(spark, path, partition):
            df = storage.materialize(df)
            partition_filter = (
                F.col(partition)
                .cast("string")
                .isin(get_partition_values(df, partition))
            )
            existing_keys = (
                read_table(spark, path, df.schema)
                .where(partition_filter)
                .select(*join_keys)
            )
            df = df.join(existing_keys.distinct(), join_keys, "anti").select(
                *df.columns
            )
        df.write.mode("append").partitionBy(partition).parquet(path)


def _overwrite_parquet(df: DataFrame, path: str, *partition_by: str) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)

"""Load order files incrementally, tracking per-file statistics in a manifest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.operators.skew import SaltedJoin
from clickweir.sinks.keyed import KeyedTableSpec, KeyedTable
from clickweir.sinks.quarantine import build_quarantine_rows
from clickweir.sinks.tables import write_partition
from clickweir.sources.lines import ORDER_FILES
from clickweir.sources.text import read_selected_files, list_text_files
from clickweir.storage import materialize, scratch_scope

MANIFEST = KeyedTableSpec(
    "manifest",
    "file_name string, lines bigint, loaded bigint, rejected bigint, "
    "first_ts timestamp, last_ts timestamp",
    keys=("file_name",),
)


@scratch_scope()
def load_new_order_files(
    spark: SparkSession, folder: str, output: str, strict: bool = False
) -> DataFrame:
    """Load the text files in ``folder`` that are not in the manifest, without opening the rest."""
    manifest = MANIFEST.open(spark, output)
    new_files = materialize(
        list_text_files(spark, folder).join(manifest.read(), "file_name", "anti")
    )
    return _append_order_load(
        read_selected_files(new_files, folder), manifest, output, strict
    )


def load_archived_order_files(
    spark: SparkSession, data_dir: str, output: str, strict: bool = False
) -> DataFrame:
    """Load files from the table of archived order lines, skipping those in the manifest."""
    return load_order_lines(ORDER_FILES.table.read(spark, data_dir), output, strict)


def load_order_lines(lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Load rows of ``file_name``, ``seq`` and ``line``, skipping files that are already loaded."""
    manifest = MANIFEST.open(lines.sparkSession, output)
    if manifest.next_batch_id():
        loaded_files = manifest.read().select("file_name")
        lines = SaltedJoin(lines, ["file_name"], by=["seq"]).join(loaded_files, "anti")
    return _append_order_load(lines, manifest, output, strict)


def _append_order_load(
    lines: DataFrame, manifest: KeyedTable, output: str, strict: bool
) -> DataFrame:
    """Append to ``events`` and ``quarantine``, and return the manifest.

    The manifest assigns load IDs and is committed last. A load that fails before the commit is
    retried with the same ID and overwrites its partial output.
    """
    load_id = manifest.next_batch_id()
    with scratch_scope():
        parsed = materialize(ORDER_FILES.parse(lines))
        write_partition(
            ORDER_FILES.accepted(parsed, strict), f"{output}/events", "load", load_id
        )
        malformed = build_quarantine_rows(ORDER_FILES, parsed)
        write_partition(malformed, f"{output}/quarantine", "load", load_id)
        file_stats = parsed.groupBy("file_name").agg(
            F.count("*").alias("lines"),
            F.expr("count_if(reason is null) as loaded"),
            F.count("reason").alias("rejected"),
            F.expr("min(ts) filter (where reason is null) as first_ts"),
            F.expr("max(ts) filter (where reason is null) as last_ts"),
        )
        manifest.upsert(file_stats, load_id)
    return manifest.read()

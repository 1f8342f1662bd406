"""Tests for parsing and ingesting raw lines, text files and Kafka records."""

import os
from codecs import BOM_UTF8
from urllib.parse import urlencode

import pytest
from pyspark.errors import PySparkException

from clickweir import settings
from clickweir.cli import source as parse_source
from clickweir.plans.ingest.landing import (
    ingest_behavior_lines,
    quarantine_malformed_lines,
    land,
)
from clickweir.plans.ingest.order_files import (
    load_archived_order_files,
    load_new_order_files,
    load_order_lines,
)
from clickweir.plans.orders.payments import stream_order_payments
from clickweir.sinks.keyed import KeyedTable
from clickweir.sinks.tables import read_table
from clickweir.sources.lines import WEB_LOG
from clickweir.sources.streams import KafkaTopic, TextFolder, decode_records
from clickweir.sources.tables import LOGIN_EVENTS, MESSAGE_SCHEMA, ORDER_FILE_LINES
from clickweir.sources.text import add_sequence_numbers
from clickweir.streaming.options import BACKLOG
from tests.support import assert_matches_reference_sql, at, make_dataframe, rows

RECORD_SCHEMA = "value binary, partition int, offset bigint, timestamp timestamp"
ORDER_EVENT_SCHEMA = (
    "seq bigint, order_id bigint, event_type string, tx_id string, ts timestamp"
)


@pytest.fixture
def order_folder(tmp_path):
    """Create a directory of synthetic order files, one containing a malformed line."""
    input_dir = tmp_path / "tills"
    input_dir.mkdir()
    (input_dir / "till 1.txt").write_bytes(
        BOM_UTF8 + b"7,create,,100\r\n7,pay,t1,100\r8,create,,101"
    )
    (input_dir / "till 2.txt").write_text("9,pay,t2,102\n9,create,,102\n9,create\n")
    return input_dir


def test_parses_both_web_log_formats(spark):
    # These requests are synthetic test data.
    lines = [
        ("192.0.2.999 - - 01/01/1970:09:00:00 +0800 GET /a \r",),
        ("192.0.2.1 ann - 01/01/1970:09:00:00 CET web1 POST /b HTTP/1.1",),
    ]
    assert rows(WEB_LOG.events(make_dataframe(spark, "line string", lines))) == [
        ("192.0.2.1", "ann", at(32_400), None, "POST", "/b"),
        ("192.0.2.999", "-", at(32_400), at(3600), "GET", "/a"),
    ]


def test_overlapping_batches_ingest_each_line_once(spark, odd_dir, tmp_path):
    lines_df = WEB_LOG.table.read(spark, odd_dir)
    land(WEB_LOG, lines_df.filter("seq % 2 = 0"), str(tmp_path))
    events_df = land(WEB_LOG, lines_df, str(tmp_path))
    assert_matches_reference_sql(events_df, "web_requests", odd_dir)
    assert (
        events_df.count() + spark.read.parquet(f"{tmp_path}/quarantine").count()
        == lines_df.count()
    )


def test_strict_ingestion_reports_malformed_line_and_writes_no_events(
    spark, odd_dir, tmp_path
):
    with pytest.raises(
        PySparkException, match='malformed line in behavior_lines: {"seq":'
    ):
        ingest_behavior_lines(spark, odd_dir, str(tmp_path), strict=True)
    assert read_table(spark, f"{tmp_path}/events", "seq bigint").isEmpty()


def test_text_file_ingestion_is_idempotent(spark, order_folder, tmp_path):
    for _ in range(2):
        assert rows(
            quarantine_malformed_lines(spark, str(order_folder), f"{tmp_path}/out")
        ) == [
            (7, "create", "", at(100)),
            (7, "pay", "t1", at(100)),
            (8, "create", "", at(101)),
            (9, "create", "", at(102)),
            (9, "pay", "t2", at(102)),
        ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert rows(quarantine_df.select("reason", "line")) == [
        ("too_few_fields", "9,create")
    ]


def test_ingests_same_named_files_from_different_directories(spark, tmp_path):
    for subdir in "AB":
        (tmp_path / subdir).mkdir()
        # The second line is intentionally malformed.
        (tmp_path / subdir / "orders.txt").write_text("1,create,,100\n1,create\n")
        events_df = quarantine_malformed_lines(
            spark, str(tmp_path / subdir), f"{tmp_path}/out"
        )
        manifest_df = load_new_order_files(
            spark, str(tmp_path / subdir), f"{tmp_path}/loads"
        )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert (events_df.count(), quarantine_df.count(), manifest_df.count()) == (2, 2, 2)


def test_files_with_same_mtime_produce_distinct_keys(spark, order_folder, tmp_path):
    (order_folder / "till 3.txt").write_text("10,create,,100\n")
    for file in order_folder.iterdir():
        os.utime(file, (1_700_000_000, 1_700_000_000))
    source = TextFolder(str(order_folder))
    status_df = stream_order_payments(spark, source, f"{tmp_path}/out", options=BACKLOG)
    keys = rows(status_df.select("create_file", "create_seq"))
    assert len(set(keys)) == len(keys) == 4


def test_text_file_stream_preserves_line_order(spark, order_folder, tmp_path):
    source = TextFolder(str(order_folder))
    status_df = stream_order_payments(spark, source, f"{tmp_path}/out", options=BACKLOG)
    assert rows(status_df.select("order_id", "tx_id")) == [
        (7, "t1"),
        (8, None),
        (9, None),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/pay").count() == 1
    assert spark.read.parquet(f"{tmp_path}/out/timeout").count() == 2


def test_sequence_numbers_preserve_line_order_across_file_splits(spark, tmp_path):
    lines = [str(number) if number % 7 else "" for number in range(60_000)]
    (tmp_path / "long.txt").write_text("\n".join(lines))
    with settings.applied(spark, {"spark.sql.files.maxPartitionBytes": 100_000}):
        actual = rows(
            add_sequence_numbers(spark.read.text(str(tmp_path))).select("seq", "line")
        )
    assert list(dict(actual).values()) == lines


def test_incremental_load_skips_already_loaded_files(spark, order_folder, tmp_path):
    load_new_order_files(spark, str(order_folder), f"{tmp_path}/out")
    (order_folder / "till 1.txt").write_text("changed after its load")
    (order_folder / "till 3.txt").write_text("10,create,,500\n")
    for _ in range(2):
        manifest_df = load_new_order_files(
            spark, str(order_folder), f"{tmp_path}/out", strict=True
        )
        assert [row[1:] for row in rows(manifest_df)] == [
            (3, 3, 0, at(100), at(101)),
            (3, 2, 1, at(102), at(102)),
            (1, 1, 0, at(500), at(500)),
        ]
    assert spark.read.parquet(f"{tmp_path}/out/events").count() == 6


def test_load_can_be_retried_after_failure_before_manifest_upsert(
    spark, odd_dir, tmp_path, monkeypatch, hot
):
    def failing_upsert(*_):
        raise InterruptedError

    lines_df = ORDER_FILE_LINES.read(spark, odd_dir)
    load_order_lines(lines_df.filter("file_name = 'a.txt'"), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        load_order_lines(lines_df.filter("file_name < 'b'"), str(tmp_path))
    manifest_df = load_archived_order_files(spark, odd_dir, str(tmp_path))
    assert_matches_reference_sql(manifest_df, "order_file_manifest", odd_dir)
    events_df = read_table(spark, f"{tmp_path}/events", ORDER_EVENT_SCHEMA)
    assert_matches_reference_sql(events_df, "order_events", odd_dir)


def test_kafka_options_set_consumer_group_and_default_to_latest_offsets():
    assert KafkaTopic(
        "broker.example:9092", "clicks", "reports", batch_limit=500
    ).options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "clicks",
        "kafka.group.id": "reports",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }


def test_extra_kafka_options_are_forwarded_but_omitted_from_repr():
    extra_options = {"failOnDataLoss": "false", "kafka.security.protocol": "SASL_SSL"}
    topic = parse_source(
        f"kafka://broker.example:9092/clicks?group=reports&{urlencode(extra_options)}"
    )
    assert (
        topic.options().items()
        >= (extra_options | {"kafka.group.id": "reports"}).items()
    )
    assert "SASL_SSL" not in repr(topic)


def test_decodes_kafka_records_with_unique_seq_across_partitions(spark):
    records = [
        ("ü".encode(), 0, 1, at(9)),
        (b"first", 1, 0, at(8)),
        (None, 1, 1, at(9)),
    ]
    messages_df = decode_records(
        make_dataframe(spark, RECORD_SCHEMA, records), MESSAGE_SCHEMA
    )
    assert rows(messages_df) == [
        (1, at(8), "first"),
        (65_536, at(9), "ü"),
        (65_537, at(9), None),
    ]


def test_decodes_json_records_with_iso_or_epoch_millis_timestamps(spark):
    values = [
        b'{"user_id": 4, "ts": "1970-01-01T00:00:05"}',
        b'{"ts": 1743292800250}',
        b"no json",
    ]
    records = [(value, partition, 0, at(9)) for partition, value in enumerate(values)]
    events_df = decode_records(
        make_dataframe(spark, RECORD_SCHEMA, records), LOGIN_EVENTS.schema
    )
    assert rows(events_df.select("seq", "user_id", "ts")) == [
        (0, 4, at(5)),
        (1, None, at(1_743_292_800.25)),
        (2, None, None),
    ]

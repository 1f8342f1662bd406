"""Tests that sink writes are idempotent and overwrite only the data they recompute."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from clickweir import storage
from clickweir.cli import discover_plan_commands
from clickweir.functions.time import utc_day
from clickweir.operators.distinct import window_bitmaps
from clickweir.plans.clickstream import page_views
from clickweir.plans.risk.alerts import labelled_alert_feed
from clickweir.plans.traffic.bitmaps import VISITOR_BITMAP, roll_up_bitmaps
from clickweir.plans.traffic.late import hourly_counts_repair
from clickweir.sinks import parts
from clickweir.sinks.days import DayRange, overwrite_day_partitions
from clickweir.sinks.keyed import KeyedTableSpec
from clickweir.sinks.tables import write_by_label
from clickweir.sources.tables import BEHAVIOR_EVENTS
from tests.support import assert_matches_reference_sql, at, make_dataframe, rows

SCHEMA = "key string, value bigint"


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def test_keyed_table_returns_latest_row_per_key(spark, tmp_path):
    table = KeyedTableSpec("latest", SCHEMA, ["key"]).open(spark, str(tmp_path))
    assert rows(table.read()) == []
    table.upsert(make_dataframe(spark, SCHEMA, [("a", 5), ("b", 5), (None, 5)]), 0)
    table.upsert(make_dataframe(spark, SCHEMA, [("b", None), (None, 1)]), 1)
    table.upsert(make_dataframe(spark, SCHEMA, [("a", 99)]), 1)
    assert rows(table.read()) == [(None, 1), ("a", 5), ("b", None)]


def test_compaction_preserves_sums_and_deletes_only_current_process_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parts, "MAX_PARTS", 2)
    table = KeyedTableSpec("sums", SCHEMA, ["key"], {"value": "sum"}).open(
        spark, str(tmp_path)
    )
    with monkeypatch.context() as other_process:
        other_process.setattr(storage, "_claimed", set())
        table.upsert(make_dataframe(spark, SCHEMA, [("a", 100)]), 0)
    previous_run_files = list_parquet_files(tmp_path)
    for batch_id in range(1, 11):
        for _ in range(2):
            table.upsert(make_dataframe(spark, SCHEMA, [("a", 1)]), batch_id)
    assert rows(table.read()) == [("a", 110)]
    assert previous_run_files < list_parquet_files(tmp_path)
    assert {
        int(path.parent.name.split("_")[0]) for path in list_parquet_files(tmp_path)
    } == {0, 7, 9, 10}


def test_upserts_do_not_rewrite_other_day_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "MAX_PARTS", 2)
    schema = "window_end timestamp, cnt bigint"
    table = KeyedTableSpec("hours", schema, ["window_end"], {"cnt": "sum"}).open(
        spark, str(tmp_path)
    )
    table.upsert(make_dataframe(spark, schema, [(at(3600), 5), (at(90_000), 5)]), 0)
    previous_day_files = list_parquet_files(tmp_path / "hours/day=1970-01-01")
    for batch_id in [*range(1, 8), 7]:
        table.upsert(make_dataframe(spark, schema, [(at(90_000), 1)]), batch_id)
    assert (
        previous_day_files
        and list_parquet_files(tmp_path / "hours/day=1970-01-01") == previous_day_files
    )
    assert rows(table.read()) == [(at(3600), 5), (at(90_000), 12)]


def test_uncommitted_and_expired_parts_are_ignored(spark, tmp_path):
    table = parts.VersionedTable(spark, str(tmp_path))
    table.append(0, spark.range(1), as_of=-5, expires=4)
    spark.range(2).write.parquet(f"{tmp_path}/1_1_0_0_9_abc")
    table.append(1, spark.range(7, 8), as_of=3)
    table.append(2, spark.range(9, 10), as_of=4)
    assert (table.contents().as_of, rows(table.contents().rows("id bigint"))) == (
        4,
        [(7,), (9,)],
    )
    assert rows(table.contents(before=2).rows("id bigint")) == [(0,), (7,)]
    assert table.contents(before=1).as_of == -5
    assert table.contents(before=0) is None


def test_scratch_files_use_shared_root_and_are_deleted_on_scope_exit(spark):
    with storage.scratch_scope():
        file, *_ = storage.materialize(spark.range(3)).inputFiles()
        assert storage.get_shared_root(spark).removeprefix("file:") in file
        assert storage.exists(spark, file)
    assert not storage.exists(spark, file)


def test_backfill_cleans_up_scratch_files(spark, odd_dir, tmp_path, hot):
    scratch_dir = storage.new_temp_path(spark, "unused").rpartition("/")[0]
    entries_before = storage.list_folder(spark, scratch_dir)
    assert (
        discover_plan_commands()["hot-items-backfill"](
            spark, odd_dir, str(tmp_path)
        ).count()
        > 0
    )
    assert storage.list_folder(spark, scratch_dir) == entries_before


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert storage.get_shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_creates_temp_checkpoint_dir_once():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(sparkContext=context, conf={})
    assert storage.get_shared_root(local_session) == storage.get_shared_root(
        local_session
    )
    assert len(checkpoint_dirs) == 2 and Path(checkpoint_dirs[1]).is_dir()


def test_rerun_overwrites_day_partitions_including_newly_empty_ones(spark, tmp_path):
    def write_partitions(days_with_rows, value, day_range):
        records = [(at(86_400 * day), value) for day in days_with_rows]
        df = make_dataframe(spark, "ts timestamp, value string", records)
        stored_df = overwrite_day_partitions(
            df, str(tmp_path), utc_day("ts"), df, day_range
        )
        return [(ts.day, text) for ts, text in rows(stored_df)]

    write_partitions(range(4), "old", DayRange())
    rerun_range = DayRange(date(1970, 1, 2), date(1970, 1, 3))
    assert write_partitions([0, 1], "new", rerun_range) == [
        (1, "old"),
        (2, "new"),
        (4, "old"),
    ]
    assert write_partitions([3], "newer", DayRange()) == [
        (1, "old"),
        (2, "new"),
        (4, "newer"),
    ]


def test_write_by_label_overwrites_only_specified_labels(spark, tmp_path):
    initial_df = make_dataframe(spark, SCHEMA, [("a", 1), ("b", 1), ("c", 1)])
    write_by_label(initial_df, str(tmp_path), "key", ["a", "b", "c"])
    result_df = write_by_label(
        make_dataframe(spark, SCHEMA, [("a", 2)]), str(tmp_path), "key", ["a", "b"]
    )
    assert rows(result_df) == [("a", 2), ("c", 1)]


def test_repair_rerun_writes_no_files(spark, odd_dir, tmp_path):
    repaired = rows(hourly_counts_repair(spark, odd_dir, str(tmp_path)))
    files = list_parquet_files(tmp_path)
    assert {row[-1] for row in repaired} == {True, False}
    assert rows(hourly_counts_repair(spark, odd_dir, str(tmp_path))) == repaired
    assert list_parquet_files(tmp_path) == files


def test_rollup_counts_duplicate_bitmaps_once(spark, odd_dir):
    views_df = page_views(BEHAVIOR_EVENTS.read(spark, odd_dir))
    hourly_df = window_bitmaps(views_df, "user_id", VISITOR_BITMAP)
    assert_matches_reference_sql(
        roll_up_bitmaps(hourly_df.union(hourly_df)), "daily_bitmap_visitors", odd_dir
    )


def test_detectors_can_be_selected_by_label_and_rerun(spark, odd_dir, tmp_path, capsys):
    alerts_df = labelled_alert_feed(
        spark, odd_dir, str(tmp_path), ["black", "timeout"], console=True
    )
    printed_labels = [
        line.partition("> ")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert sorted(printed_labels) == [label for label, _, _ in rows(alerts_df)]
    assert set(printed_labels) == {"black", "timeout"}
    rerun_labels = ["black", "login_pair", "login_streak"]
    alerts_df = labelled_alert_feed(spark, odd_dir, str(tmp_path), rerun_labels)
    assert_matches_reference_sql(alerts_df, "labelled_alerts", odd_dir)
    with pytest.raises(ValueError, match="choose detectors"):
        labelled_alert_feed(spark, odd_dir, labels=["unknown"])

"""Test that the CLI parses arguments and passes typed values to jobs."""

from datetime import timedelta

import pytest

from clickweir import cli
from clickweir.sources.streams import KafkaTopic, ParquetFolder, TextFolder
from clickweir.sources.tables import BEHAVIOR_LINES
from tests.support import (
    FileFeed,
    assert_matches_reference_sql,
    at,
    behavior_line,
    rows,
)


def test_parses_durations():
    assert cli.duration("250ms") == timedelta(milliseconds=250)
    assert cli.duration("5m") == timedelta(minutes=5)
    with pytest.raises(ValueError, match="not a duration"):
        cli.duration("5")


def test_parses_source_uris():
    topic = cli.source("kafka://a.example:9092,b.example:9092/clicks?group=reports")
    assert topic == KafkaTopic(
        "a.example:9092,b.example:9092", "clicks", group="reports"
    )
    assert cli.source("text:hdfs:///tills") == TextFolder("hdfs:///tills")
    assert cli.source("/feed?batch_limit=4") == ParquetFolder("/feed", batch_limit=4)


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_plan_commands()) <= set(capsys.readouterr().out.split())


def test_help_shows_defaults_in_cli_syntax(capsys):
    with pytest.raises(SystemExit):
        cli.main(["stream-hot-urls", "--help"])
    assert {"10m", "5s", "stopped|idle|end"} <= set(capsys.readouterr().out.split())


def test_streaming_job_accepts_window_and_options(spark, tmp_path):
    feed = FileFeed(tmp_path / "feed", BEHAVIOR_LINES)
    feed.deliver_lines([behavior_line(5, item=3), behavior_line(5, item=4)])
    path_args = [
        "--source",
        feed.source.path,
        "--output",
        str(tmp_path),
        "--save",
        f"{tmp_path}/top",
    ]
    option_args = "--window-size 2m --window-slide 60s --top 1 --until end --delay forever --strict"
    cli.main(["stream-hot-items", *path_args, *option_args.split()])
    assert rows(spark.read.parquet(f"{tmp_path}/top")) == [
        (at(60), 1, 3, 1),
        (at(120), 1, 3, 1),
    ]


def test_report_accepts_list_argument(spark, odd_dir, tmp_path):
    size_args = "--sizes-log2 29 27 24 20 16".split()
    path_args = ["--data-dir", odd_dir, "--save", f"{tmp_path}/out"]
    cli.main(["visitor-bitmap-collisions", *path_args, *size_args])
    assert_matches_reference_sql(
        spark.read.parquet(f"{tmp_path}/out"), "bitmap_losses", odd_dir
    )


def test_backfill_accepts_date_range(spark, odd_dir, tmp_path, capsys):
    date_args = "--days-first 2025-03-30 --days-last 2025-03-30".split()
    cli.main(
        [
            "hourly-traffic-backfill",
            "--data-dir",
            odd_dir,
            "--output",
            str(tmp_path),
            *date_args,
        ]
    )
    assert [path.name for path in tmp_path.glob("day=*")] == ["day=2025-03-30"]
    assert "bitmap_uv" in capsys.readouterr().out

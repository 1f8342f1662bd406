"""Test column expressions for text, time and bitmaps."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from clickweir.functions import text, time
from clickweir.functions.bitmap import Bitmap
from tests.support import at, make_dataframe, rows


def apply_column_function(spark, column_fn, data_type, values):
    indexed_df = make_dataframe(spark, f"n int, value {data_type}", enumerate(values))
    return [
        result for _, result in rows(indexed_df.select("n", column_fn(F.col("value"))))
    ]


def test_integer_parses_only_in_range_ascii_digits_with_optional_sign(spark):
    valid = {"7": 7, "+007": 7, "\x00-7 \r": -7, str(-(2**63)): -(2**63), "0" * 30: 0}
    invalid = [
        "",
        "+",
        "7.0",
        "7.",
        "1e3",
        "7L",
        "1 2",
        "- 1",
        "７",
        "\x7f7",
        "\xa07",
        str(2**63),
    ]
    assert apply_column_function(spark, text.integer, "string", valid) == list(
        valid.values()
    )
    assert set(apply_column_function(spark, text.integer, "string", invalid)) == {None}


def test_log_timestamps_are_parsed_strictly_as_utc(spark):
    inputs = ["01/01/1970:00:00:05", "29/02/2024:23:59:59"]
    inputs += ["29/02/2025:00:00:00", "1/01/2025:00:00:00"]
    assert apply_column_function(spark, text.log_time, "string", inputs) == [
        at(5),
        at(1_709_251_199),
        None,
        None,
    ]


def test_zone_offsets_are_limited_to_eighteen_hours(spark):
    offsets = {
        "+0800": 28_800,
        "-0330": -12_600,
        "-1800": -64_800,
        "+1801": None,
        "0800": None,
    }
    assert apply_column_function(
        spark, text.zone_offset_seconds, "string", offsets
    ) == list(offsets.values())


def test_format_template_substitutes_values_literally(spark):
    formatted = apply_column_function(
        spark,
        lambda value: text.format_template("%s {{a}} {v}", v=value),
        "string",
        ["{v} $1"],
    )
    assert formatted == ["%s {a} {v} $1"]
    with pytest.raises(ValueError, match="may only use"):
        text.format_template("{unknown}", known=F.lit(1))


def test_window_and_day_bucketing_handles_pre_epoch_timestamps(spark):
    timestamps = [at(-0.000_001), at(0), at(86_400)]
    assert apply_column_function(spark, time.window_end, "timestamp", timestamps) == [
        at(0),
        at(3600),
        at(90_000),
    ]
    days = [date(1969, 12, 31) + timedelta(days=n) for n in range(3)]
    assert apply_column_function(spark, time.utc_day, "timestamp", timestamps) == days
    assert apply_column_function(spark, time.window_day, "timestamp", timestamps) == [
        days[0],
        days[0],
        days[1],
    ]


def test_timestamps_are_formatted_in_utc_with_at_least_one_decimal(spark):
    formatted = apply_column_function(
        spark, time.utc_text, "timestamp", [at(7200), at(0.25)]
    )
    assert formatted == ["1970-01-01 02:00:00.0", "1970-01-01 00:00:00.25"]


def test_default_bitmap_maps_ids_to_known_bit_positions(spark):
    ids = [3124, 108001, 360690, 2**63 - 1, None]
    positions = apply_column_function(
        spark, lambda _: Bitmap().bit("value"), "bigint", ids
    )
    assert positions == [18504072, 526715936, 526715936, 34652922, None]


@pytest.mark.parametrize(
    "bitmap", [Bitmap(2**52, 2**40 + 1), Bitmap(1000, 31), Bitmap(0)]
)
def test_bit_positions_match_reference_polynomial_hash(spark, bitmap):
    def compute_hash(number):
        hash_value = 0
        for character in str(number):
            hash_value = hash_value * bitmap.multiplier + ord(character)
        return hash_value % (bitmap.bits or 2**27)

    ids = [0, -1, 5_001_234_567, -(2**63), 2**63 - 1]
    assert apply_column_function(
        spark, lambda _: bitmap.bit("value"), "bigint", ids
    ) == [compute_hash(n) for n in ids]

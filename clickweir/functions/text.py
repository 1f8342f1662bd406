"""Parse typed values from text fields and format messages. Invalid input parses to null."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feeds treat every character up to and including the space (U+0020) as whitespace.
WHITESPACE = "".join(map(chr, range(ord(" ") + 1)))

# Valid timestamps run from 1970 up to this exclusive bound, 2100-01-01 in epoch seconds.
MAX_PLAUSIBLE_EPOCH_SECONDS = 4_102_444_800

_EPOCH_MILLIS_PATTERN = r"\A-?[0-9]{1,14}\z"
_LOG_TIME_PATTERN = (
    r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_ZONE_OFFSET_PATTERN = r"\A[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)\z"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace."""
    return F.trim(text, F.lit(WHITESPACE))


def integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits that fit the type, ignoring surrounding whitespace."""
    # The cast accepts exactly this format, except that it also treats DEL as whitespace.
    # Failed casts are slow, so skip empty fields and alphabetic text, which sorts after all digits.
    maybe_integer = (text > "") & (text < ":") & ~text.contains("\x7f")
    return F.when(maybe_integer, text.try_cast(data_type))


def epoch_time(text: Column) -> Column:
    """Parse integer epoch seconds as a timestamp from 1970 through 2099."""
    seconds = integer(text)
    return F.when(
        (seconds >= 0) & (seconds < MAX_PLAUSIBLE_EPOCH_SECONDS),
        F.timestamp_seconds(seconds),
    )


def parse_epoch_millis(text: Column) -> Column:
    """Parse integer epoch milliseconds as a timestamp."""
    return F.when(
        text.rlike(_EPOCH_MILLIS_PATTERN), F.timestamp_millis(text.try_cast("bigint"))
    )


def log_time(text: Column) -> Column:
    """Strictly parse ``dd/MM/yyyy:HH:mm:ss`` as a valid UTC timestamp from 1970 through 2099."""
    day, month, hour, minute, second = (
        text.substr(start, 2).try_cast("int") for start in (1, 4, 12, 15, 18)
    )
    year = text.substr(7, 4).try_cast("int")
    ts = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
    return F.when(text.rlike(_LOG_TIME_PATTERN) & year.between(1970, 2099), ts)


def zone_offset_seconds(text: Column) -> Column:
    """Parse a ``+HHMM`` or ``-HHMM`` UTC offset of at most 18 hours into seconds."""
    minutes = text.substr(2, 2).try_cast("int") * 60 + text.substr(4, 2).try_cast("int")
    sign = F.when(text.startswith("-"), -1).otherwise(1)
    return F.when(text.rlike(_ZONE_OFFSET_PATTERN), sign * minutes * 60)


def format_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder with the corresponding column cast to string."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is None:
            continue
        if name not in values:
            raise ValueError(f"{template!r} may only use the fields {sorted(values)}")
        parts.append(values[name].cast("string"))
    return F.concat_ws("", *parts)

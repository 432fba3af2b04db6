"""Arithmetic on `timestamp_ntz` values stored in UTC.

`timestamp_diff`, `date_trunc` and `date_format` convert through the session time zone and return wrong results
around daylight saving transitions. These functions are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    current_timestamp,
    date_format,
    format_string,
    lit,
    minute,
    pmod,
    replace,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
)

_EPOCH = "1970-01-01T00:00:00"
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def periods_between(start: Column, end: Column, period: timedelta) -> Column:
    """Return the number of whole periods between two timestamps, truncated towards zero."""
    return call_function("div", end - start, lit(period))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds with microsecond precision, negative if `end` is before `start`."""
    return periods_between(start, end, timedelta(microseconds=1)) / 1e6


def epoch_micros(ts: Column) -> Column:
    return periods_between(
        lit(_EPOCH).cast("timestamp_ntz"), ts, timedelta(microseconds=1)
    )


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, lit(_EPOCH).cast("timestamp_ntz"))


def utc_now() -> Column:
    """Return the query start time in UTC."""
    return from_epoch_micros(unix_micros(current_timestamp()))


def floor_timestamp(ts: Column, period: timedelta) -> Column:
    """Round `ts` down to the start of its second, minute or other period."""
    remainder = pmod(epoch_micros(ts), lit(period // timedelta(microseconds=1)))
    return timestamp_add("MICROSECOND", -remainder, ts)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` with up to six fractional digits. Other formats and invalid times return null."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_iso_timestamp(ts: Column, fraction: bool = True) -> Column:
    """Format a timestamp like `2025-03-05T21:05:00.25`, omitting fractional seconds if `fraction` is false."""
    text = replace(ts.cast("string"), lit(" "), lit("T"))
    return text if fraction else substring_index(text, ".", 1)


def format_display_time(ts: Column) -> Column:
    """Format a timestamp like `Mar 5, 2025, 09:05 PM`."""
    hour = F.hour(ts)
    am_pm = when(hour < 12, "AM").otherwise("PM")
    time_suffix = format_string(
        ", %02d:%02d %s", (hour + 11) % 12 + 1, minute(ts), am_pm
    )
    return concat(date_format(ts.cast("date"), "MMM d, yyyy"), time_suffix)

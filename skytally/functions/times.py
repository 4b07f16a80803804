"""Timestamp parsing, bucketing and formatting. All results are independent of the session time zone."""

from __future__ import annotations

import zoneinfo
from datetime import timedelta
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Bangkok"

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Epoch seconds at which the years 1 and 10000 begin.
_MIN_EPOCH_SECOND = -62_135_596_800
_END_EPOCH_SECOND = 253_402_300_800

_LOCAL_TIME_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}\z"

# The common format, which Spark can parse without normalization.
_FULL_UTC_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"

# Both patterns capture the date, the hours and minutes, the seconds and the offset.
_ISO_TIME_PATTERN = (
    r"^(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d)(?::(\d\d(?:\.\d+)?))?(?:Z|([+-]\d\d:\d\d))?\z"
)
_EXPORTED_TIME_PATTERN = r"^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(?::(\d\d(?:\.\d{1,6})?))?(?:Z|([+-]\d\d:\d\d))?)?\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_number(instant: Column | str, period: timedelta) -> Column:
    """Return the index of the fixed-length period containing `instant`, counted from the Unix epoch."""
    return floor_div(F.unix_micros(instant), to_micros(period))


def periods_within(
    instant: Column | str, period: timedelta, tolerance: timedelta
) -> Column:
    """Return the indices of all periods that overlap the inclusive range `instant` +/- `tolerance`."""
    first, last = (
        floor_div(
            F.unix_micros(instant) + sign * to_micros(tolerance), to_micros(period)
        )
        for sign in (-1, 1)
    )
    return F.sequence(first, last)


def hour_number(instant: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch, so that adjacent hours differ by one."""
    return period_number(instant, HOUR)


def hour_start(epoch_hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_seconds(epoch_hour * 3600)


def hour_of_day(epoch_hour: Column) -> Column:
    """Return the UTC hour of day (0 to 23) of an epoch hour."""
    return F.pmod(epoch_hour, F.lit(24)).cast("int")


def utc_date(instant: Column | str) -> Column:
    """Return the date in UTC."""
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def local_date(instant: Column | str, zone: Column) -> Column:
    """Return the local date in the given time zone."""
    return utc_date(F.from_utc_timestamp(instant, zone))


def _format_time_field(instant: Column | str, unit: timedelta, modulus: int) -> Column:
    value = F.pmod(period_number(instant, unit), F.lit(modulus))
    return F.lpad(value.cast("string"), len(str(modulus - 1)), "0")


def date_text(instant: Column | str) -> Column:
    """Format the UTC date, e.g. `2025-04-05`."""
    return utc_date(instant).cast("string")


def hour_text(instant: Column | str) -> Column:
    """Format the UTC hour of day, e.g. `07`."""
    return _format_time_field(instant, HOUR, 24)


def _format_iso_seconds(instant: Column | str) -> Column:
    time_parts = [
        hour_text(instant),
        _format_time_field(instant, MINUTE, 60),
        _format_time_field(instant, SECOND, 60),
    ]
    return F.concat(date_text(instant), F.lit("T"), F.concat_ws(":", *time_parts))


def iso_text(instant: Column | str) -> Column:
    """Format the UTC timestamp with microseconds and no zone suffix, e.g. `2025-04-05T07:15:02.000000`."""
    fraction = _format_time_field(instant, timedelta(microseconds=1), 1_000_000)
    return F.concat(_format_iso_seconds(instant), F.lit("."), fraction)


def format_compact_timestamp(instant: Column | str) -> Column:
    """Format the UTC timestamp for use in object keys, e.g. `20250405T071502`."""
    return F.translate(_format_iso_seconds(instant), "-:", "")


def _parse_timestamp(text: Column, text_with_zone: Column) -> Column:
    """Parse a timestamp, or return null if its UTC year is outside 1 to 9999. Only boundary years need checking."""
    instant = text_with_zone.try_cast("timestamp")
    is_in_range = text.between("0002", "9999") | F.unix_seconds(instant).between(
        _MIN_EPOCH_SECOND, _END_EPOCH_SECOND - 1
    )
    return F.when(is_in_range, instant)


def epoch_to_utc(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    is_in_range = (seconds >= _MIN_EPOCH_SECOND) & (seconds < _END_EPOCH_SECOND)
    return F.when(is_in_range, F.timestamp_micros(F.rint(seconds * 1e6).cast("long")))


def local_to_utc(text: Column, zone: Column | str = DEFAULT_ZONE) -> Column:
    """Parse a local time such as `2025-04-05 7:15` in `zone`. Return null for invalid times or other formats.

    A time in a gap or overlap, such as a DST change, uses the offset in effect before the transition.
    """
    if isinstance(zone, str) and zone != DEFAULT_ZONE and zone not in _iana_zones():
        raise ValueError(f"Not an IANA time zone: {zone!r}")
    return F.when(
        text.rlike(_LOCAL_TIME_PATTERN),
        _parse_timestamp(text, F.concat(text, F.lit(":00 "), F.lit(zone))),
    )


def _parse_iso(text: Column, pattern: str) -> Column:
    # Missing components produce empty groups, e.g. `2025-04-05 : UTC`, which are then filled with zeros.
    normalized = F.regexp_replace(text, pattern, "$1 $2:$3 UTC$4")
    with_time = F.replace(normalized, F.lit(" :"), F.lit(" 00:00:"))
    fallback_ts = _parse_timestamp(
        text, F.replace(with_time, F.lit(": "), F.lit(":00 "))
    )
    fast_path_ts = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(_FULL_UTC_TIME_PATTERN), fast_path_ts).when(
        text.rlike(pattern), fallback_ts
    )


def iso_to_utc(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with optional seconds, fraction and offset. The offset defaults to UTC."""
    return _parse_iso(text, _ISO_TIME_PATTERN)


def exported_to_utc(text: Column) -> Column:
    """Parse an exported timestamp: ISO 8601 with up to microsecond precision, or a date only (midnight UTC)."""
    return _parse_iso(text, _EXPORTED_TIME_PATTERN)


@cache
def _iana_zones() -> list[str]:
    return sorted(zoneinfo.available_timezones())


def is_known_zone(zone: Column) -> Column:
    """Check whether `zone` is an IANA time zone that Spark supports."""
    is_supported = (
        F.concat(F.lit("2000-01-01 00:00:00 "), zone).try_cast("timestamp").isNotNull()
    )
    return is_supported & F.array_contains(
        F.split(F.lit(",".join(_iana_zones())), ","), zone
    )

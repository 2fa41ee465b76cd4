"""Expressions for dates and timezone-naive (wall-clock) timestamps.

None of them depend on the session time zone, so timestamps in a daylight saving gap or overlap
are preserved as written.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex for each datetime pattern field.
_FIELD_PATTERNS = {
    "yyyy": r"(?<year>(?!0000)\d{4})",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
    "HH": r"(?<hour>\d\d)",
    "H": r"(?<hour>\d\d?)",
    "mm": r"(?<minute>\d\d)",
    "ss": r"(?<second>\d\d)",
    "SSS": r"(?<fraction>\d{1,3})",
    "SSSSSS": r"(?<fraction>\d{1,6})",
}
# Fields in ISO order, each mapped to its leading separator.
_ISO_FIELD_SEPARATORS = {
    "year": "",
    "month": "-",
    "day": "-",
    "hour": " ",
    "minute": ":",
    "second": ":",
    "fraction": ".",
}
# Formats that Spark can cast directly.
_ISO_FORMAT = re.compile(r"yyyy-MM-dd(( |'T')HH:mm:ss(\.S+)?('Z')?)?")


def parse_timestamp(text: Column, *formats: str) -> Column:
    """Parse a string as `timestamp_ntz`; null unless it is valid and exactly matches a format.

    Formats are Spark datetime patterns made of numeric fields and literal text.
    """
    return F.coalesce(*(_to_iso_format(text, pattern) for pattern in formats)).try_cast(
        "timestamp_ntz"
    )


def parse_date(text: Column, *formats: str) -> Column:
    """Parse a string as a date, using the same rules as `parse_timestamp`."""
    return parse_timestamp(text, *formats).cast("date")


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the date of a timestamp."""
    return F.to_date(timestamp)


def truncate_to_week(timestamp: Column | str) -> Column:
    """Return the Monday on or before a timestamp or date."""
    return F.trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month for a timestamp or date."""
    return F.trunc(truncate_to_day(timestamp), "month")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return truncate_to_day(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole wall-clock seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def seconds_since_year_one(timestamp: Column) -> Column:
    """Return the whole seconds since 0001-01-01 00:00:00; never negative."""
    return seconds_between(F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"), timestamp)


def _to_iso_format(text: Column, pattern: str) -> Column:
    """Convert a string to ISO format, returning null if it doesn't match `pattern`."""
    regex = _format_to_regex(pattern)
    if _ISO_FORMAT.fullmatch(pattern):
        return F.when(text.rlike(regex), text)
    replacement = "".join(
        f"{sep}${{{name}}}"
        for name, sep in _ISO_FIELD_SEPARATORS.items()
        if f"<{name}>" in regex
    )
    return F.when(text.rlike(regex), F.regexp_replace(text, regex, replacement))


def _format_to_regex(pattern: str) -> str:
    """Convert a datetime pattern to an anchored regex."""

    def token_to_regex(token: re.Match) -> str:
        if not token[0].isalpha():
            return re.escape(token[0].strip("'"))
        if token[0] not in _FIELD_PATTERNS:
            raise ValueError(
                f"unsupported field {token[0]!r} in the format {pattern!r}"
            )
        return _FIELD_PATTERNS[token[0]]

    return "^" + re.sub(r"'[^']*'|([A-Za-z])\1*|.", token_to_regex, pattern) + r"\z"

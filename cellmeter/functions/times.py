"""Timestamp parsing, formatting and bucketing. Parsers return null for malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

MESSAGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
MINUTE_FORMAT = "yyyy-MM-dd HH:mm"

# Spark's cast also accepts a bare year, surrounding whitespace and zone names, so validate the format first.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:\z|[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)"
_UTC_SUFFIX = r"Z?\z"
_ZONE_SUFFIX = r"(?:Z|[+-]\d\d:\d\d)?\z"
_COMPACT_TIMESTAMP_PATTERN = r"\A(?!0000)(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z"


def window_start(timestamp: Column | str, window_seconds: int) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned window, including for dates before 1970."""
    if window_seconds <= 0:
        raise ValueError(f"a window must last at least a second, not {window_seconds}")
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(window_seconds))
    )


def parse_iso_time(text: Column | str, ignore_offset: bool = False) -> Column:
    """Parse an ISO date or timestamp (space or ``T`` separator, optional fractional seconds and ``Z``).

    With ``ignore_offset``, ``+HH:MM`` or ``-HH:MM`` is accepted in place of ``Z`` and discarded. The
    wall-clock time is kept because usage is billed on the subscriber's local calendar day.
    """
    suffix = _ZONE_SUFFIX if ignore_offset else _UTC_SUFFIX
    return F.regexp_substr(text, F.lit(f"{_TIMESTAMP_PATTERN}(?={suffix})")).try_cast(
        "timestamp"
    )


def parse_compact_time(text: Column | str) -> Column:
    """Parse a ``yyyyMMddHHmmss`` timestamp of exactly 14 digits; null if invalid."""
    iso_text = F.regexp_replace(text, _COMPACT_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6")
    return F.when(
        F.rlike(text, F.lit(_COMPACT_TIMESTAMP_PATTERN)), iso_text.try_cast("timestamp")
    )

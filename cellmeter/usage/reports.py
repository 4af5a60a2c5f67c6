"""Validate requests for a subscriber's usage over a time range and build the responses."""

import re
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.fields import with_pushdown_barrier
from cellmeter.functions.times import parse_compact_time
from cellmeter.operators.keyed import aggregate
from cellmeter.operators.skew import HotKeys, skewed_join

# Error messages that clients of the usage service depend on, in validation order.
MISSING_PARAMETERS = "Missing required parameters: msisdn, start_time, end_time"
BAD_TIME_FORMAT = "Invalid datetime format. Use YYYYMMDDhhmmss"
REVERSED_BOUNDS = "start_time must be before end_time"

# Usage types measured in seconds (matched case-insensitively); all others are measured in bytes.
CALL_TYPES = ("voice", "video_call")

_RANGE_KEYS = ["msisdn", "first_date", "last_date"]


class BadRequestError(ValueError):
    """Raised for invalid lookup parameters, with the usage service's error message."""


def parse_request_dates(
    msisdn: str, start_time: str, end_time: str
) -> tuple[date, date]:
    """Parse a request's ``yyyyMMddHHmmss`` bounds into dates. Raise ``BadRequestError`` if it is invalid."""
    if not (msisdn and start_time and end_time):
        raise BadRequestError(MISSING_PARAMETERS)
    dates = _parse_date(start_time), _parse_date(end_time)
    if start_time > end_time:
        raise BadRequestError(REVERSED_BOUNDS)
    return dates


def look_up_usage(
    daily: DataFrame, msisdn: str, start_time: str, end_time: str
) -> DataFrame:
    """Return a subscriber's rows in the inclusive date range. Both predicates are pushed down to the scan."""
    dates = parse_request_dates(msisdn, start_time, end_time)
    return daily.filter((daily.msisdn == msisdn) & daily.usage_date.between(*dates))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``status``, ``error`` and, for valid requests, ``first_date`` and ``last_date``."""
    error_sql = f"""CASE
        WHEN '' IN (nvl(msisdn, ''), nvl(start_time, ''), nvl(end_time, ''))
            THEN '{MISSING_PARAMETERS}'
        WHEN start_ts IS NULL OR end_ts IS NULL THEN '{BAD_TIME_FORMAT}'
        WHEN start_ts > end_ts THEN '{REVERSED_BOUNDS}'
    END"""
    parsed = with_pushdown_barrier(
        requests,
        {
            "start_ts": parse_compact_time("start_time"),
            "end_ts": parse_compact_time("end_time"),
        },
    )
    return parsed.withColumn("error", F.expr(error_sql)).selectExpr(
        *requests.columns,
        "IF(error IS NULL, 200, 400) AS status",
        "error",
        "IF(error IS NULL, date(start_ts), NULL) AS first_date",
        "IF(error IS NULL, date(end_ts), NULL) AS last_date",
    )


def usage_entry() -> Column:
    """Build the response struct for a daily usage row. A total that overflows 64 bits becomes null."""
    is_call = f"lower(usage_type) IN {CALL_TYPES}"
    return F.expr(f"""struct(
            IF({is_call}, 'call', 'data') AS category,
            usage_type,
            IF({is_call}, nvl(total_call_seconds, 0),
               try_add(nvl(total_up_bytes, 0), nvl(total_down_bytes, 0))) AS total,
            IF({is_call}, 'seconds', 'bytes') AS measure,
            concat(string(usage_date), ' 00:00:00') AS start_time)""")


def collect_requested_periods(
    requests: DataFrame, max_periods: int = 100
) -> list[tuple[date, date]]:
    """Return sorted, non-overlapping date ranges that cover all valid requests.

    Ranges beyond ``max_periods`` are merged into the last one. The driver collects only one row per
    distinct start date, which bounds the result size.
    """
    valid_requests = validate_requests(requests).filter("error IS NULL")
    periods = []
    for start, end in sorted(
        aggregate(valid_requests, ["first_date"], last_date="max(last_date)").collect()
    ):
        if periods and (start <= periods[-1][1] or len(periods) == max_periods):
            periods[-1] = periods[-1][0], max(end, periods[-1][1])
        else:
            periods.append((start, end))
    return periods


def build_usage_responses(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Return every request with its ``status``, ``error``, ``usage`` entries and ``usage_count``.

    Usage is computed once per distinct subscriber and date range, however often it is requested.
    """
    validated = validate_requests(requests)
    ranges = validated.filter("error IS NULL").select(*_RANGE_KEYS)
    date_bounds = aggregate(
        ranges,
        [F.expr("msisdn AS asked")],
        since="min(first_date)",
        until="max(last_date)",
    )
    is_requested = F.expr("msisdn = asked AND usage_date BETWEEN since AND until")
    requested_usage = daily.join(date_bounds, is_requested, "left_semi")

    # Group each subscriber's rows into monthly arrays, so a range joins to one row per month of
    # history and scans only the arrays of the months it overlaps.
    monthly_usage = aggregate(
        requested_usage.withColumn("entry", usage_entry()),
        ["msisdn", F.trunc("usage_date", "month").alias("month")],
        days="sort_array(collect_list(struct(usage_date, usage_type, entry)))",
    )
    overlapping_months = (
        HotKeys.find(requests, ["msisdn"])
        .join(ranges.distinct(), monthly_usage)
        .filter("month BETWEEN trunc(first_date, 'month') AND last_date")
        .selectExpr(
            *_RANGE_KEYS,
            "month",
            "filter(days, day -> day.usage_date BETWEEN first_date AND last_date).entry AS entries",
        )
    )
    usage_by_range = aggregate(
        overlapping_months,
        _RANGE_KEYS,
        found="flatten(sort_array(collect_list(struct(month, entries))).entries)",
    )
    return (
        skewed_join(validated, usage_by_range, _RANGE_KEYS, "left")
        .withColumn("usage", F.expr("IF(error IS NULL, nvl(found, array()), NULL)"))
        .select(
            *requests.columns,
            "status",
            "error",
            "usage",
            F.array_size("usage").alias("usage_count"),
        )
    )


def response_document() -> Column:
    """Build the JSON response body for a row from ``build_usage_responses``."""
    return F.expr("""IF(error IS NULL,
              to_json(struct(msisdn, start_time, end_time, usage, usage_count AS count)),
              to_json(struct(error)))""")


def _parse_date(text: str) -> date:
    if not re.fullmatch("[0-9]{14}", text):
        raise BadRequestError(BAD_TIME_FORMAT)
    try:
        return datetime.fromisoformat(f"{text[:8]}T{text[8:]}").date()
    except ValueError as error:
        raise BadRequestError(BAD_TIME_FORMAT) from error

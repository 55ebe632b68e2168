"""SQL date and time expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType

from cohort_courier.functions.text import literal
from cohort_courier.settings import BadTimePolicy

_SECONDS_PER_DAY = 86_400
_CLOCK_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"
_TIME_ZONE_PATTERN = r":[0-9]+(\.[0-9]*)? *[A-Za-z+-]"


def utc_timestamp(
    expr: str,
    data_type: DataType,
    column_name: str,
    on_bad_time: BadTimePolicy = "fail",
) -> str:
    """Convert a date, timestamp_ntz or string to a timestamp. `column_name` is used in parse error messages."""
    if isinstance(data_type, DateType):
        return timestamp_from_date_and_seconds(expr)
    if isinstance(data_type, TimestampNTZType):
        return _ntz_to_utc(expr)
    if isinstance(data_type, StringType):
        parsed_as_utc = _ntz_to_utc(f"try_cast({expr} AS timestamp_ntz)")
        parsed_expr = f"IF({expr} RLIKE r'{_TIME_ZONE_PATTERN}', try_cast({expr} AS timestamp), {parsed_as_utc})"
        return apply_bad_time_policy(parsed_expr, expr, column_name, on_bad_time)
    return f"CAST({expr} AS timestamp)"


def apply_bad_time_policy(
    parsed_expr: str, raw_expr: str, column_name: str, on_bad_time: BadTimePolicy
) -> str:
    """Return `parsed_expr`, which is null for malformed input. Under the "fail" policy, such input fails the job.

    The error includes the column name but, unlike a cast error, does not expose the value.
    """
    if on_bad_time == "null":
        return parsed_expr
    message = literal(f"column {column_name} holds a malformed time")
    return f"coalesce({parsed_expr}, IF(trim({raw_expr}) != '', raise_error({message}), NULL))"


def parse_clock_seconds(expr: str) -> str:
    """Parse a strict HH:mm or HH:mm:ss string to seconds since midnight, or null for any other format."""
    hours, minutes, seconds = (
        f"CAST(substr({expr}, {start}, 2) AS int)" for start in (1, 4, 7)
    )
    total_seconds = (
        f"{hours} * 3600 + {minutes} * 60 + IF(octet_length({expr}) > 5, {seconds}, 0)"
    )
    return f"IF({expr} RLIKE r'{_CLOCK_TIME_PATTERN}', {total_seconds}, NULL)"


def timestamp_from_date_and_seconds(date: str, seconds: str = "0") -> str:
    """Build a timestamp from a date and the number of seconds since midnight."""
    return f"timestamp_seconds(unix_date({date}) * {_SECONDS_PER_DAY}L + {seconds})"


def add_days(timestamp: str, days: str) -> str:
    """Add days to a timestamp, treating each day as exactly 24 hours."""
    return f"timestamp_micros(unix_micros({timestamp}) + ({days}) * {_SECONDS_PER_DAY * 1_000_000}L)"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY}) AS int))"


def _ntz_to_utc(timestamp_ntz: str) -> str:
    # A cast would apply the session time zone; the interval since the epoch is independent of it.
    return f"timestamp_seconds(CAST({timestamp_ntz} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(18, 6)))"

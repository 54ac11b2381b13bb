"""``TIMESTAMP_NTZ`` arithmetic that is independent of the Spark session time zone.

``date_trunc``, ``timestamp_diff`` and ``unix_timestamp`` convert through the session time zone and shift
timestamps that fall into a daylight-saving gap, so the library uses these helpers instead.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    hour,
    lit,
    try_to_timestamp,
    unix_micros,
)

from faretrail.settings import DEFAULT_SITE, Site

SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_ISO_TIMESTAMP = (
    r"\A\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def in_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_micros(col_name: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return expr(
        f"CAST(CAST({col_name} - {_EPOCH} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"
    )


def from_micros(col_name: str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return expr(f"{_EPOCH} + {_MICROSECOND} * {col_name}")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the time from ``start_col`` to ``end_col``, truncated to whole seconds."""
    return expr(f"({end_col} - {start_col}) div INTERVAL 1 SECOND")


def local_time(col_name: str, site: Site = DEFAULT_SITE) -> Column:
    """Convert a timestamp column to local time using the site's fixed UTC offset."""
    return expr(f"{col_name} + INTERVAL {site.offset_hours:d} HOURS")


def local_date(col_name: str, site: Site = DEFAULT_SITE) -> Column:
    """Extract the date of a timestamp column in the site's local time."""
    return local_time(col_name, site).cast("date")


def local_hour(col_name: str, site: Site = DEFAULT_SITE) -> Column:
    """Extract the hour (0-23) of a timestamp column in the site's local time."""
    return hour(local_time(col_name, site))


def hour_start(col_name: str) -> Column:
    """Truncate a timestamp column to the hour."""
    return expr(
        f"CAST(CAST({col_name} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({col_name}))"
    )


def period_number(col_name: str, window_size: timedelta) -> Column:
    """Return the index of the tumbling window containing the timestamp; adjacent windows differ by 1."""
    interval = f"INTERVAL {in_micros(window_size)} MICROSECONDS"
    return expr(f"({col_name} - TIMESTAMP_NTZ '0000-01-01 00:00:00') div {interval}")


def parse_timestamp(col_name: str, pattern: str | None = None) -> Column:
    """Parse a string column as a UTC timestamp, returning null for incomplete or invalid values.

    Uses the Spark datetime ``pattern`` if given, otherwise ISO 8601 with either ``T`` or a space as the
    separator. Values without a time zone are assumed to be UTC.
    """
    if pattern:
        as_utc = try_to_timestamp(concat(col_name, lit("|Z")), lit(f"{pattern}|X"))
        parsed = coalesce(as_utc, try_to_timestamp(col_name, lit(pattern)))
        return expr(_EPOCH) + expr(_MICROSECOND) * unix_micros(parsed)
    return expr(f"""
        CASE WHEN NOT {col_name} RLIKE r'{_ISO_TIMESTAMP}' THEN NULL
             WHEN substr({col_name}, -6, 1) IN ('+', '-')
             THEN try_cast(left({col_name}, length({col_name}) - 6) AS TIMESTAMP_NTZ)
                  - make_dt_interval(0, int(substr({col_name}, -5, 2)), int(substr({col_name}, -2)))
                    * IF(substr({col_name}, -6, 1) = '-', -1, 1)
             ELSE try_cast(trim(TRAILING 'Z' FROM {col_name}) AS TIMESTAMP_NTZ)
        END""")

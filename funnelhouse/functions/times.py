"""Date and time arithmetic on TIMESTAMP_NTZ values.

Spark's `date_trunc`, `timestampdiff` and `unix_*` interpret TIMESTAMP_NTZ values in the session
time zone, which shifts them around DST transitions. These helpers do not depend on that time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    trunc,
    unix_date,
    when,
    year,
)

from funnelhouse.functions.columns import ColumnOrName, as_column

LOCAL_ZONE = "Europe/Madrid"

# The source systems use dates in 1970 and 1980 as placeholders for "unknown".
LAST_PLACEHOLDER_YEAR = 1980


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def interval(days: int = 0, hours: int = 0, minutes: int = 0) -> Column:
    """Create a fixed-length day-time interval."""
    return expr(f"make_dt_interval({days:d}, {hours:d}, {minutes:d})")


def to_local_time(utc_time: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local wall-clock time."""
    return convert_timezone(lit("UTC"), lit(LOCAL_ZONE), utc_time)


def local_time_sql(utc_time: str) -> str:
    """Return the SQL expression for `to_local_time`."""
    return f"convert_timezone('UTC', '{LOCAL_ZONE}', {utc_time})"


def nullify_placeholder_time(timestamp: ColumnOrName) -> Column:
    """Replace placeholder timestamps that mean "unknown" with null."""
    return when(year(timestamp) > LAST_PLACEHOLDER_YEAR, as_column(timestamp))


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the calendar date."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return trunc(truncate_to_day(timestamp), "month")


def truncate_to_quarter(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar quarter."""
    return trunc(truncate_to_day(timestamp), "quarter")


def period_index(timestamp: ColumnOrName, days: int) -> Column:
    """Return the timestamp's period index, counting periods of `days` days from the Unix epoch."""
    return floor(unix_date(truncate_to_day(timestamp)) / days)


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Return the start of the hour."""
    return truncate_to_day(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return wall-clock seconds from `start` to `end` as an exact decimal, including fractions."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def descending_time_key(timestamp: ColumnOrName) -> Column:
    """Return an ascending sort key that puts the latest timestamp first, for use in a struct."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) - as_column(timestamp)

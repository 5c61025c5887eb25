"""Date and time arithmetic on `timestamp_ntz` values, treating every day as 24 hours.

`date_trunc`, `timestampdiff` and `unix_timestamp` use the session time zone and shift timestamps that fall within a
daylight saving transition. The functions in this module do not.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used to timestamp a run's rows."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Passing the datetime directly to `lit` would apply a time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_minutes(time: Column) -> Column:
    """Return the number of minutes since 1970-01-01 00:00, rounded down."""
    return (
        F.unix_date(time.cast("date")).cast("bigint") * MINUTES_PER_DAY
        + F.hour(time) * 60
        + F.minute(time)
    )


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from `start` to `end`, rounded down. Assumes `start` is on a minute boundary."""
    return epoch_minutes(end) - epoch_minutes(start)


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(time.cast("date"), "month")


def is_weekend(time: Column) -> Column:
    """Return true if the timestamp falls on a Saturday or Sunday."""
    return F.weekday(time.cast("date")) >= 5


def ntz_to_instant(time: Column) -> Column:
    """Convert `timestamp_ntz` to the `timestamp` type watermarks require, assuming UTC and truncating to the minute."""
    return F.timestamp_seconds(epoch_minutes(time) * 60)


def instant_to_ntz(instant: Column) -> Column:
    """Convert `timestamp` to `timestamp_ntz` in UTC. This is the inverse of `ntz_to_instant`."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + F.unix_seconds(
        instant
    ) * F.expr("INTERVAL '1' SECOND")

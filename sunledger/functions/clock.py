"""Wall-clock arithmetic on TIMESTAMP_NTZ.

Several of Spark's date functions convert through the session time zone, which
shifts timestamps that fall in a DST gap. These helpers avoid that conversion.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def truncate_to_month(moment: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(moment), "month")


def truncate_to_period(moment: Column | str, grain: str) -> Column:
    """Truncate a timestamp to a date at `day` or `month` grain."""
    return {"day": F.to_date, "month": truncate_to_month}[grain](moment)


def to_epoch_hour(moment: Column | str) -> Column:
    """Return whole wall-clock hours since 1970, so consecutive hours differ by one."""
    return F.unix_date(F.to_date(moment)).cast("bigint") * 24 + F.hour(moment)


def from_epoch_hour(epoch_hour: Column | str) -> Column:
    """Convert an epoch hour to a timestamp. Inverse of `to_epoch_hour`."""
    return F.timestamp_add(
        "HOUR", epoch_hour, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def from_epoch_millis(epoch_millis: Column) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("MILLISECOND", epoch_millis, from_epoch_hour(F.lit(0)))


def start_of_day(date: Column) -> Column:
    return date.cast("timestamp_ntz")


def is_before_day(day: datetime.date, moment: str = "ts") -> Column:
    """Check whether the timestamp column `moment` is before the start of `day`."""
    return F.col(moment) < start_of_day(F.lit(day))


def combine_date_and_hour(date: Column, time: Column) -> Column:
    """Build a timestamp from a date and an `HH:00:00` string."""
    return F.timestamp_add("HOUR", time.substr(1, 2).cast("int"), start_of_day(date))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` string, returning null for other formats and invalid dates."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_datetime(text: Column) -> Column:
    """Parse a `yyyy-MM-ddTHH:mm:ss` string as TIMESTAMP_NTZ, returning null for anything else."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )

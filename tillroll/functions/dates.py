"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PARTITION_COLUMNS = ("year", "month", "day")

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_TIMESTAMP_WITH_OFFSET_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)? ?[+-]\d{2}:\d{2}\z"
)


def strict_date(text: Column) -> Column:
    """Parse a valid calendar date in exact YYYY-MM-DD format. Return null for anything else."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def strict_utc_time(text: Column) -> Column:
    """The UTC time of text like ``2022-01-20 07:00:00.000000 -05:00``, else null."""
    instant = F.when(
        text.rlike(_TIMESTAMP_WITH_OFFSET_PATTERN), text.try_cast("timestamp_ltz")
    )
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_ntz_literal("1970-01-01")
    )


def timestamp_ntz_literal(text: str) -> Column:
    """Build a ``timestamp_ntz`` literal from text like ``2022-09-01`` or ``2022-09-01 12:30``."""
    return F.lit(text).cast("timestamp_ntz")


def date_to_partition_values(date_col: Column) -> dict[str, Column]:
    """Split a date into zero-padded year, month and day partition values."""
    parts = F.split(date_col.cast("string"), "-")
    return {name: parts[index] for index, name in enumerate(DATE_PARTITION_COLUMNS)}


def date_from_partition_values() -> Column:
    """Build a date from the ``year``, ``month`` and ``day`` partition columns."""
    return F.concat_ws("-", *DATE_PARTITION_COLUMNS).cast("date")


def week_start(moment: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(moment.cast("date"), "week")


def month_start(moment: Column) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(moment.cast("date"), "month")


def floor_timestamp(moment: Column, minutes: int) -> Column:
    """Round ``moment`` down to a multiple of ``minutes`` since midnight."""
    minute_of_day = F.hour(moment) * 60 + F.minute(moment)
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(mins=minute_of_day - minute_of_day % minutes)


def next_midnight(moment: Column) -> Column:
    """Return the date of the first midnight at or after ``moment``."""
    return F.date_add((moment - F.expr("INTERVAL 1 MICROSECOND")).cast("date"), 1)

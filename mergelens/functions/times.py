"""Calendar and duration expressions over ``timestamp_ntz``.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, by weekday index.
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = range(7)


def weekday_index(time: Column) -> Column:
    """Return the weekday index, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(time.cast("date")) - 1


def weekday_name(index: Column) -> Column:
    """Return the full English name for a weekday index."""
    return F.get(F.lit(list(WEEKDAYS)), index.cast("int"))


def hour_start(time: Column) -> Column:
    """Truncate ``time`` to the hour."""
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def week_start(time: Column) -> Column:
    """Return the date of the Sunday on or before ``time``."""
    return F.date_sub(time.cast("date"), weekday_index(time))


def month_start(time: Column) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(time.cast("date"), "month")


def to_hours(duration: Column) -> Column:
    """Convert an interval to unrounded hours."""
    return duration.cast("decimal(18, 6)").cast("double") / 3600


def _to_whole_seconds(time: Column) -> Column:
    """Return whole seconds since year 1, an epoch chosen so that truncation always rounds down."""
    return (time - F.lit("0001-01-01").cast("timestamp_ntz")).cast("long")


def cycle_time_hours(created_at: Column, merged_at: Column) -> Column:
    """Return signed hours from creation to merge, to two decimal places, or null if either timestamp is null.

    Both timestamps are truncated to whole seconds. Hundredths of an hour are rounded as a double, with ties
    away from zero, so 3618 seconds gives 1.0 whereas ``round(hours, 2)`` would give 1.01.
    """
    hundredths = (
        (_to_whole_seconds(merged_at) - _to_whole_seconds(created_at)) / 3600 * 100
    )
    return F.signum(hundredths).cast("long") * F.floor(F.abs(hundredths) + 0.5) / 100


def to_hundredths(hours: Column) -> Column:
    """Convert hours with two decimal places to an exact integer number of hundredths."""
    return F.rint(hours * 100).cast("long")

"""Calendar arithmetic on dates and timezone-naive (TIMESTAMP_NTZ) timestamps.

Many Spark time functions convert through the session time zone, which shifts wall-clock times that fall in a
daylight saving gap. These functions avoid that conversion, so results are independent of the time zone.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    datediff,
    expr,
    floor,
    least,
    lit,
    pmod,
    trunc,
    unix_micros,
    when,
)

from tallyhouse.feeds import TIMESTAMP
from tallyhouse.functions import ColumnOrName, to_column

EPOCH = datetime(1970, 1, 1)
REFERENCE_MONDAY = date(1970, 1, 5)


def timestamp(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast(TIMESTAMP)


def date_array(dates: Sequence[date]) -> Column:
    """Build an array literal of dates."""
    literals = ", ".join(f"date'{day.isoformat()}'" for day in dates)
    return expr(f"array({literals})").cast("array<date>")


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(ts: ColumnOrName) -> Column:
    """Return wall-clock microseconds since the Unix epoch."""
    return call_function(
        "div", to_column(ts) - timestamp(EPOCH), expr("interval 1 microsecond")
    )


def to_utc_timestamp_ntz(instant: ColumnOrName) -> Column:
    """Convert an instant, such as a file modification time, to a TIMESTAMP_NTZ in UTC."""
    return timestamp(EPOCH) + unix_micros(instant) * expr("interval 1 microsecond")


def period_index(ts: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window of size `duration` that contains `ts`."""
    ts_micros = epoch_micros(ts)
    period_micros = lit(to_micros(duration))
    return call_function(
        "div", ts_micros - pmod(ts_micros, period_micros), period_micros
    )


def truncate_to_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp(EPOCH) + period_index(ts, timedelta(hours=1)) * expr(
        "interval 1 hour"
    )


def to_calendar_date(ts: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return to_column(ts).cast("date")


def month_start(ts: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(to_calendar_date(ts), "month")


def business_day_index(day: ColumnOrName) -> Column:
    """Return a running weekday count through `day`. Subtract two indexes to count the weekdays between dates."""
    day_offset = datediff(day, lit(REFERENCE_MONDAY))
    return (
        floor(day_offset / 7) * 5 + least(pmod(day_offset, lit(7)) + 1, lit(5))
    ).cast("int")


def weekdays(start_date: date, end_date: date) -> list[date]:
    """List the weekdays (Monday to Friday) from `start_date` to `end_date`, inclusive."""
    dates = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [day for day in dates if day.weekday() < 5]


def first_on_or_after(day: ColumnOrName, dates: Sequence[date]) -> Column:
    """Return the earliest of `dates` on or after `day`, or null if there is none."""
    return coalesce(
        *(
            when(to_column(day) <= lit(candidate), lit(candidate))
            for candidate in sorted(dates)
        )
    )

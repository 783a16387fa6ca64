"""Date and duration functions for timestamps without a time zone (TIMESTAMP_NTZ).

Values are never converted to zoned timestamps, so results are independent of the session time
zone and its daylight saving transitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3600, 86400


def timestamp_ntz_lit(value: date) -> Column:
    """Create a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return F.expr(_timestamp_ntz_sql(value))


def lit_ntz(value: object) -> Column:
    """Create a literal like `F.lit`, but use TIMESTAMP_NTZ for a datetime."""
    return timestamp_ntz_lit(value) if isinstance(value, datetime) else F.lit(value)


def start_of_day(day: str) -> Column:
    """Convert a date to a timestamp at midnight."""
    return F.expr(f"CAST({day} AS timestamp_ntz)")


def previous_instant(time: str) -> Column:
    """Subtract one microsecond to convert an exclusive end to an inclusive one."""
    return F.expr(f"{time} - INTERVAL 1 MICROSECOND")


def next_instant(time: str) -> Column:
    """Add one microsecond to convert an inclusive end to an exclusive one."""
    return F.expr(f"{time} + INTERVAL 1 MICROSECOND")


def add_seconds(time: str, seconds: int) -> Column:
    """Add a fixed, possibly negative, number of seconds to a timestamp."""
    return F.expr(f"{time} + INTERVAL {seconds} SECONDS")


def date_key(time: str) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return F.expr(
        f"year(date({time})) * 10000 + month(date({time})) * 100 + day(date({time}))"
    )


def date_to_key(day: date) -> int:
    """Convert a Python date to a yyyyMMdd key."""
    return day.year * 10000 + day.month * 100 + day.day


def key_to_date(key: int) -> date:
    """Convert a yyyyMMdd key to a Python date."""
    return date(key // 10000, key // 100 % 100, key % 100)


def year_from_key(key: str) -> Column:
    """Extract the year from a yyyyMMdd key."""
    return F.expr(f"int({key} div 10000)")


def is_weekend(time: str) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return F.expr(f"dayofweek(date({time})) IN (1, 7)")


def time_bucket_index(time: str, bucket_seconds: int, shift: int = 0) -> Column:
    """Return the index of the bucket containing `time` plus `shift` seconds, from year 1."""
    return F.expr(_period(time, bucket_seconds, shift))


def minutes_between(start: str, end: str) -> Column:
    """Return the signed number of minute boundaries crossed: 10:00:59 to 10:01:00 is 1."""
    return F.expr(f"{_period(end, MINUTE)} - {_period(start, MINUTE)}")


def hours_between(start: str, end: str) -> Column:
    """Return the signed number of hour boundaries crossed: 10:59 to 11:01 is 1."""
    return F.expr(f"{_period(end, HOUR)} - {_period(start, HOUR)}")


def days_between(start: str, end: str) -> Column:
    """Return the signed difference in calendar days."""
    return F.expr(f"datediff(date({end}), date({start}))")


def elapsed_seconds(start: str, end: str) -> Column:
    """Return exact elapsed seconds as a decimal, so that sums do not depend on row order."""
    return F.expr(f"CAST(({end}) - ({start}) AS decimal(18,6))")


def elapsed_hours(start: str, end: str) -> Column:
    """Return the elapsed time in fractional hours."""
    return elapsed_seconds(start, end).cast("double") / HOUR


def duration_decimal(duration: str, divisor: int) -> Column:
    """Return `duration / divisor` to two decimal places, rounding half away from zero."""
    return F.expr(
        f"CAST(CAST({duration} AS decimal(12,0)) / {divisor} AS decimal(10,2))"
    )


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`; empty if `last` is before `first`."""

    first: date
    last: date

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def __and__(self, other: DayRange) -> DayRange:
        return DayRange(max(self.first, other.first), min(self.last, other.last))

    def isoformat(self) -> str:
        """Format the range as 'first/last'."""
        return f"{self.first}/{self.last}"

    @classmethod
    def fromisoformat(cls, text: str) -> DayRange:
        """Parse a string produced by `isoformat`."""
        first, last = text.split("/")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    def holds(self, time: str) -> Column:
        """Check whether a timestamp is in the range, in a form that allows predicate pushdown."""
        start = _timestamp_ntz_sql(self.first)
        end = _timestamp_ntz_sql(self.last)
        return F.expr(f"{time} >= {start} AND {time} < {end} + INTERVAL 1 DAY")

    def months(self) -> set[int]:
        """Return the yyyyMM keys of the months that overlap the range."""
        return {
            date_to_key(self.first + timedelta(days=n)) // 100 for n in range(len(self))
        }


def _timestamp_ntz_sql(value: date) -> str:
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def _period(time: str, bucket_seconds: int, shift: int = 0) -> str:
    return f"(bigint({time} - {_timestamp_ntz_sql(date.min)}) + {shift}) div {bucket_seconds}"

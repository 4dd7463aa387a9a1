"""Date ranges and calendar expressions, all independent of the session time zone."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    floor,
    trunc,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates from `first` to `last`."""

    first: date
    last: date

    @classmethod
    def rolling(cls, as_of: date, days: int) -> DateRange:
        """Return `as_of` and the preceding `days` days. Data for `as_of` itself has usually not been loaded yet."""
        return cls(as_of - timedelta(days=days), as_of)

    @classmethod
    def week(cls, week_ending: date) -> DateRange:
        return cls(week_ending - timedelta(days=6), week_ending)

    @classmethod
    def month_to_date(cls, as_of: date) -> DateRange:
        return cls(as_of.replace(day=1), as_of)

    @classmethod
    def year_to_date(cls, as_of: date) -> DateRange:
        return cls(date(as_of.year, 1, 1), as_of)

    @classmethod
    def month(cls, year_month: str) -> DateRange:
        """Return the full calendar month for a `YYYY-MM` string."""
        first = date.fromisoformat(f"{year_month}-01")
        return cls(first, first.replace(day=monthrange(first.year, first.month)[1]))

    @classmethod
    def spanning(cls, ranges: Iterable[DateRange]) -> DateRange:
        """Return the smallest range that covers all `ranges`, or an empty range if there are none."""
        start_dates, end_dates = zip(
            (date.max, date.min),
            *((date_range.first, date_range.last) for date_range in ranges),
        )
        return cls(min(start_dates), max(end_dates))

    @property
    def days(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(self.days))

    def covers(self, column: str = "date") -> Column:
        """Return a range filter that compares the raw column to literals, so it supports pushdown and pruning."""
        return col(column).between(self.first, self.last)


def month_of(day: date) -> str:
    """Format a Python date as `YYYY-MM`."""
    return day.isoformat()[:7]


def month_start(column: Column | str = "date") -> Column:
    """Truncate a date to the first of its month. Much cheaper than `month_label` as a grouping key for large inputs."""
    return trunc(column, "month")


def month_label(column: Column | str = "date") -> Column:
    """Format a date column as `YYYY-MM`."""
    return date_format(column, "yyyy-MM")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )

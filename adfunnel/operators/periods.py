"""Reporting periods: filters on the `date` column and year-to-date aggregation of monthly rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from adfunnel.config import FUNNEL_RULES
from adfunnel.functions.dates import DateRange, month_label, month_of, month_start
from adfunnel.functions.scalars import sum_columns

# A `period` column holds either a month as YYYY-MM or one of these labels.
ROLLING = "rolling"
YEAR_TO_DATE = "ytd"


@dataclass(frozen=True)
class Timeframe:
    """A date range, optionally split into periods by `unit` ("month" or "date")."""

    dates: DateRange
    unit: str | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        """The grouping column that identifies each period, or an empty tuple if `unit` is None."""
        return (self.unit,) if self.unit else ()

    def periods(self) -> list[DateRange]:
        """Return the date range of each period."""
        if self.unit is None:
            return [self.dates]
        date_groups = [
            list(days)
            for _, days in groupby(
                self.dates, month_of if self.unit == "month" else None
            )
        ]
        return [DateRange(days[0], days[-1]) for days in date_groups]

    def period_start(self) -> Column:
        """Return the first day of the period containing each row's `date`."""
        if self.unit is None:
            return lit(self.dates.first)
        return month_start() if self.unit == "month" else col("date")

    def label_periods(self, rows: DataFrame) -> DataFrame:
        """Replace the `period_start` column of aggregated rows with the column in `keys`, if any."""
        if self.unit is None:
            return rows.drop("period_start")
        rows = rows.withColumnRenamed("period_start", self.unit)
        return (
            rows.withColumn("month", month_label("month"))
            if self.unit == "month"
            else rows
        )


def filter_date_range(rows: DataFrame, start: date, end: date) -> DataFrame:
    """Filter to rows dated from `start` through `end`, inclusive."""
    return rows.filter(DateRange(start, end).covers())


def rolling_window(
    rows: DataFrame, as_of: date, days: int = FUNNEL_RULES.window_days
) -> DataFrame:
    """Filter to rows dated from `days` before `as_of` through `as_of`, spanning `days + 1` dates."""
    return rows.filter(DateRange.rolling(as_of, days).covers())


def month_to_date(rows: DataFrame, as_of: date) -> DataFrame:
    """Filter to rows dated from the first of the month through `as_of`."""
    return rows.filter(DateRange.month_to_date(as_of).covers())


def week_window(rows: DataFrame, week_ending: date) -> DataFrame:
    """Filter to rows in the seven days ending on `week_ending`."""
    return rows.filter(DateRange.week(week_ending).covers())


def year_to_date(monthly: DataFrame, as_of: date, keys: Sequence[str]) -> DataFrame:
    """Sum the year's monthly rows through the month of `as_of`, grouped by `keys`.

    Clients are not deduplicated across months: a client active in three months is counted three times.
    """
    measures = [
        column for column in monthly.columns if column not in ("month", "rank", *keys)
    ]
    is_year_to_date = col("month").between(f"{as_of.year}-01", month_of(as_of))
    return monthly.filter(is_year_to_date).groupBy(*keys).agg(*sum_columns(*measures))

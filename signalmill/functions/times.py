"""Time expressions and date ranges. All use UTC regardless of the session time zone."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    regexp_replace,
    rlike,
    substring,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = 168
HOURS_PER_YEAR = 8766

ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
ISO_HOUR = r"\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3])\z"


@dataclass(frozen=True)
class DateRange:
    """A range of UTC dates from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(f"the range from {self.start} to {self.end} has no days")

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse ``yyyy-MM-dd/yyyy-MM-dd``."""
        start, end = text.split("/")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    def dates(self) -> list[date]:
        return [
            self.start + timedelta(offset)
            for offset in range((self.end - self.start).days)
        ]

    @property
    def first_hour(self) -> int:
        return (self.start - date(1970, 1, 1)).days * HOURS_PER_DAY


class Month(DateRange):
    """A date range covering one calendar month."""

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse ``yyyy-MM``."""
        start = date.fromisoformat(f"{text}-01")
        return cls(start, (start + timedelta(31)).replace(day=1))

    def __str__(self) -> str:
        return f"{self.start:%Y-%m}"


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp ending in an offset or Z. Return null for other formats or invalid times."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return when(rlike(text, lit(ISO_INSTANT)), with_seconds.try_cast("timestamp"))


def parse_hour_unchecked(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-ddTHH`` string without validating its format."""
    epoch_day = unix_date(substring(text, 1, 10).try_cast("date"))
    return from_epoch_hour(
        epoch_day * HOURS_PER_DAY + substring(text, 12, 2).try_cast("bigint")
    )


def parse_hour(text: Column | str) -> Column:
    """Parse an hour in the exact format ``yyyy-MM-ddTHH``. Return null for any other input."""
    return when(rlike(text, lit(ISO_HOUR)), parse_hour_unchecked(text))


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def from_epoch_hour(hour: Column) -> Column:
    return timestamp_seconds(hour * SECONDS_PER_HOUR)


def utc_hour(timestamp: Column | str) -> Column:
    return from_epoch_hour(epoch_hour(timestamp))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(epoch_hour(timestamp) / HOURS_PER_DAY).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    day = utc_date(timestamp)
    return date_sub(day, weekday(day))

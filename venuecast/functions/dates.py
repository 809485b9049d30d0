"""Date and timestamp parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuecast.functions.text import as_col

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_day(c: str | Column) -> Column:
    """First 10 characters of the trimmed text as a date; null if invalid."""
    return F.try_to_date(F.substring(F.trim(as_col(c)), 1, 10), "yyyy-MM-dd")


def parse_timestamp(c: str | Column) -> Column:
    """Trimmed ``yyyy-MM-dd HH:mm:ss`` text as a timestamp; null if invalid."""
    return F.try_to_timestamp(F.trim(as_col(c)), F.lit(TIMESTAMP_FORMAT))


def week_start_sunday(c: str | Column) -> Column:
    """The date moved back to the same or preceding Sunday."""
    d = as_col(c)
    return F.date_sub(d, F.dayofweek(d) - 1)


def is_weekend(c: str | Column) -> Column:
    return F.dayofweek(as_col(c)).isin(1, 7)


def quarter_label(c: str | Column) -> Column:
    return F.concat(F.lit("Q"), F.quarter(as_col(c)).cast("string"))


def weekday_name(c: str | Column) -> Column:
    """English weekday name, independent of the JVM locale."""
    names = F.array(*[F.lit(n) for n in
                      ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday",
                       "Friday", "Saturday"]])
    return F.element_at(names, F.dayofweek(as_col(c)))

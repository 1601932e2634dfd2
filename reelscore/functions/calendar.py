"""Calendar fields and movie age from epoch seconds, always in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    month,
    trunc,
    weekday,
    when,
)

SECONDS_PER_DAY = 86_400
YEARS_PER_AGE_BUCKET = 5


def utc_date(epoch_col: str = "epoch_s") -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(col(epoch_col) / SECONDS_PER_DAY).cast("int"))


def utc_year(epoch_col: str = "epoch_s") -> Column:
    """Extract the UTC year from epoch seconds."""
    return F.year(utc_date(epoch_col))


def month_start(epoch_col: str = "epoch_s") -> Column:
    """Convert epoch seconds to a UTC date truncated to the first day of the month."""
    return trunc(utc_date(epoch_col), "month")


def calendar_parts(epoch_col: str = "epoch_s") -> dict[str, Column]:
    """Return the year, month (1 to 12) and weekday (Monday is 0) columns, keyed by name in that order."""
    date = utc_date(epoch_col)
    return {"year": F.year(date), "month": month(date), "weekday": weekday(date)}


def movie_age(year: Column, release_year: Column) -> Column:
    """Return the years from `release_year` to `year`, clamped at 0, or null if either is null."""
    age = year - release_year
    return when(age < 0, 0).otherwise(age)


def age_bucket(age: Column) -> Column:
    """Return the zero-based index of a movie's five-year age bucket."""
    return floor(age / YEARS_PER_AGE_BUCKET).cast("int")

"""UTC date helpers. Values are derived from epoch seconds, so they are independent of time zone settings."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    month,
    timestamp_seconds,
    when,
    year,
)

from reelrank.functions.numbers import as_column

# The last second of the year 9999. Larger values are invalid, e.g. timestamps in milliseconds.
MAX_EPOCH_SECONDS = 253402300799
SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def is_valid_time(seconds: Column | str) -> Column:
    """Return whether epoch seconds fall in the years 1970 to 9999, or null for null input."""
    return as_column(seconds).between(0, MAX_EPOCH_SECONDS)


def utc_day(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(as_column(seconds) / SECONDS_PER_DAY).cast("int"))


def utc_hour(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp truncated to the UTC hour."""
    return timestamp_seconds(
        floor(as_column(seconds) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def year_month(seconds: Column | str) -> Column:
    """Convert epoch seconds to a YYYYMM integer, or null if the input is null or out of range."""
    day = utc_day(seconds)
    return when(is_valid_time(seconds), year(day) * 100 + month(day))


def previous_month(yearmonth: Column | str) -> Column:
    """Return the calendar month before a YYYYMM value from ``year_month``."""
    yearmonth = as_column(yearmonth)
    return when(yearmonth % 100 == 1, yearmonth - 100 + 11).otherwise(yearmonth - 1)


def register_year_month(spark: SparkSession) -> None:
    """Make ``year_month(ts)`` available to SQL in this session."""
    day_sql = f"date_from_unix_date(int(ts div {SECONDS_PER_DAY}))"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION year_month(ts BIGINT) RETURNS INT
        RETURN CASE WHEN ts BETWEEN 0 AND {MAX_EPOCH_SECONDS} THEN year({day_sql}) * 100 + month({day_sql}) END
        """)

"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches timestamps like 3/7/2024 9:05. The second alternative matches any other input, leaving the groups empty.
_SLASH_TIMESTAMP_PATTERN = (
    r"(?s)\A(?:(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d)\z|.*)"
)


def parse_slash_timestamp(text: Column, day_first: bool = False) -> Column:
    """Read ``3/7/2024 9:05`` as a timestamp without zone. Other text and impossible times give null."""
    replacement = "$3-$2-$1 $4" if day_first else "$3-$1-$2 $4"
    return F.regexp_replace(text, _SLASH_TIMESTAMP_PATTERN, replacement).try_cast(
        "timestamp_ntz"
    )


def parse_iso_date(text: Column) -> Column:
    """Parse strict ``yyyy-MM-dd`` strings as dates. Return null for other formats and invalid dates."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(timestamp.cast("date"), "month")


def format_year_month(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def full_days_between(start: Column, end: Column) -> Column:
    """Count the full 24-hour periods between two timestamps, unlike ``datediff``, which counts date boundaries."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")

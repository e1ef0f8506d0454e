"""Timestamp parsing, durations and calendar features. Timestamps are timezone-naive and never shifted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from shiplag.functions.columns import named

SECONDS_PER_DAY = 86400.0
SATURDAY = 5
# Spark's text formats default to millisecond precision.
EXACT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_TIME_LAYOUT = r"\A(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:[0-5]\d:[0-5]\d(\.\d{1,6})?)?\z"


def parse_timestamp(text: Column) -> Column:
    """Parse `YYYY-MM-DD[( |T)HH:MM:SS[.ffffff]]` after trimming spaces. Return null for any other input.

    The format is validated first because a plain cast also accepts partial dates and timezone suffixes.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_TIME_LAYOUT), trimmed.try_cast("timestamp_ntz"))


def as_timestamp(df: DataFrame, name: str) -> Column:
    """Convert a column to `timestamp_ntz`, casting date and timestamp types and parsing others as strings."""
    if isinstance(
        df.schema[name].dataType, (TimestampNTZType, TimestampType, DateType)
    ):
        return named(name).cast("timestamp_ntz")
    return parse_timestamp(named(name).cast("string"))


def duration_days(start: Column, end: Column) -> Column:
    """Return fractional days from `start` to `end`: negative if `end` is earlier, null if either is null."""
    return (end - start).cast("decimal(18,6)").cast("double") / SECONDS_PER_DAY


def calendar_features(timestamp: Column) -> dict[str, Column]:
    """Extract month, day of week (Monday = 0), hour and a weekend flag. The flag is 0 for a null timestamp."""
    return {
        "purchase_month": F.month(timestamp),
        "purchase_dayofweek": F.weekday(timestamp),
        "purchase_hour": F.hour(timestamp),
        "is_weekend": F.when(F.weekday(timestamp) >= SATURDAY, 1).otherwise(0),
    }

"""Date and time expressions. Shop timestamps are naive, so the session time zone has no effect."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO date (year 0001 or later) with an optional time of up to microsecond precision.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)?\z"
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a timestamp_ntz literal."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"shop times carry no time zone, got {timestamp.isoformat()}")
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date or timestamp string, returning null if it is invalid.

    The format is validated first because Spark's cast also accepts partial dates like '2024-10'.
    """
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def from_nanoseconds(nanoseconds: Column) -> Column:
    """Convert Unix epoch nanoseconds to a timestamp, rounding down to microseconds."""
    microseconds = F.floor(nanoseconds.cast("decimal(19, 0)") / 1000).cast("bigint")
    return F.timestamp_add(
        "MICROSECOND", microseconds, timestamp_ntz_literal(datetime(1970, 1, 1))
    )


def month_start(column: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(F.col(column).cast("date"), "month")


def week_start(column: str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(F.col(column).cast("date"), "week")


def time_bucket(column: str, minutes: int) -> Column:
    """Return the index of the ``minutes``-long tumbling window that contains the timestamp."""
    epoch_days = F.unix_date(F.col(column).cast("date")).cast("bigint")
    return F.floor(
        ((epoch_days * 24 + F.hour(column)) * 60 + F.minute(column)) / minutes
    )

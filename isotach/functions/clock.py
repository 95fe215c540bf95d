"""Date and time expressions for a station's local wall-clock time.

Report timestamps have no time zone and are never converted. ``date_trunc``, ``date_format`` and
``unix_timestamp`` all use the session time zone, where a daylight-saving gap would shift a
reading, so arithmetic uses timezone-naive epoch seconds instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotach.functions import as_column

HOUR = 3600
DAY = 24 * HOUR

# The only accepted format is yyyy-MM-ddTHH:mm:ss. The date part needs separate validation.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_valid_timestamp(text: Column | str) -> Column:
    """Return whether the string is a valid timestamp in the accepted format; false for null."""
    text = as_column(text)
    return text.rlike(TIMESTAMP_PATTERN) & text.try_cast("date").isNotNull()


def month_key(text: Column | str, strict: bool = False) -> Column:
    """Extract yyyy-MM from a timestamp string. Invalid input gives null, or raises if ``strict``."""
    month = F.when(is_valid_timestamp(text), F.substring(text, 1, 7))
    if strict:
        return month.otherwise(
            F.raise_error(F.format_string("not a valid DATE: %s", text))
        )
    return month


def month_start(month: Column | str) -> Column:
    """Return the first date of a yyyy-MM month."""
    return F.concat(month, F.lit("-01")).try_cast("date")


def month_of(date: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring(as_column(date).cast("string"), 1, 7)


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole wall-clock seconds since the epoch."""
    return (as_column(timestamp) - F.expr(EPOCH)).cast("long")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_epoch_seconds`."""
    return F.expr(EPOCH) + as_column(seconds).cast("interval second")


def slot(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the epoch."""
    return F.floor(to_epoch_seconds(timestamp) / bucket_seconds)

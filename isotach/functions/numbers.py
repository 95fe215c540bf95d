"""Parse finite numbers in decimal or scientific notation, ignoring surrounding spaces."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotach.functions import as_column
from isotach.schema import VALID_RANGES

# A plain cast also accepts 5d, 0x1p3, NaN, inf and tabs. Rejecting these characters prevents that.
NON_NUMERIC_CHAR_PATTERN = "[^0-9.eE +-]"


def to_number(text: Column | str) -> Column:
    """Parse a string as a double; null if invalid, including flags and codes like 7s, T and VRB."""
    text = as_column(text)
    number = F.when(~text.rlike(NON_NUMERIC_CHAR_PATTERN), text.try_cast("double"))
    # x % inf is x if finite, and NaN on overflow. An explicit check would parse the string again.
    return F.nanvl(number % math.inf, F.lit(None))


def is_number(text: Column | str) -> Column:
    """Return whether the string is numeric; false for null."""
    return to_number(text).isNotNull()


def to_number_in_range(
    text: Column | str, min_value: float, max_value: float
) -> Column:
    """Parse with :func:`to_number`, returning null for values outside the inclusive bounds."""
    number = to_number(text)
    return F.when(number.between(min_value, max_value), number)


def parse_valid_measure(measure: str) -> Column:
    """Parse an hourly measure, returning null if it is non-numeric or physically impossible."""
    return to_number_in_range(measure, *VALID_RANGES[measure])


def is_flagged(text: Column | str) -> Column:
    """Return whether the string is a number flagged as suspect (7s) or variable (2.50V)."""
    text = as_column(text)
    has_flag = text.contains("s") | text.contains("V")
    return has_flag & is_number(
        F.regexp_extract(text, r"\A *+([0-9.eE+-]++)[sV] *\z", 1)
    )


def is_trace(text: Column | str) -> Column:
    """Return whether a precipitation value is a trace amount: nonzero but too small to measure."""
    return F.trim(text) == "T"

"""Resolve hourly measures from a user's field list and build their map labels."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotach.schema import HOURLY_MEASURES

# Field list used by the daily analysis. Only the last pattern matches an hourly measure.
DEFAULT_PATTERNS = ("LATITUDE", "LONGITUDE", "HourlyWindSpeed")


def resolve_measures(patterns: Iterable[str | None]) -> list[str]:
    """Return the hourly measures whose names contain any pattern, ignoring case, in schema order.

    Patterns are literal and untrimmed. Raises ``ValueError`` if no measure matches.
    """
    patterns = [patterns] if isinstance(patterns, str) else list(patterns)
    substrings = [pattern.lower() for pattern in patterns if pattern is not None]
    measures = [
        name
        for name in HOURLY_MEASURES
        if any(text in name.lower() for text in substrings)
    ]
    if not measures:
        raise ValueError(f"the field list {patterns} matches no hourly measure")
    return measures


def matching_measures(patterns: Column | str) -> Column:
    """Like :func:`resolve_measures`, for a column of field lists; no match gives an empty array."""
    return F.filter(
        F.lit(HOURLY_MEASURES),
        lambda name: F.exists(
            patterns, lambda pattern: F.lower(name).contains(F.lower(pattern))
        ),
    )


def measure_label(name: Column | str) -> Column:
    """Return a measure's field name with ``Hourly`` removed."""
    return F.replace(name, F.lit("Hourly"), F.lit(""))


def heatmap_title(label: Column | str) -> Column:
    """Return the heatmap title for a measure label."""
    return F.concat(label, F.lit(" Heatmap"))

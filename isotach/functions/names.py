"""Column expressions for URLs and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotach.functions import as_column

# Root URL of NOAA's Local Climatological Data, with one directory per year.
NOAA_BASE_URL = "https://www.ncei.noaa.gov/data/local-climatological-data/access/"
# Matches top-level file names ending in lowercase .csv.
STATION_FILE_PATTERN = r"\A[^/\\]*\.csv(?![\s\S])"
# Matches a leading slash, a backslash or a .. segment.
UNSAFE_PATH_PATTERN = r"\A/|\\|(?<![^/])\.\.(?![^/])"


def source_url(
    base_url: Column | str, year: Column | str, name: Column | str | None = None
) -> Column:
    """Build the URL of a year's directory under ``base_url``, or of the named file in it."""
    year_url = F.concat(F.rtrim(base_url, F.lit("/")), F.format_string("/%d/", year))
    return year_url if name is None else F.concat(year_url, name)


def url_host(url: Column | str) -> Column:
    """Extract a URL's lowercase hostname, without user info or port; empty if there is none."""
    host = F.regexp_extract(url, r"\A[^:/?#]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)", 1)
    return F.rtrim(F.lower(host), F.lit("."))


def is_unsafe_path(path: Column | str) -> Column:
    """Return whether a relative path could escape its base directory (path traversal)."""
    return as_column(path).rlike(UNSAFE_PATH_PATTERN)


def is_station_filename(name: Column | str) -> Column:
    """Return whether an archive member's name matches the station file pattern."""
    return as_column(name).rlike(STATION_FILE_PATTERN)


def escape_name(text: Column | str) -> Column:
    """URL-encode any string as a safe, non-hidden file name. Ordinary names are unchanged."""
    name = F.url_encode(text)
    for pattern, escaped in (
        (r"\A\.", "%2E"),
        (r"\A_", "%5F"),
        (r"\*", "%2A"),
        (r"\A\z", "%"),
    ):
        name = F.regexp_replace(name, pattern, escaped)
    return name


def unescape_name(name: Column | str) -> Column:
    """Decode a file name produced by :func:`escape_name`."""
    return F.url_decode(F.regexp_replace(name, r"\A%\z", ""))

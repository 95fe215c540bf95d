"""Naive reference implementations that parse the file formats with only the standard library."""

import csv
import datetime
import hashlib
import html
import io
import math
import re
import statistics
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable

import pyarrow.parquet as pq

from isotach.schema import FIELDS, WIND_SPEED
from isotach.sources.tables import table_path


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(tables_dir, name)).to_pylist()


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def fingerprint(content: bytes | None) -> tuple:
    return (
        (None, None)
        if content is None
        else (len(content), hashlib.md5(content).hexdigest())
    )


def number(text: str | None) -> float | None:
    text = (text or "").strip(" ")
    try:
        value = float(text)
    except ValueError:
        return None
    return (
        value if math.isfinite(value) and set(text) <= set("0123456789+-.eE") else None
    )


def time(text: str | None) -> datetime.datetime | None:
    try:
        parsed = datetime.datetime.strptime(text or "", "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    return parsed if parsed.isoformat() == text else None


def mean(values: Iterable[float | None]) -> float | None:
    non_null_values = [value for value in values if value is not None]
    return statistics.fmean(non_null_values) if non_null_values else None


def location(record: dict) -> tuple:
    return record["LATITUDE"], record["LONGITUDE"]


def parse_csv_lines(content: bytes) -> list[list[str]]:
    lines = content.decode("utf-8-sig", "replace").split("\n")
    return [next(csv.reader([line.removesuffix("\r")])) for line in lines]


def accepted(content: bytes) -> bool:
    return parse_csv_lines(content)[0] == FIELDS


def records(content: bytes) -> list[dict]:
    header, *data_lines = parse_csv_lines(content)
    padded = [
        [text or None for text in line] + [None] * len(FIELDS)
        for line in data_lines
        if line
    ]
    rows = [dict(zip(FIELDS, line)) for line in padded if line[2] != "LATITUDE"]
    return rows if header == FIELDS else []


def members(content: bytes) -> list[tuple[str, bytes]] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [(entry.filename, archive.read(entry)) for entry in archive.infolist()]
    except zipfile.BadZipFile:
        return None


def recover_archive_members(content: bytes) -> tuple[bool, dict[str, bytes | None]]:
    """Return whether the ZIP has a central directory, and each member's bytes (None if corrupt)."""
    recovered = {}
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        for entry in content.split(b"PK\x03\x04")[1:]:
            method, crc, compressed_size, name_length, extra_length = (
                int.from_bytes(entry[offset : offset + width], "little")
                for offset, width in [(4, 2), (10, 4), (14, 4), (22, 2), (24, 2)]
            )
            if len(entry) >= (data_start := 26 + name_length + extra_length):
                data = entry[data_start : data_start + compressed_size]
                data = zlib.decompressobj(-15).decompress(data) if method else data
                is_intact = (
                    len(entry) >= data_start + compressed_size
                    and zlib.crc32(data) == crc
                )
                recovered[entry[26 : 26 + name_length].decode()] = (
                    data if is_intact else None
                )
        return False, recovered
    for name in archive.namelist():
        try:
            recovered[name] = archive.read(name)
        except (zipfile.BadZipFile, zlib.error):
            recovered[name] = None
    return True, recovered


def station_name(name: str) -> bool:
    return name.endswith(".csv") and "/" not in name and "\\" not in name


def station_members(content: bytes) -> dict[str, bytes]:
    return {name: data for name, data in members(content) or [] if station_name(name)}


def unsafe(name: str) -> bool:
    return name.startswith("/") or "\\" in name or ".." in name.split("/")


def entries(page: dict) -> list[str]:
    def find_elements(tag: str, markup: str) -> list[str]:
        return re.findall(rf"<{tag}\b[^>]*>(.*?)</{tag}\s*>", markup, re.I | re.S)

    rows = find_elements("tr", "".join(find_elements("table", page["html"] or "")[:1]))[
        2:-2
    ]
    cells = [cell for row in rows for cell in find_elements("td", row)[:1]]
    return [
        name for cell in cells if (name := html.unescape(re.sub("<[^>]*>", "", cell)))
    ]


def download(responses: list[dict], url: str) -> tuple[int, int | None, bytes | None]:
    """Simulate a download and return the attempt count, last status and body."""
    url_responses = [row for row in responses if row["url"] == url]
    url_responses.sort(key=lambda row: row["response_id"])
    for attempt, response in enumerate(url_responses[:2], start=1):
        if response["status"] == 200:
            return attempt, 200, response["body"] or b""
    return 2, url_responses[1]["status"] if len(url_responses) > 1 else None, None


def monthly_winds(rows: Iterable[dict]) -> dict[tuple, list]:
    dated_rows = [row for row in rows if time(row["DATE"])]
    monthly_groups = group_by(dated_rows, lambda row: (*location(row), row["DATE"][:7]))
    return {
        key: [number(row[WIND_SPEED]) for row in group]
        for key, group in monthly_groups.items()
    }


def heatmap(rows: Iterable[dict]) -> list[tuple]:
    """Return (lat, lon, x, y, value, vmin, vmax, intensity) for each location."""
    location_groups = group_by(monthly_winds(rows).items(), lambda item: item[0][:2])
    values = {
        coords: mean(mean(winds) for _, winds in items)
        for coords, items in location_groups.items()
    }
    non_null_values = [value for value in values.values() if value is not None]
    vmin = min(non_null_values, default=None)
    vmax = max(non_null_values, default=None)
    return [
        (lat, lon, number(lon), number(lat), value, vmin, vmax, intensity)
        for (lat, lon), value in values.items()
        for intensity in [
            None if value is None else (value - vmin) / (vmax - vmin or 1)
        ]
    ]


def winds_by_location(tables_dir: str) -> dict[tuple, list[float]]:
    rows = [
        row
        for row in table(tables_dir, "observations")
        if row["LATITUDE"] != "LATITUDE"
    ]
    location_groups = group_by(
        (row for row in rows if number(row[WIND_SPEED]) is not None), location
    )
    return {
        coords: [number(row[WIND_SPEED]) for row in group]
        for coords, group in location_groups.items()
    }


def find_connected_components(edges) -> dict:
    components = {}
    for a, b in edges:
        component_a = components.setdefault(a, {a})
        component_b = components.setdefault(b, {b})
        if component_a is not component_b:
            component_a |= component_b
            components.update(dict.fromkeys(component_b, component_a))
    return components

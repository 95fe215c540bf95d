"""Small input tables in which nearly every row covers an edge case.

All data is synthetic, including the deliberately corrupted files and pages.
"""

import csv
import random
import zipfile
from codecs import BOM_UTF8
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from isotach.schema import FIELDS
from tests.support import (
    HEADER,
    at,
    make_csv_line,
    make_observation_table,
    make_record_line,
    report,
    make_station_csv,
    make_zip,
)

INVALID_NUMBERS = [
    None,
    "",
    " ",
    "7s",
    " 2.5V ",
    "7 s",
    "s",
    "1e999s",
    "VRB",
    "M",
    "5d",
    "1_000",
]
INVALID_NUMBERS += [
    "NaN",
    "inf",
    "1e999",
    "５",
    "5\n",
    "\t5",
    "0x10",
    "1,5",
    ".",
    "--5",
]
EDGE_CASE_NUMBERS = [" 5 ", "5.", ".5", "+3", "1e1", "-0", "-2", "200", "200.5", "007"]
INVALID_DATES = [
    None,
    "",
    "2023-02-30T00:00:00",
    "2023-01-01T24:00:00",
    "2023-01-01T00:00:60",
]
INVALID_DATES += [
    "2023-01-01 00:00:00",
    "2023-01-01T00:00:00Z",
    "2023-1-1T0:0:0",
    "2023-01-01",
]
INVALID_DATES += [
    "2023-01-01T00:00:00\n",
    " 2023-01-01T00:00:00",
    "0000-01-01T00:00:00",
]
LOCATIONS = [
    ("10.5", "-20.25"),
    ("10.50", "-20.25"),
    (" 10.5", "-20.25"),
    ("10.7", "-20.25"),
    ("10.9", "-20.3"),
    ("11.3", "-20.1"),
    ("-16", "179.95"),
    ("-16", "-179.95"),
    ("-16.1", "180"),
    ("-16.1", "-180"),
    ("90", "0"),
    ("90", "77"),
    ("89.9", "10"),
    ("89.9", "-170"),
    ("-89.7", "33"),
    ("0", "0"),
    ("-0", "0.0"),
    ("-0.01", "-0.01"),
    ("90.5", "0"),
    ("north", "1"),
    ("", ""),
    (None, "1"),
    ("1", None),
    (None, None),
]
# Boundaries: year end, DST change, leap day, epoch week rollover (Thursday 00:00) and Unix epoch.
START_TIMES = ["2022-12-31T12:00:00", "2023-03-11T14:30:00", "2024-02-28T18:00:00"]
START_TIMES += ["2024-03-06T12:00:00", "2023-12-30T12:00:00", "1969-12-31T12:00:00"]
SKY_CONDITIONS = [
    None,
    "",
    "CLR:00",
    "BKN:07 26s",
    "FEW:02 5 BKN:07 10 OVC:08 9",
    "VV:09  0",
    "OVC:08",
]
SKY_CONDITIONS += [
    "BKN:07 OVC:08 12",
    "bkn:07 3",
    "XBKN:07 4",
    "OVC:08 1000",
    "OVC: 007",
    "BKN:07 ５",
]
WEATHER_CODES = [
    None,
    "",
    "||RA",
    "-RA:02 BR:1 |RA |RA",
    "+RA:02  +RA:03",
    "RA:02|SN:03",
    "RA:",
    "ra:02",
]
WEATHER_CODES += ["TSRA:7", "+-RA:02", "SN:03s", "FG:2\tBR:1"]


def write(output_dir: Path) -> str:
    timestamp_type = pa.timestamp("us")
    types = {
        "data_year": pa.int32(),
        "status": pa.int32(),
        "fetched_at": timestamp_type,
        "arrived_at": timestamp_type,
    }
    pq.write_table(
        make_observation_table(_make_observations()),
        output_dir / "observations.parquet",
    )
    for name, (columns, rows) in {
        "station_files": (
            "file_id file_name data_year fetched_at content",
            _make_station_files(),
        ),
        "zip_archives": ("archive_name arrived_at content", _make_archives()),
        "listing_pages": ("page_id url data_year fetched_at html", _make_pages()),
        "http_responses": ("response_id url status body", _make_responses()),
        "measure_requests": ("request_id patterns", _make_requests()),
    }.items():
        arrays = zip(columns.split(), zip(*rows))
        table = pa.table(
            {column: pa.array(values, types.get(column)) for column, values in arrays}
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_observations() -> list[dict]:
    rng = random.Random(1)
    rows = []
    for station in ["A", "A", "A", "007", "7", "é", "", None] * 3:
        for start_time in START_TIMES:
            rows += _generate_report_sequence(rng, station, start_time)
    rows += [report(date=date, wind=9, lat="55", lon="5") for date in INVALID_DATES]
    rows += [
        report(**{field: field for field in FIELDS}),
        report(lat="LATITUDE", wind=99),
    ]
    rows += [
        report(station="chain-1", lat="40", lon="1"),
        report(station="zero", lat="0", lon="0"),
    ]
    for index in range(2, 6):
        rows += [
            report(station=f"chain-{index}", lat="40", lon=lon)
            for lon in (index - 1, index)
        ]
    for hours in range(0, 400, 3):
        timestamp = at("2024-02-27T00:00:00", hours=hours)
        rows.append(
            report(
                station="stuck",
                lat="-5",
                lon="5",
                date=timestamp,
                temperature=50,
                wind=30,
            )
        )
    rows += rng.sample(rows, 200)
    rng.shuffle(rows)
    summaries = [
        ("A", "7.5", None),
        ("A", "8s", 41),
        ("A", 9, 40),
        ("7", "M", ""),
        (None, 1, 1),
    ]
    for station, wind, temperature in summaries:
        rows.append(
            report(station=station, AWND=wind, MonthlyMeanTemperature=temperature)
        )
    return rows


def _generate_report_sequence(
    rng: random.Random, station: str | None, start_time: str
) -> Iterator[dict]:
    def sample_value(*typical_values):
        return rng.choice(
            typical_values
            if rng.random() < 0.8
            else INVALID_NUMBERS + EDGE_CASE_NUMBERS
        )

    seconds, location = 0, rng.choice(LOCATIONS)
    for _ in range(14):
        seconds += rng.choice([0, 1, 1800, 3600, 3600, 10800, 10801, 21600, 21601])
        seconds += rng.choice([0] * 15 + [86400])
        location = (
            location if rng.random() < 0.85 else rng.choice(LOCATIONS[:6] + LOCATIONS)
        )
        yield report(
            arrived_at=at(
                start_time[:10], days=rng.choice([-1, 1, 2, 3, 40]), seconds=-0.5
            ),
            station=station,
            date=at(start_time, seconds=seconds),
            lat=location[0],
            lon=location[1],
            name=rng.choice([None, "", "Zed", " zed", "Ærø", "😀", "～"]),
            type=rng.choice(["FM-15", "FM-15", "SOD  ", "SOD", None]),
            wind=sample_value(0, 5, 10, 24, 25, 25, 30),
            gust=sample_value(None, 10, 25),
            direction=sample_value(0, 22.5, 67.4, 180, 337.5, 360, 361),
            temperature=sample_value(40, 40, "40.0", 60, 61, 82, 135, 136, -130),
            dew_point=sample_value(30, 40, 41),
            humidity=sample_value(0, 55, 100, 101),
            pressure=sample_value(29.92),
            rain=sample_value("0.00", "0.02", "0.3", "T", " T ", "Ts", "-0.1"),
            sky=rng.choice(SKY_CONDITIONS),
            weather=rng.choice(WEATHER_CODES),
            DailyMaximumDryBulbTemperature=rng.choice(
                [None] * 5 + [58, 59, 135, "60s"]
            ),
            DailyMinimumDryBulbTemperature=rng.choice([None] * 5 + [42, 43]),
        )


def _make_file_contents() -> list[bytes]:
    def daily_report(day_offset: int, **fields) -> dict:
        return report(
            date=at("2023-01-30T06:00:00", days=day_offset),
            **{"wind": day_offset, **fields},
        )

    line = make_record_line(daily_report(1, name='A "B", C', REM="x" * 30_000))
    swapped_fields = [*FIELDS[:2], FIELDS[3], FIELDS[2], *FIELDS[4:]]
    invalid_date_reports = [report(date=date, lon="4") for date in INVALID_DATES[:8]]
    minimally_quoted_lines = [
        make_record_line(daily_report(n, name="a, b"), csv.QUOTE_MINIMAL)
        for n in (1, 2)
    ]
    return [
        make_station_csv(
            daily_report(0),
            daily_report(1),
            daily_report(1),
            daily_report(2),
            daily_report(3, type=None),
        ),
        make_station_csv(
            daily_report(1),
            daily_report(2, wind="7s"),
            daily_report(2),
            daily_report(3, type=None),
            daily_report(40),
            end="\r\n",
        ),
        BOM_UTF8
        + make_station_csv(
            daily_report(5, lat="10.50"),
            HEADER,
            "",
            " ",
            ",,,",
            daily_report(6, lat=None),
        ),
        make_station_csv(
            line,
            line + ',"surplus","more"',
            *[line[:length] for length in range(1, 75)],
        ),
        make_station_csv(*minimally_quoted_lines, header=",".join(FIELDS))[:-1],
        make_station_csv(daily_report(7, name="H?GVEL", wind=" 5 ", lon="9")).replace(
            b"?", b"\xd6"
        ),
        make_station_csv(daily_report(1, wind="M", lon="3"), *invalid_date_reports),
        make_station_csv(),
        make_station_csv()[:-2],
        make_station_csv(daily_report(1), header=make_csv_line(swapped_fields)),
        make_station_csv(daily_report(1), header=HEADER + ',""'),
        make_station_csv(daily_report(1), header=HEADER.lower()),
        make_station_csv(HEADER, daily_report(1), header=""),
        b"<html>Busy</html>",
        BOM_UTF8,
        b"",
    ]


def _make_station_files() -> list[tuple]:
    rng = random.Random(2)
    contents = _make_file_contents() * 3
    ids = rng.sample(range(-20, 1000), len(contents))
    names = ["A.csv", "B.csv", "_C.csv", "é d.csv"]
    return [
        (file_id, rng.choice(names), rng.choice([2022, 2023]), fetched_at, content)
        for file_id, content in zip(ids, contents)
        for fetched_at in [at("2024-01-01T23:00:00", hours=rng.randrange(4))]
    ]


def _make_archives() -> list[tuple]:
    contents = _make_file_contents()
    all_members = [(f"{index}.csv", content) for index, content in enumerate(contents)]
    first_csv, second_csv = contents[:2]
    names = [
        "0.csv",
        "../x.csv",
        "/abs.csv",
        "a\\b.csv",
        "a/../b",
        "..x.csv",
        "old/",
        "old/0.csv",
    ]
    names += ["0.CSV", "notes é:1.txt", ".hidden", "_x.csv", "data.gz"]
    edge_case_zip = make_zip(
        [("0.csv", first_csv), *[(name, second_csv) for name in names], ("empty", b"")]
    )
    valid_zip = make_zip([("0.csv", first_csv)])
    archives = {
        "everything.zip": make_zip(all_members),
        "deflated.zip": make_zip(all_members[:6], zipfile.ZIP_DEFLATED),
        "_strange name/é:*+%41": edge_case_zip,
        "..": make_zip([("0.csv", contents[2]), ("1.csv", contents[7])]),
        "": valid_zip,
        "no-members.zip": make_zip([]),
        "zero-bytes.zip": b"",
        "cut-off.zip": valid_zip[:-30],
        "bad-checksum.zip": make_zip(
            [("1.csv", second_csv), ("0.csv", b"abc")]
        ).replace(b"abc", b"abd"),
    }
    return [
        (name, at("2024-01-01T00:00:00", days=index // 2), content)
        for index, (name, content) in enumerate(archives.items())
    ]


def make_listing_html(*cells: str) -> str:
    rows = [
        "<th>Name</th>",
        "<td>Parent</td>",
        *cells,
        "<th><hr></th>",
        "<td>Footer</td>",
    ]
    return "<table>\n" + "".join(f"<tr>{row}</tr>\n" for row in rows) + "</table>"


def _make_pages() -> list[tuple]:
    def make_csv_listing(*names) -> str:
        return make_listing_html(
            *[f'<td><a href="x">{name}.csv</a></td><td>9K</td>' for name in names]
        )

    edge_case_html = make_listing_html(
        "<TD\nalign=left><b>a</b> &amp; b&#46;csv</TD >",
        "<td> r&eacute;sum&#xE9;&lt;b&gt; </td>",
        "<th>heading</th>",
        "<td></td><td>second</td>",
        "<td>unclosed",
        "<th>x</th><td>../up/</td>",
        "<td>&nbsp;</td>",
        "<td>0.csv</td>",
        "<td>0.csv</td>",
    )
    pages = [
        ("a", 2023, 0, make_csv_listing(0, 1, 2)),
        ("a", 2023, 1, None),
        ("a", 2023, 2, make_csv_listing(1, 2, 3)),
        ("a", 2023, 2, make_csv_listing(*range(1, 22))),
        ("a", 2023, 3, make_listing_html()),
        (
            "b",
            2023,
            0,
            edge_case_html.replace("table>", "TABLE>") + make_csv_listing("ignored"),
        ),
        ("b", 2023, 1, make_csv_listing(1).removesuffix("</table>")),
        ("a", 2022, 0, make_csv_listing("only")),
        ("a", 2024, 0, "<html>Not found</html>"),
        ("b", 2024, 0, "<table><tr><td>short.csv</td></tr></table>"),
    ]
    return [
        (
            page_id,
            f"https://{site}.example/{year}/",
            year,
            at("2024-01-01", days=days),
            html,
        )
        for page_id, (site, year, days, html) in enumerate(pages, start=-1)
    ]


def _make_responses() -> list[tuple]:
    contents = _make_file_contents()
    responses_by_url = {
        f"a.example/2023/{n}.csv": [(200, body)] for n, body in enumerate(contents)
    }
    responses_by_url |= {
        "a.example/2023/16.csv": [
            (503, b"busy"),
            (200, contents[0]),
            (200, contents[1]),
        ],
        "a.example/2023/17.csv": [(None, None), (404, b"gone"), (200, contents[0])],
        "a.example/2023/18.csv": [(500, b"oops")],
        "a.example/2023/19.csv": [(200, None), (200, contents[0])],
        "a.example/2023/20.csv": [(429, None), (None, b"late")],
        "b.example/2023/0.csv": [(200, contents[1])],
        "b.example/2023/../up/": [(200, contents[5])],
        "b.example/2023/a & b.csv": [(200, contents[0])],
        "b.example/2023/unlisted.csv": [(200, contents[0])],
    }
    rows = [
        (f"https://{url}", *response)
        for url, responses in responses_by_url.items()
        for response in responses
    ]
    return [(response_id, *row) for response_id, row in enumerate(rows)][::-1]


def _make_requests() -> list[tuple]:
    pattern_lists = [
        ["wind", "speed"],
        ["PRESSURE", None],
        [""],
        [" wind"],
        ["W.nd", "%"],
    ]
    return list(enumerate([*pattern_lists, [None], [], None]))

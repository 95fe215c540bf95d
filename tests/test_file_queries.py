"""Test the listing, download, file and archive queries against brute-force implementations.

Each test's name determines which query the ``result`` fixture runs.
"""

from collections import Counter
from urllib.parse import unquote_plus

import numpy as np

from isotach.schema import COORDINATES, FIELDS, HOURLY_MEASURES, WIND_SPEED
from tests import brute_force as slow
from tests.support import assert_same_rows, to_tuples


def get_sorted_pages(tables):
    pages = [page for page in slow.table(tables, "listing_pages") if slow.entries(page)]
    return sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"]))


def file_urls(pages):
    return {page["url"] + name for page in pages for name in slow.entries(page)}


def versions_by_file(tables):
    files = [
        file
        for file in slow.table(tables, "station_files")
        if slow.accepted(file["content"])
    ]
    files.sort(key=lambda file: (file["fetched_at"], file["file_id"]))
    return slow.group_by(
        files, lambda file: (file["file_name"], file["data_year"])
    ).values()


def parse_station_file_records(tables):
    files = slow.table(tables, "station_files")
    return [
        {**file, **record} for file in files for record in slow.records(file["content"])
    ]


def parse_archive_records(tables):
    return [
        {**archive, "member": name, **record}
        for archive in slow.table(tables, "zip_archives")
        for name, content in slow.station_members(archive["content"]).items()
        for record in slow.records(content)
    ]


def build_download_log(tables):
    responses = slow.table(tables, "http_responses")
    for url in file_urls(get_sorted_pages(tables)):
        attempts, status, body = slow.download(responses, url)
        outcome = {200: "stored", None: "timeout"}.get(status, "http_error")
        yield url, attempts, status, outcome, *slow.fingerprint(body)


def test_listing_entries(tables, result):
    expected = [
        (page["page_id"], page["data_year"], pos, name, page["url"] + name)
        for page in get_sorted_pages(tables)
        for pos, name in enumerate(slow.entries(page))
    ]
    assert_same_rows(result.rows, expected)


def test_source_url(tables, result):
    urls_df = result.frame.select("file_url", "as_listed")
    assert_same_rows(
        urls_df, [(url, True) for url in file_urls(get_sorted_pages(tables))]
    )


def test_listing_changes(tables, result):
    expected = []
    for url, pages in slow.group_by(
        get_sorted_pages(tables), lambda page: page["url"]
    ).items():
        previous_page_id, previous_names = None, set()
        for page in pages:
            names = set(slow.entries(page))
            for name in names ^ previous_names:
                change = "added" if name in names else "removed"
                expected.append((url, page["page_id"], previous_page_id, name, change))
            previous_page_id = page["page_id"]
            previous_names = names
    assert_same_rows(result.rows, expected)


def test_download_backlog(tables, result):
    files = slow.table(tables, "station_files")
    downloads = slow.group_by(
        files, lambda file: (file["file_name"], file["data_year"])
    )
    expected = []
    for page in {page["url"]: page for page in get_sorted_pages(tables)}.values():
        for name in filter(slow.station_name, set(slow.entries(page))):
            attempts = downloads[name, page["data_year"]]
            if not any(slow.accepted(file["content"]) for file in attempts):
                last_fetched_at = max(
                    (file["fetched_at"] for file in attempts), default=None
                )
                expected.append(
                    (
                        page["url"] + name,
                        name,
                        page["data_year"],
                        len(attempts),
                        last_fetched_at,
                    )
                )
    assert expected
    assert_same_rows(result.rows, expected)


def test_sample_files(tables, result):
    by_year = slow.group_by(get_sorted_pages(tables), lambda page: page["data_year"])
    sampled_rows = result.frame.collect()
    expected = [
        (year, draw, len(file_urls(by_year[year])))
        for year in by_year
        for draw in range(10)
    ]
    assert_same_rows([row[:3] for row in sampled_rows], expected)
    assert all(
        row.file_url in file_urls(by_year[row.data_year]) for row in sampled_rows
    )


def classify_http_status(status):
    error_types = {200: None, None: "timeout", 404: "not_found", 429: "throttled"}
    return error_types.get(
        status, "server_error" if status in range(500, 600) else "other_status"
    )


def test_fetch_urls(tables, result):
    expected = [
        (*row[:4], classify_http_status(row[2]), *row[4:])
        for row in build_download_log(tables)
    ]
    assert_same_rows(result.rows.drop_columns("message"), expected)


def test_sync_station_files(tables, result):
    stored_files = {
        (v[0]["file_name"], v[0]["data_year"]): v[-1] for v in versions_by_file(tables)
    }
    responses = slow.table(tables, "http_responses")
    expected = []
    for page in {page["url"]: page for page in get_sorted_pages(tables)}.values():
        for name in filter(slow.station_name, set(slow.entries(page))):
            attempts, status, body = slow.download(responses, page["url"] + name)
            if file := stored_files.get((name, page["data_year"])):
                attempts, status, body = 0, 200, file["content"]
            if status == 200 and slow.accepted(body):
                metadata = slow.fingerprint(body)[1], len(slow.records(body))
                row = "added" if attempts else "held", attempts, None, *metadata
            else:
                error = classify_http_status(status) or (
                    "bad_header" if body else "empty"
                )
                row = "failed", attempts, error, None, None
            expected.append((page["url"], name, page["data_year"], *row))
    assert_same_rows(result.rows, expected)


def test_refresh_growing_files(tables, result):
    responses = slow.table(tables, "http_responses")
    expected = []
    pages = get_sorted_pages(tables)
    latest_pages = {page["url"]: page for page in pages}
    listed_urls = {
        (name, page["data_year"]): page["url"] + name
        for page in pages
        if latest_pages[page["url"]] is page
        for name in slow.entries(page)
    }
    for *_, file in versions_by_file(tables):
        key = (file["file_name"], file["data_year"])
        old_content = file["content"]
        outcome = "unlisted"
        url = None
        attempts = 0
        new_content = old_content
        if file["fetched_at"].year > file["data_year"]:
            outcome = "complete"
        elif url := listed_urls.get(key):
            attempts, status, body = slow.download(responses, url)
            outcome = "failed"
            if status == 200 and slow.accepted(body):
                outcome = "unchanged" if body == old_content else "replaced"
                new_content = body
        counts = len(slow.records(old_content)), len(slow.records(new_content))
        expected.append(
            (*key, outcome, url, attempts, *counts, slow.fingerprint(new_content)[1])
        )
    assert_same_rows(result.rows, expected)


def get_latest_downloads(tables):
    files = slow.table(tables, "station_files")
    files.sort(key=lambda file: (file["fetched_at"], file["file_id"]))
    return {(file["data_year"], file["file_name"]): file["content"] for file in files}


def test_yearly_archives(tables, result):
    rows = result.rows.to_pylist()
    assert_same_rows(
        [
            (row["data_year"], row["member"], row["records"], not row["problem"])
            for row in rows
        ],
        [
            (*key, len(slow.records(content)), slow.accepted(content))
            for key, content in get_latest_downloads(tables).items()
        ],
    )
    assert all(row["archive_name"] == f"{row['data_year']}_0.zip" for row in rows)


def test_published_file_coverage(tables, result):
    expected = []
    for (year, name), content in get_latest_downloads(tables).items():
        if rows := slow.records(content):
            timestamps = sorted(
                filter(None, [slow.time(row["DATE"]) for row in rows])
            ) or [None]
            expected.append(
                (f"{year}/{name}", len(rows), timestamps[0], timestamps[-1])
            )
    actual = [(unquote_plus(path), *rest) for path, *rest in to_tuples(result.rows)]
    assert_same_rows(actual, expected)


def test_render_archive_maps(tables, result):
    expected = []
    for name, rows in slow.group_by(
        parse_archive_records(tables), lambda r: r["archive_name"]
    ).items():
        points = [
            (lat, lon, value, slow.number(lon), slow.number(lat))
            for (lat, lon), months in slow.group_by(
                slow.monthly_winds(rows).items(), place
            ).items()
            if (value := slow.mean(slow.mean(winds) for _, winds in months)) is not None
        ]
        points = [
            p for p in points if None not in p and abs(p[3]) <= 180 and abs(p[4]) <= 90
        ]
        xs, ys = ([point[axis] for point in points] for axis in (3, 4))
        expected += [
            (name, *p[:3], min(xs), max(xs), min(ys), max(ys), 1000, 500)
            for p in points
        ]
    assert_same_rows(result.rows.drop_columns(["pixel_x", "pixel_y"]), expected)

    for rows in slow.group_by(
        result.rows.to_pylist(), lambda row: row["archive_name"]
    ).values():
        fill_ratios, degree_spans = [], []
        for degree_col, pixel_col, size, sign in (
            ("lon", "pixel_x", 1000, 1),
            ("lat", "pixel_y", 500, -1),
        ):
            degrees, pixels = np.array(
                [(sign * float(r[degree_col]), r[pixel_col]) for r in rows]
            ).T
            expected_pixels = np.interp(
                degrees, [degrees.min(), degrees.max()], [pixels.min(), pixels.max()]
            )
            assert (
                np.abs(pixels - expected_pixels).max() <= 1
                and 0 <= pixels.min() <= pixels.max() < size
            )
            fill_ratios.append(np.ptp(pixels) / size)
            degree_spans.append(np.ptp(degrees))
        assert max(fill_ratios) >= 0.5 or max(degree_spans) == 0


def place(month_with_winds):
    return month_with_winds[0][:2]


def test_mirror_listed_files(tables, result):
    assert_same_rows(result.rows, build_download_log(tables))


def test_acquire_station_archives(tables, result):
    responses = slow.table(tables, "http_responses")
    actual = result.frame.collect()
    sampled_names = {(row.page_id, row.draw): row.name for row in actual}
    expected = []
    for page in get_sorted_pages(tables):
        names = [sampled_names[page["page_id"], draw] for draw in range(10)]
        assert set(names) <= set(slow.entries(page))
        bodies = {
            name: slow.download(responses, page["url"] + name)[2] for name in names
        }
        member_count = sum(body is not None for body in bodies.values())
        for draw, name in enumerate(names):
            metadata = (
                bodies[name] is not None,
                *slow.fingerprint(bodies[name]),
                member_count,
            )
            expected.append(
                (page["page_id"], draw, name, page["url"] + name, *metadata)
            )
    assert_same_rows(actual, expected)


def test_year_listing_to_heatmap(tables, result):
    responses = slow.table(tables, "http_responses")
    latest_pages = {
        page["url"]: page
        for page in get_sorted_pages(tables)
        if page["data_year"] == 2023
    }
    bodies = [
        slow.download(responses, url)[2] or b""
        for url in file_urls(latest_pages.values())
    ]
    expected = slow.heatmap(record for body in bodies for record in slow.records(body))
    assert_same_rows(result.rows, expected)


def test_pack_archives(tables, result):
    files = slow.table(tables, "station_files")
    latest_contents = {
        (file["data_year"], file["fetched_at"].date(), file["file_name"]): file[
            "content"
        ]
        for file in sorted(
            files, key=lambda file: (file["fetched_at"], file["file_id"])
        )
    }
    packed_df = result.frame
    expected = [
        (*key, *slow.fingerprint(content)) for key, content in latest_contents.items()
    ]
    assert_same_rows(packed_df.drop("archive_name"), expected)
    groups = (
        packed_df.select("archive_name", "data_year", "fetch_day").distinct().collect()
    )
    assert len({row.archive_name for row in groups}) == len(groups)


def test_unpack_archives(tables, result):
    expected = []
    for archive in slow.table(tables, "zip_archives"):
        members = slow.members(archive["content"]) or []
        for index, (name, content) in enumerate(members):
            superseded = name in dict(members[index + 1 :])
            expected.append(
                (archive["archive_name"], name, superseded, *slow.fingerprint(content))
            )
    assert_same_rows(result.rows, expected)


def test_archive_audit(tables, result):
    expected = []
    for archive in slow.table(tables, "zip_archives"):
        content, counts = archive["content"], [None] * 5
        members, station_members = slow.members(content), slow.station_members(content)
        if members is not None:
            names = [name for name, _ in members]
            counts = [
                len(names),
                len(names) - len(set(names)),
                sum(map(slow.unsafe, names)),
            ]
            counts += [
                len(station_members),
                sum(map(slow.accepted, station_members.values())),
            ]
        expected.append(
            (archive["archive_name"], len(content), members is not None, *counts)
        )
    assert_same_rows(result.rows, expected)


def test_redelivered_members(tables, result):
    deliveries = sorted(
        (archive["arrived_at"], archive["archive_name"], member)
        for archive in slow.table(tables, "zip_archives")
        for member in slow.station_members(archive["content"]).items()
    )
    expected = [
        (
            name,
            *slow.fingerprint(content)[::-1],
            len(copies),
            copies[0][1],
            copies[-1][1],
        )
        for (name, content), copies in slow.group_by(
            deliveries, lambda delivery: delivery[2]
        ).items()
        if len(copies) > 1
    ]
    assert_same_rows(result.rows, expected)


def test_extract_archives(tables, result):
    expected = [
        (archive["archive_name"], name, *slow.fingerprint(content))
        for archive in slow.table(tables, "zip_archives")
        for name, content in dict(slow.members(archive["content"]) or []).items()
        if not name.endswith("/") and not slow.unsafe(name)
    ]
    assert_same_rows(result.rows, expected)


def get_member_outcomes(archives):
    for archive in archives:
        has_directory, members = slow.recover_archive_members(archive["content"])
        for name in filter(slow.station_name, members):
            content, error = members[name], None
            if not content:
                error = "damaged_member" if content is None else "empty"
            elif not slow.accepted(content):
                is_reordered = sorted(slow.parse_csv_lines(content)[0]) == sorted(
                    FIELDS
                )
                error = "reordered" if is_reordered else "no_header"
            record_count = 0 if error else len(slow.records(content))
            yield archive["archive_name"], name, has_directory, error, record_count


def test_newest_archived_files(tables, result):
    archives = slow.table(tables, "zip_archives")
    archives.sort(key=lambda archive: (archive["arrived_at"], archive["archive_name"]))
    expected, loaded_names = [], set()
    for row in get_member_outcomes(reversed(archives)):
        _, name, _, error, _ = row
        if name not in loaded_names:
            expected.append(row)
        if not error:
            loaded_names.add(name)
    assert_same_rows(result.rows, expected)


def test_salvage_archives(tables, result):
    archives = slow.table(tables, "zip_archives")
    unreadable = [
        archive for archive in archives if slow.members(archive["content"]) is None
    ]
    expected = list(get_member_outcomes(unreadable))
    assert any(record_count for *_, record_count in expected)
    assert_same_rows(result.rows, expected)


def test_analyse_archives(tables, result):
    by_archive = slow.group_by(
        parse_archive_records(tables), lambda row: row["archive_name"]
    )
    expected = [
        (name, "WindSpeed Heatmap", *point)
        for name, rows in by_archive.items()
        for point in slow.heatmap(rows)
    ]
    assert_same_rows(result.rows, expected)


def test_ingest_arrivals(tables, result):
    columns = [
        "archive_name",
        "member",
        "STATION",
        "DATE",
        "LATITUDE",
        "LONGITUDE",
        WIND_SPEED,
    ]
    expected = [
        [row[name] for name in columns] for row in parse_archive_records(tables)
    ]
    assert_same_rows(result.rows, expected)


def test_stream_heatmap(tables, result):
    valid_rows = [
        row for row in parse_archive_records(tables) if slow.time(row["DATE"])
    ]
    latest_rows = []
    for rows in slow.group_by(
        valid_rows, lambda row: (row["member"], row["DATE"][:7])
    ).values():
        deliveries = slow.group_by(
            rows, lambda row: (row["arrived_at"], row["archive_name"])
        )
        latest_rows += deliveries[max(deliveries)]
    expected = [point[:2] + point[4:] for point in slow.heatmap(latest_rows)]
    assert_same_rows(result.rows, expected)


def test_write_files(tables, result):
    files = slow.table(tables, "station_files")
    expected = [
        (f"{file['file_id']}.csv", *slow.fingerprint(file["content"])) for file in files
    ]
    assert_same_rows(result.rows, expected)


def test_station_file_audit(tables, result):
    expected = []
    for file in slow.table(tables, "station_files"):
        header, *lines = slow.parse_csv_lines(file["content"])
        if header == FIELDS:
            records = [line for line in lines if line and line[2:3] != ["LATITUDE"]]
            audit_values = [
                "accepted",
                len(records),
                sum(line[2:3] == ["LATITUDE"] for line in lines),
                sum(len(line) < 125 for line in records),
                sum(len(line) > 125 for line in records),
                sum(not slow.time("".join(line[1:2])) for line in records),
            ]
        else:
            status = "reordered" if sorted(header) == sorted(FIELDS) else "no_header"
            audit_values = [status if file["content"] else "empty", *[None] * 5]
        expected.append((file["file_id"], *audit_values))
    assert_same_rows(result.rows, expected)


def test_read_observations(tables, result):
    columns = [
        "file_id",
        "STATION",
        "DATE",
        *COORDINATES,
        "NAME",
        "REPORT_TYPE",
        WIND_SPEED,
    ]
    expected = [
        (
            *[row[name] for name in columns],
            sum(row[field] is not None for field in FIELDS),
        )
        for row in parse_station_file_records(tables)
    ]
    assert_same_rows(result.rows, expected)


def test_file_revision_diff(tables, result):
    def get_measures_by_report(file):
        rows = slow.group_by(
            slow.records(file["content"]), lambda r: (r["DATE"], r["REPORT_TYPE"])
        )
        return {
            key: {tuple(map(row.get, HOURLY_MEASURES)) for row in rows[key]}
            for key in rows
        }

    expected = []
    for versions in versions_by_file(tables):
        for old_file, new_file in zip(versions, versions[1:]):
            old, new = get_measures_by_report(old_file), get_measures_by_report(
                new_file
            )
            matches = [old[key] == new[key] for key in old.keys() & new.keys()]
            counts = (
                len(new) - len(matches),
                len(old) - len(matches),
                matches.count(False),
                sum(matches),
            )
            expected.append((new_file["file_id"], old_file["file_id"], *counts))
    assert_same_rows(result.rows, expected)


def test_collect_location_readings(tables, result):
    rows = parse_station_file_records(tables)
    totals = Counter(map(slow.location, rows))
    counts = Counter((*slow.location(row), row[WIND_SPEED]) for row in rows)
    expected = [(*key, count, totals[key[:2]]) for key, count in counts.items()]
    assert_same_rows(result.rows, expected)


def test_store_monthly_series(tables, result):
    winds = slow.monthly_winds(parse_station_file_records(tables))
    expected = [
        (*location, pos, month, slow.mean(winds[(*location, month)]))
        for location, keys in slow.group_by(winds, lambda key: key[:2]).items()
        for pos, month in enumerate(sorted(key[2] for key in keys))
    ]
    assert_same_rows(result.rows, expected)


def test_replace_refetched_files(tables, result):
    latest_contents = [versions[-1]["content"] for versions in versions_by_file(tables)]
    winds = slow.monthly_winds(
        record for content in latest_contents for record in slow.records(content)
    )
    expected = [(*key, len(values), slow.mean(values)) for key, values in winds.items()]
    assert_same_rows(result.rows, expected)


def test_merge_downloaded_reports(tables, result):
    def get_latest_reports(rows, version_col):
        valid_rows = [
            row for row in rows if row["STATION"] is not None and slow.time(row["DATE"])
        ]
        valid_rows.sort(
            key=lambda row: (
                row[version_col],
                row[WIND_SPEED] is not None,
                row[WIND_SPEED],
            )
        )
        return {
            (row["STATION"], slow.time(row["DATE"]), row["REPORT_TYPE"]): candidate
            for row in valid_rows
            for candidate in [(row[version_col], row[WIND_SPEED])]
            if row["LATITUDE"] != "LATITUDE"
        }

    existing = get_latest_reports(slow.table(tables, "observations"), "arrived_at")
    merged = {key: ("kept", *candidate) for key, candidate in existing.items()}
    for key, candidate in get_latest_reports(
        parse_station_file_records(tables), "fetched_at"
    ).items():
        if key not in existing:
            merged[key] = ("inserted", *candidate)
        elif candidate[0] > existing[key][0]:
            merged[key] = ("updated", *candidate)
    expected = [(*key, *outcome) for key, outcome in merged.items()]
    assert_same_rows(result.rows, expected)

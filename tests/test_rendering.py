"""Tests for map rendering, including decoding the generated PNG files."""

import struct
import zlib
from pathlib import Path

import numpy as np
from isotach.plans.analysis import draw_maps, map_archives
from isotach.queries import maps
from isotach.queries.sql_fragments import OBSERVATIONS
from isotach.sources.store import Store
from tests.support import assert_same_rows, report, run_sql, make_station_csv, make_zip


def decode(path: Path) -> np.ndarray:
    data, chunks, offset = path.read_bytes(), {}, 8
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    while offset < len(data):
        end = offset + 8 + int.from_bytes(data[offset : offset + 4], "big")
        assert zlib.crc32(data[offset + 4 : end]) == int.from_bytes(
            data[end : end + 4], "big"
        )
        chunks[data[offset + 4 : offset + 8]], offset = data[offset + 8 : end], end + 4
    assert list(chunks) == [b"IHDR", b"PLTE", b"IDAT", b"IEND"]
    width, height = struct.unpack(">II", chunks[b"IHDR"][:8])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, width + 1
    )
    return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[scanlines[:, 1:]]


def get_images_dir(spark, output: str) -> Path:
    return Path(*Store(spark, output).folders("images"))


def test_one_image_per_measure_and_month(spark, tables, output):
    index_df = maps.render_heatmap_images(spark, tables, output)
    expected_sql = f"""{OBSERVATIONS}
        SELECT measure || '/' || month || '.png', count(*) FILTER (on_globe),
               min(mean) FILTER (on_globe), max(mean) FILTER (on_globe)
        FROM monthly GROUP BY ALL"""
    assert_same_rows(
        index_df.select("path", "points", "vmin", "vmax"), run_sql(tables, expected_sql)
    )
    folder = get_images_dir(spark, output)
    written_files = [
        (str(path.relative_to(folder)), path.stat().st_size)
        for path in folder.glob("*/*")
    ]
    assert_same_rows(index_df.select("path", "size"), written_files)


def test_one_image_per_measure(spark, awkward_tables, output):
    names = [
        row.path
        for row in maps.render_measure_maps(spark, awkward_tables, output).collect()
    ]
    assert len(names) == 16
    assert {decode(get_images_dir(spark, output) / name).shape for name in names} == {
        (500, 1000, 3)
    }


def test_rerendering_removes_stale_images(spark, output):
    for measure in ("Old", "New"):
        values_df = spark.sql(
            f"SELECT '{measure}' AS measure, '1' AS lat, '2' AS lon, 3D AS value"
        )
        draw_maps(values_df, output)
    assert [path.name for path in get_images_dir(spark, output).iterdir()] == [
        "New.png"
    ]


def test_map_is_retained_when_archive_is_removed_from_input(spark, tmp_path, output):
    rows = [
        report(wind=4, HourlyVisibility=9),
        report(lat="95", wind=4),
        report(date="never"),
    ]
    for day, names in {"monday": "ab", "tuesday": "bc"}.items():
        (tmp_path / day).mkdir()
        for name in names:
            (tmp_path / day / name).write_bytes(
                make_zip([("A.csv", make_station_csv(*rows))])
            )
    map_archives(spark, str(tmp_path / "monday"), output, suffix="")
    rendered_df = map_archives(
        spark, str(tmp_path / "tuesday"), output, ["Visibility"], suffix=""
    )
    assert_same_rows(rendered_df.select("archive_name"), [("b",), ("c",)])

    store = Store(spark, output)
    folder = get_images_dir(spark, output)
    expected = [("WindSpeed/a.png",), ("Visibility/b.png",), ("Visibility/c.png",)]
    assert_same_rows(store.read("markers").select("path"), expected)
    assert_same_rows(
        [(str(path.relative_to(folder)),) for path in folder.glob("*/*")], expected
    )
    for table in ("undrawn", "quarantine"):
        assert_same_rows(store.read(table).select("archive_name"), zip("abc"))

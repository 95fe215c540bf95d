"""Tests for the analysis jobs on a small station network with hand-computed expected results."""

import json
from pathlib import Path

import pytest

from isotach.operators import heatmaps, means, nesting
from isotach.plans import analysis
from isotach.schema import TEMPERATURE, WIND_SPEED
from isotach.sources.series import read_series
from isotach.sources.store import Store
from tests.support import (
    assert_same_rows,
    observations,
    report,
    make_station_csv,
    make_zip,
)

MEASURE_PATTERNS = ["WindSpeed", "drybulb"]
MEASURES = [TEMPERATURE, WIND_SPEED]
SAMPLE_REPORTS = [
    report(
        station=station, date=date, lat=lat, lon=lon, temperature=temperature, wind=wind
    )
    for station, date, lat, lon, temperature, wind in [
        ("A", "2023-01-01T00:00:00", "10.5", "-20.25", 35, 3),
        ("A", "2023-01-01T00:00:00", "10.5", "-20.25", 35, 3),
        ("B", "2023-01-31T23:59:59", "10.5", "-20.25", "50s", 6),
        ("A", "2023-02-01T00:00:00", "10.5", "-20.25", None, 10),
        ("A", "2023-02-02T00:00:00", "10.5", "-20.25", 45, "7s"),
        ("A", "2023-03-12T02:30:00", "10.5", "-20.25", 55, "NaN"),
        ("C", "2023-01-01T00:00:00", "10.50", "-20.25", -5, 0),
        ("C", "2024-01-01T00:00:00", "10.50", "-20.25", 15, 6),
        ("D", "2023-01-01T00:00:00", "-33.0", "151.0", 25, None),
        ("E", "2023-06-01T00:00:00", "0.0", "0.0", "M", 4),
    ]
]
# The first location's wind speed is the mean of its monthly means (7), not of its readings (5.5).
EXPECTED_HEATMAP = [
    ("DryBulbTemperature", "10.5", "-20.25", 45, 1),
    ("DryBulbTemperature", "10.50", "-20.25", 5, 0),
    ("DryBulbTemperature", "-33.0", "151.0", 25, 0.5),
    ("DryBulbTemperature", "0.0", "0.0", None, None),
    ("WindSpeed", "10.5", "-20.25", 7, 1),
    ("WindSpeed", "10.50", "-20.25", 3, 0),
    ("WindSpeed", "-33.0", "151.0", None, None),
    ("WindSpeed", "0.0", "0.0", 4, 0.25),
]
HEATMAP_COLUMNS = ["measure", "lat", "lon", "value", "intensity"]
INVALID_DATE_REPORT = report(date="2023-02-30T00:00:00", wind=99)


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "input").mkdir()
    return tmp_path / "input"


def test_monthly_means(spark):
    assert_same_rows(
        means.monthly_means(
            observations(spark, [*SAMPLE_REPORTS, INVALID_DATE_REPORT]), MEASURES
        ),
        [
            ("10.5", "-20.25", "2023-01", 35, 4),
            ("10.5", "-20.25", "2023-02", 45, 10),
            ("10.5", "-20.25", "2023-03", 55, None),
            ("10.50", "-20.25", "2023-01", -5, 0),
            ("10.50", "-20.25", "2024-01", 15, 6),
            ("-33.0", "151.0", "2023-01", 25, None),
            ("0.0", "0.0", "2023-06", None, 4),
        ],
    )


def test_colour_scale_handles_constant_and_all_null_values(spark):
    observations_df = observations(
        spark, [report(wind=4), report(lat="1", wind=4), report(lat="2")]
    )
    points_df = heatmaps.heatmap_points(means.heatmap_values(observations_df, MEASURES))
    expected = [(4, 0), (4, 0), (4, None)] + [(None, None)] * 3
    assert_same_rows(points_df.select("vmin", "intensity"), expected)


def test_large_groups_are_nested_in_several_parts(spark):
    observations_df = observations(
        spark, [report(wind=n % 300) for n in range(600)] + [report(lat=None)]
    )
    nested_rows = nesting.location_readings(
        observations_df, [WIND_SPEED], part_size=50
    ).collect()
    assert len(nested_rows) == 7 and max(len(row.readings) for row in nested_rows) < 100
    entries = [(row.lat, *entry) for row in nested_rows for entry in row.readings]
    assert_same_rows(
        entries, [("10.5", str(n), 2) for n in range(300)] + [(None, None, 1)]
    )


def test_failed_analysis_preserves_previous_output_and_can_be_rerun(
    spark, output, monkeypatch
):
    observations_df = observations(spark, [*SAMPLE_REPORTS, INVALID_DATE_REPORT])
    analysis.analyse_observations(
        observations(spark, SAMPLE_REPORTS[:1]), output, MEASURE_PATTERNS
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(analysis, "heatmap_points", lambda *_: 1 / 0)
        analysis.analyse_observations(observations_df, output, MEASURE_PATTERNS)
    assert Store(spark, output).read("readings").count() == 1

    analysis.analyse_observations(observations_df, output, MEASURE_PATTERNS)
    store = Store(spark, output)
    assert_same_rows(store.read("heatmap").select(HEATMAP_COLUMNS), EXPECTED_HEATMAP)
    raw_wind_speeds = [
        (row[WIND_SPEED],) for row in [*SAMPLE_REPORTS, INVALID_DATE_REPORT]
    ]
    assert_same_rows(store.read("readings").select(WIND_SPEED), raw_wind_speeds)
    quarantined_df = store.read("quarantine").select("DATE", "problem")
    assert_same_rows(quarantined_df, [(INVALID_DATE_REPORT["DATE"], "invalid_date")])
    assert sorted(len(row.series) for row in store.read("series").collect()) == [
        1,
        1,
        2,
        3,
    ]


def test_analysis_raises_when_no_measure_matches(spark, output):
    with pytest.raises(ValueError, match="matches no hourly measure"):
        analysis.analyse_observations(
            observations(spark, SAMPLE_REPORTS), output, ["LATITUDE"]
        )


def test_rerun_overwrites_results_only_for_its_input_archives(spark, tmp_path, output):
    def run_analysis(run_id: str, **archives: bytes):
        (tmp_path / run_id).mkdir()
        for name, content in archives.items():
            (tmp_path / run_id / f"{name}.zip").write_bytes(content)
        return analysis.analyse_archives(
            spark, str(tmp_path / run_id), output, MEASURE_PATTERNS
        )

    valid_zip = make_zip(
        [
            ("all.csv", make_station_csv(*SAMPLE_REPORTS, INVALID_DATE_REPORT)),
            ("page.csv", b"<html>"),
        ]
    )
    first_run_df = run_analysis("first", kept=valid_zip, spoiled=valid_zip, mended=b"")
    assert_same_rows(first_run_df.select(HEATMAP_COLUMNS), EXPECTED_HEATMAP * 2)
    run_analysis(
        "second",
        spoiled=valid_zip[:-9],
        mended=make_zip([("all.csv", make_station_csv(*SAMPLE_REPORTS))]),
    )

    store = Store(spark, output)
    expected = [
        (name, *point)
        for name in ("kept.zip", "mended.zip")
        for point in EXPECTED_HEATMAP
    ]
    assert_same_rows(
        store.read("heatmap").select("archive_name", *HEATMAP_COLUMNS), expected
    )
    assert (store.read("readings").count(), store.read("series").count()) == (21, 8)
    assert_same_rows(
        store.read("quarantine").selectExpr(
            "archive_name", "member", "split(problem, ':')[0]"
        ),
        [
            ("kept.zip", "all.csv", "invalid_date"),
            ("kept.zip", "page.csv", "no_header"),
            ("spoiled.zip", None, "unreadable_archive"),
        ],
    )
    assert not list(tmp_path.rglob("*.csv"))


def test_rerun_supports_different_measures(spark, tmp_path, output):
    for run_id, names, patterns in (
        ("1", "ab", ["WindSpeed"]),
        ("2", "b", MEASURE_PATTERNS),
    ):
        (tmp_path / run_id).mkdir()
        for name in names:
            (tmp_path / run_id / f"{name}.zip").write_bytes(
                make_zip([("A.csv", make_station_csv(*SAMPLE_REPORTS))])
            )
        analysis.analyse_archives(spark, str(tmp_path / run_id), output, patterns)
    expected = [("a.zip", *row) for row in EXPECTED_HEATMAP[4:]] + [
        ("b.zip", *row) for row in EXPECTED_HEATMAP
    ]
    store = Store(spark, output)
    rebuilt_df = analysis.build_heatmap(store.read("series"), ["archive_name"])
    for heatmap_df in (store.read("heatmap"), rebuilt_df):
        assert_same_rows(heatmap_df.select("archive_name", *HEATMAP_COLUMNS), expected)
    temperature_archives_df = (
        store.read("readings")
        .dropna(subset=TEMPERATURE)
        .select("archive_name")
        .distinct()
    )
    assert_same_rows(temperature_archives_df, [("b.zip",)])


@pytest.mark.parametrize("format", ["json", "parquet"])
def test_merges_series_shards_from_plain_directory(
    spark, folder, tmp_path, output, format
):
    runs = [
        ("b", "2024-01-01", {"2023-02": 3, "2023-01": 9}),
        ("a", "2024-01-01", {"2023-01": 1}),
        ("c", "2024-01-02", {"2023-01": None, "2023-03": None}),
    ]
    (folder / "nested").mkdir()
    for (name, arrival_date, monthly_means), shard in zip(
        runs, ["averages.txt-00000", "x.json", "nested/y"]
    ):
        series = [
            {"month": month, WIND_SPEED: mean} for month, mean in monthly_means.items()
        ]
        record = {
            "archive_name": name,
            "arrived_at": f"{arrival_date}T00:00:00",
            "lat": "10.50",
            "lon": None,
        }
        (folder / shard).write_text(json.dumps({**record, "series": series}) + "\n")
    if format == "parquet":
        shards_df = read_series(spark, folder, analysis.RUN_SERIES, "json")
        folder = tmp_path / "copy"
        shards_df.write.parquet(str(folder))
    monthly_means = analysis.merge_series_shards(
        spark, str(folder), output, format=format
    )
    assert_same_rows(
        monthly_means.select("pos", "runs", f"{WIND_SPEED}.*"),
        [(0, 3, 9, "b", 1, 9), (1, 1, 3, "b", 3, 3), (2, 1, None, None, None, None)],
    )
    [(lat, lon, series)] = read_series(spark, output).collect()
    assert (lat, lon, [mean for _, mean in series]) == ("10.50", None, [9, 3, None])


def test_collects_location_readings_from_directory(spark, folder, output):
    (folder / "all.csv").write_bytes(
        make_station_csv(*SAMPLE_REPORTS, INVALID_DATE_REPORT)
    )
    (folder / "empty.csv").write_bytes(b"")
    (folder / "notes.txt").write_bytes(make_station_csv(*SAMPLE_REPORTS))
    for _ in range(2):
        analysis.collect_location_readings(spark, str(folder), output)
    store = Store(spark, output)
    latitudes = [row.LATITUDE for row in store.read("readings").collect()]
    assert latitudes == sorted(
        row["LATITUDE"] for row in [*SAMPLE_REPORTS, INVALID_DATE_REPORT]
    )
    assert_same_rows(store.read("quarantine"), [("empty.csv", "empty")])


@pytest.mark.parametrize("format", ["json", "parquet"])
def test_builds_heatmap_from_stored_series(spark, folder, tmp_path, output, format):
    (folder / "all.csv").write_bytes(make_station_csv(*SAMPLE_REPORTS))
    analysis.store_monthly_series(
        spark, str(folder), output, MEASURE_PATTERNS, format, strict=True
    )
    expected_df = analysis.build_series(observations(spark, SAMPLE_REPORTS), MEASURES)
    assert_same_rows(read_series(spark, output), expected_df)

    heatmap_output = str(tmp_path / "maps")
    assert_same_rows(
        analysis.heatmap_from_series(spark, output, heatmap_output).select(
            HEATMAP_COLUMNS
        ),
        EXPECTED_HEATMAP,
    )
    [table_dir] = Store(spark, heatmap_output).folders("heatmap")
    assert spark.read.parquet(f"{table_dir}/measure=WindSpeed").count() == 4


def test_json_series_include_null_fields(spark, folder, output):
    (folder / "a.csv").write_bytes(make_station_csv(report(lat=None, lon="1.50")))
    analysis.store_monthly_series(spark, str(folder), output)
    [line] = "".join(
        path.read_text() for path in Path(output).glob("series/*/*.json")
    ).splitlines()
    series = [{"month": "2023-01", WIND_SPEED: None}]
    assert json.loads(line) == {"lat": None, "lon": "1.50", "series": series}


@pytest.mark.parametrize(
    "content, problem",
    [(make_station_csv(INVALID_DATE_REPORT), "invalid_date"), (b"x", "no_header")],
    ids=["undated record", "rejected file"],
)
def test_invalid_input_raises_in_strict_mode_and_is_quarantined_otherwise(
    spark, folder, output, content, problem
):
    (folder / "bad.csv").write_bytes(content)
    with pytest.raises(analysis.RejectedInputError, match=f"bad.csv: {problem}"):
        analysis.store_monthly_series(spark, str(folder), output, strict=True)
    assert Store(spark, output).tables() == []
    assert analysis.store_monthly_series(spark, str(folder), output).isEmpty()
    quarantined_df = Store(spark, output).read("quarantine").select("file", "problem")
    assert_same_rows(quarantined_df, [("bad.csv", problem)])

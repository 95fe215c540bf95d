"""Test the CLI commands, chained as they would be in a scheduled pipeline."""

from pathlib import Path

import pytest

from isotach.cli import main
from isotach.queries import catalog
from isotach.sources.store import Store
from isotach.streaming.deliveries import read_ingested
from tests.support import (
    assert_same_rows,
    observations,
    report,
    make_station_csv,
    make_zip,
)


def test_pipeline_renders_images_from_recorded_listings(
    spark, sample_tables, tmp_path, capsys
):
    def run(command: str, output: str, *options) -> Path:
        main([command, "--output", str(tmp_path / output), *map(str, options)], spark)
        return tmp_path / output

    landing_dir = (
        run("acquire", "a", "--recorded", sample_tables, "--years", 2023) / "archives"
    )
    analysis_dir = run(
        "analyse-archives", "b", "--input", landing_dir, "--fields", "gust", "--draw"
    )
    assert list(analysis_dir.glob("images/*/WindGustSpeed/page-*.png"))
    ingested_df = read_ingested(spark, str(run("ingest", "c", "--input", landing_dir)))
    assert (
        ingested_df.count()
        == Store(spark, str(analysis_dir)).read("readings").count()
        > 0
    )

    extracted_dir = min(run("extract", "d", "--input", landing_dir).glob("files/*/*"))
    run(
        "heatmap",
        "f",
        "--input",
        run("series", "e", "--input", extracted_dir),
        "--draw",
    )
    assert list(tmp_path.glob("f/images/*/WindSpeed.png"))
    assert "failed_downloads" in capsys.readouterr().out


def test_backfill_renders_images_for_year(spark, awkward_tables, output):
    source_args = ["--recorded", awkward_tables, "--years", "2023"]
    main(["backfill", *source_args, "--output", output, "--draw"], spark)
    assert list(Path(output).glob("2023/images/*/WindSpeed.png"))


def test_analyse_renders_each_matching_field(spark, awkward_tables, output):
    table_path = f"{awkward_tables}/observations.parquet"
    main(
        [
            "analyse",
            "--input",
            table_path,
            "--output",
            output,
            "--fields",
            "wind",
            "--draw",
        ],
        spark,
    )
    image_names = sorted(path.stem for path in Path(output).glob("images/*/*"))
    assert image_names == ["WindDirection", "WindGustSpeed", "WindSpeed"]


def test_pipeline_runs_region_query_and_wind_lookup_from_files(spark, tmp_path):
    def run(command: str, source: Path, *options) -> Store:
        output = str(tmp_path / command)
        main(
            [command, "--input", str(source), "--output", output, *map(str, options)],
            spark,
        )
        return Store(spark, output)

    year_dir = tmp_path / "files/2023"
    year_dir.mkdir(parents=True)
    content = make_station_csv(report(wind=4), report(wind=8, lat=50))
    (year_dir / "A.csv").write_bytes(content)
    (year_dir / "weather.zip").write_bytes(make_zip([("A.csv", content)]))
    versions_df = run("ingest-versions", year_dir.parent).read("versions")
    assert_same_rows(versions_df.select("folder", "records"), [("2023", 2)])

    index_store = run("index-series", run("series", year_dir).root)
    region_store = run("region", index_store.root, "--box", 0, 20, -30, -10)
    assert_same_rows(
        run("heatmap", region_store.root).read("heatmap").select("value"), [(4,)]
    )

    [observations_dir] = run("load", year_dir.parent).folders("observations")
    places_df = spark.sql(
        "SELECT 50.1 lat, -20.25 lon, TIMESTAMP_NTZ '2023-01-01 05:00' observed_at"
    )
    places_df.write.parquet(str(tmp_path / "places"))
    winds_df = run(
        "wind-at", observations_dir, "--places", tmp_path / "places", "--hours", 5
    ).read("places")
    assert_same_rows(winds_df.select("wind_speed"), [(8,)])


def test_watch_ingests_each_batch_exactly_once(spark, tmp_path, output):
    input_dir = str(tmp_path / "loads")
    for wind in (2, 6):
        observations(spark, [report(wind=wind)]).write.mode("append").parquet(input_dir)
        main(
            [
                "watch",
                "--keep",
                "monthly-means",
                "--input",
                input_dir,
                "--output",
                output,
            ],
            spark,
        )
    means_df = Store(spark, output).read("monthly_means")
    assert_same_rows(means_df.select("reports", "mean_wind"), [(2, 4)])
    with pytest.raises(ValueError, match="already keeps monthly-means"):
        main(
            ["watch", "--keep", "sessions", "--input", input_dir, "--output", output],
            spark,
        )


@pytest.mark.parametrize("name", ["to_point", "approx_network_coverage"])
def test_query_writes_result_table(spark, awkward_tables, output, name):
    main(
        ["query", "--name", name, "--tables", awkward_tables, "--output", output], spark
    )
    assert not Store(spark, output).read("result").isEmpty()


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )


def test_describe_prints_description_and_rejects_unknown_query(capsys):
    main(["describe", "--name", "wind_rose"])
    assert "One row per location" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["describe", "--name", "wind_tulip"])
    assert "no query is named 'wind_tulip'" in capsys.readouterr().err


def test_analyse_rejects_unmatched_fields(capsys):
    with pytest.raises(SystemExit):
        main(["analyse", "--input", "in", "--output", "out", "--fields", "snow"])
    assert "matches no hourly measure" in capsys.readouterr().err


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in catalog() if f"`{name}`" not in readme] == []

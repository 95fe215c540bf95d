"""Scalability tests: query plans, data skew, task failures and empty input."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.joins import BROADCAST_ROWS, null_safe_join
from isotach.operators import checks, reports, stations, wind
from isotach.operators.nesting import cluster_by_location
from isotach.plans import analysis, loading
from isotach.queries import catalog, maps, quality
from isotach.schema import WIND_SPEED
from isotach.sources.station_csv import parse_station_folder, records
from isotach.sources.store import Store
from isotach.sources.tables import load_observations, load_table
from tests.support import (
    assert_same_rows,
    fail_first_attempt,
    report,
    run_sql,
    make_station_csv,
)

# These queries describe the schema, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {"column_profile": 125, "measure_label": 16}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", catalog())
@pytest.mark.parametrize("tables", ["empty"], indirect=True)
def test_query_runs_on_empty_tables_with_valid_plan(tables, result, name):
    assert result.rows.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "right_rows, strategy",
    [
        (None, "SortMergeJoin"),
        (BROADCAST_ROWS + 1, "SortMergeJoin"),
        (2, "BroadcastHashJoin"),
    ],
)
def test_join_broadcasts_only_known_small_tables(spark, plan_of, right_rows, strategy):
    df = spark.range(2).selectExpr("nullif(id, 0) AS key", "id")
    joined_df = null_safe_join(
        df, df.toDF("key", "other"), ["key"], right_rows=right_rows
    )
    assert strategy in plan_of(joined_df)
    assert_same_rows(joined_df, [(None, 0, 0), (1, 1, 1)])


def test_heatmap_prunes_columns_and_avoids_python_udfs(spark, awkward_tables, plan_of):
    plan = plan_of(maps.heatmap_points(spark, awkward_tables))
    read_schema = "DATE:string,LATITUDE:string,LONGITUDE:string,HourlyWindSpeed:string"
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {read_schema}
    assert "Not(EqualNullSafe(LATITUDE,LATITUDE))" in plan
    assert "partial_avg" in plan and "Python" not in plan


def test_listing_parsing_avoids_python_udfs(spark, awkward_tables, plan_of):
    assert "Python" not in plan_of(catalog()["listing_entries"](spark, awkward_tables))


@pytest.mark.parametrize(
    "operator",
    [
        checks.temperature_spikes,
        checks.stuck_sensor_runs,
        wind.high_wind_episodes,
        wind.hourly_series,
        wind.rolling_wind,
        stations.reporting_gaps,
    ],
)
def test_windows_are_partitioned_by_block_or_slot(
    spark, awkward_tables, plan_of, operator
):
    plan = plan_of(operator(load_observations(spark, awkward_tables)))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all(re.search("block#|slot#", window) for window in windows)


@pytest.fixture
def small_partitions(spark):
    """Lower the partition size limits so a file or group of a few megabytes needs several tasks."""
    config_keys = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    for key in config_keys:
        spark.conf.set(key, "1m")
    yield
    for key in config_keys:
        spark.conf.unset(key)


def test_large_file_is_split_across_partitions(spark, small_partitions, tmp_path):
    rows = [report(wind=n) for n in range(20_000)]
    (tmp_path / "good.csv").write_bytes(make_station_csv(*rows, end="\r\n"))
    (tmp_path / "bad.csv").write_bytes(make_station_csv(*rows, header="no header"))
    parsed_df = records(parse_station_folder(spark, str(tmp_path), [WIND_SPEED]))
    actual = parsed_df.select(WIND_SPEED, F.spark_partition_id()).collect()
    assert sorted(int(speed) for speed, _ in actual) == list(range(20_000))
    assert len({partition_id for _, partition_id in actual}) >= 4


@pytest.mark.parametrize("months", [12, 1])
def test_skewed_location_is_split_across_partitions(spark, small_partitions, months):
    df = spark.range(600_000).select(
        F.format_string("2023-%02d-01T00:00:00", F.col("id") % months + 1).alias(
            "DATE"
        ),
        F.lit("1").alias("LATITUDE"),
        F.lit("2").alias("LONGITUDE"),
        F.md5(F.col("id").cast("string")).alias("REM"),
    )
    by_partition = cluster_by_location(df).groupBy(F.spark_partition_id())
    sizes = [
        size for _, size, _ in by_partition.agg(F.count("*"), F.max("REM")).collect()
    ]
    assert sum(sizes) == 600_000 and max(sizes) <= 100_000


def test_deduplication_is_correct_with_undersized_filter(
    spark, awkward_tables, plan_of, monkeypatch
):
    monkeypatch.setattr(reports, "FILTER_WORDS", 8)
    latest_df = quality.latest_reports(spark, awkward_tables)
    assert_same_rows(latest_df, run_sql(awkward_tables, quality.LATEST_REPORTS_SQL))
    plan = plan_of(
        reports.get_latest_reports(
            load_observations(spark, awkward_tables), ["arrived_at"]
        )
    )
    assert len(re.findall("hashpartitioning", plan)) == 1 and "partial_max_by" in plan


def test_analysis_recovers_from_task_failures(spark, awkward_tables, output):
    df = load_observations(spark, awkward_tables).select(
        *analysis.KEPT_FIELDS, WIND_SPEED
    )
    heatmap_df = analysis.analyse_observations(fail_first_attempt(df), output)
    expected = run_sql(awkward_tables, maps.ANALYSE_OBSERVATIONS_SQL)
    assert_same_rows(heatmap_df.drop("measure"), expected)
    assert Store(spark, output).read("readings").count() == sum(
        expected["readings"].to_pylist()
    )


def test_pack_downloads_recovers_from_task_failures(spark, awkward_tables, tmp_path):
    files_df = load_table(spark, awkward_tables, "station_files")
    retried_df = loading.pack_downloads(
        fail_first_attempt(files_df), str(tmp_path / "troubled")
    )
    assert_same_rows(
        retried_df, loading.pack_downloads(files_df, str(tmp_path / "calm"))
    )

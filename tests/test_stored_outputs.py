"""Tests for the tables that queries write in addition to the rows they return."""

from collections import Counter

import pytest

from isotach.plans.upkeep import compact_reports
from isotach.queries import maps
from isotach.schema import FIELDS
from isotach.sources.store import Store
from tests.support import (
    assert_same_rows,
    at,
    make_observation_table,
    observations,
    report,
)


def test_compaction_keeps_whole_rows_and_quarantines_invalid_rows(spark, output):
    earlier = at("2024-01-01")
    later = at("2024-01-02")
    corrected = report(
        later, wind="9", REM="corrected", DailySnowfall="", BackupName="é"
    )
    untyped = report(earlier, type=None)
    superseded = [
        report(earlier, wind="99", name="old"),
        report(later, wind="10"),
        report(later),
    ]
    invalid = [
        report(lat="LATITUDE"),
        *[report(station=None)] * 2,
        report(date="yesterday"),
    ]
    compacted_df = compact_reports(
        observations(spark, [*superseded, corrected, untyped, *invalid]), output
    )

    assert compacted_df.columns == [*FIELDS, "arrived_at", "versions"]
    assert_same_rows(
        compacted_df.drop("versions"), make_observation_table([corrected, untyped])
    )
    assert_same_rows(
        compacted_df.select("REPORT_TYPE", "versions"), [("FM-15", 4), (None, 1)]
    )
    quarantine_df = Store(spark, output).read("quarantine")
    assert_same_rows(quarantine_df.drop("problem"), make_observation_table(invalid))
    reason_counts = Counter(row.problem for row in quarantine_df.collect())
    assert reason_counts == {"header_row": 1, "no_station": 2, "invalid_date": 1}


def test_unmatched_requests_are_reported(spark, awkward_tables, output):
    maps.heatmaps_per_request(spark, awkward_tables, output)
    unmatched_df = Store(spark, output).read("unmatched").select("patterns")
    assert_same_rows(
        unmatched_df, [([" wind"],), (["W.nd", "%"],), ([None],), ([],), (None,)]
    )


@pytest.mark.parametrize("month", ["2023-03", "1969-12"])
def test_frame_partition_can_be_read_directly(spark, awkward_tables, output, month):
    frames_df = maps.monthly_heatmap_frames(spark, awkward_tables, output)
    [folder] = Store(spark, output).folders("frames")
    partition_df = spark.read.parquet(f"{folder}/month={month}")
    assert_same_rows(
        partition_df, frames_df.filter(frames_df.month == month).drop("month")
    )


def test_layer_partition_can_be_read_directly(spark, awkward_tables, output):
    layers_df = maps.measure_layers(spark, awkward_tables, output)
    [folder] = Store(spark, output).folders("layers")
    points_df = spark.read.parquet(f"{folder}/measure=WindSpeed").selectExpr(
        "inline(points)"
    )
    assert_same_rows(
        points_df, layers_df.filter("measure = 'WindSpeed'").select(points_df.columns)
    )

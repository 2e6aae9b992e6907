"""Test reading from and writing to directories. The malformed files are synthetic."""

import json
import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from sunledger.plans.ingest.jobs import forecast_solar_features
from sunledger.plans.power.jobs import power_training_table
from sunledger.plans.quality.jobs import validate_history_ranges
from sunledger.plans.reconcile.jobs import compare_history_forecast
from sunledger.schema import FORECAST_COLUMNS
from sunledger.sources.folders import read_files
from sunledger.sources.record_syntax import CSV_LINES
from sunledger.sources.saved_forecasts import read_folder
from tests.support import query, collect_tuples

EXPORT_CSV = (
    '\ufeffname,datetime,stations,Temp,temp\r\n\r\n"T,XA",2024-03-10T02:00:00,"A,""B""",1,NA\r\n'
    '"T,XA",2024-03-10T03:00:00,"A,B,C\r\n'
    '"T,XA",2024-02-30T04:00:00,,3,4.5\r\n'
)


def write_file(path, text, modified=0):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (modified, modified))


def test_location_is_inferred_from_subdirectory(spark, tmp_path):
    root = tmp_path / "my exports"
    write_file(root / "Mill & Weir+%2FEast,XA" / "2024" / "a b.csv", "é", modified=7200)
    write_file(root / "loose.csv", "x")
    columns = ["location", "file_name", "saved_at", "content"]
    assert collect_tuples(read_files(spark, f"{root}/", CSV_LINES), *columns) == [
        ("Mill & Weir+/East,XA", "a b.csv", datetime(1970, 1, 1, 2), "é"),
        ("unknown", "loose.csv", datetime(1970, 1, 1), "x"),
    ]
    assert (
        collect_tuples(read_files(spark, str(root), CSV_LINES, "Here"), "location")
        == [("Here",)] * 2
    )
    assert collect_tuples(
        read_folder(spark, f"{root}/loose.csv", CSV_LINES), *columns
    ) == [("unknown", "loose.csv", datetime(1970, 1, 1), "x")]


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert read_files(spark, str(tmp_path), CSV_LINES).count() == 0


def test_history_and_forecast_files_are_compared_by_row_position(spark, tmp_path):
    write_file(tmp_path / "history" / "export.csv", EXPORT_CSV)
    write_file(tmp_path / "forecast" / "old.json", '[{"Temp": 0}]', modified=1)
    write_file(
        tmp_path / "forecast" / "new.json",
        '[{"temp": 7}, {}, {"temp": "n/a"}]',
        modified=2,
    )
    write_file(
        tmp_path / "forecast" / "newest_but_cut.json", '[{"Temp": 0}', modified=3
    )
    directories = [f"{tmp_path}/{name}" for name in ("out", "history", "forecast")]
    result = compare_history_forecast(spark, "unused", *directories)
    assert collect_tuples(result, *result.drop("file_id", "location").columns) == [
        ("Temp", -1, "missing", None, None, None, None),
        ("stations", -1, "missing", None, None, None, None),
        ("temp", 0, "shared", None, 7.0, "NA", None),
        ("temp", 1, "shared", 4.5, None, None, None),
        ("temp", 2, "shared", None, None, None, "n/a"),
    ]
    shapes_df = spark.read.parquet(f"{tmp_path}/out/shapes.parquet")
    assert collect_tuples(shapes_df, "row_count", "column_count", "ragged_rows") == [
        (3, 5, 1)
    ]


def test_clean_and_quarantined_rows_reconcile_with_input(spark, odd, tmp_path):
    violations_df = validate_history_ranges(spark, odd, str(tmp_path))
    clean_ids, quarantined_ids = (
        collect_tuples(spark.read.parquet(f"{tmp_path}/{name}.parquet"), "row_id")
        for name in ("clean", "quarantine")
    )
    assert quarantined_ids == collect_tuples(
        violations_df.select("row_id").distinct(), "row_id"
    )
    assert sorted(clean_ids + quarantined_ids) == sorted(
        zip(query(odd, "FROM history_hours").row_id)
    )


def test_example_and_exclusion_counts_reconcile_with_readings(spark, odd, tmp_path):
    examples_df = power_training_table(spark, odd, str(tmp_path))
    exclusion_counts = dict(
        spark.read.parquet(f"{tmp_path}/left_out.parquet").collect()
    )
    assert all(exclusion_counts.values())
    assert exclusion_counts["unknown_array"] == len(
        query(odd, "FROM current_readings ANTI JOIN pv_arrays USING (array_id)")
    )
    assert examples_df.count() + sum(exclusion_counts.values()) == len(
        query(odd, "FROM power_readings")
    )
    test_df = spark.read.parquet(f"{tmp_path}/examples.parquet/split=test")
    assert test_df.count() == examples_df.filter("split = 'test'").count() > 0

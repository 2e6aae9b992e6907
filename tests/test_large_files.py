"""Test that synthetic files yield the same rows regardless of splits, compression or storage."""

import bz2
import csv
import gzip
import io
import json
import random

import pytest

from sunledger import settings
from sunledger.plans.reconcile.jobs import compare_history_forecast
from sunledger.plans.statements import load_job_queries
from sunledger.sources.folders import write_files
from sunledger.sources.tables import Tables
from tests.support import assert_same_rows, run_sql

EDGE_CASE_STRINGS = [
    "plain",
    "a,b",
    'say "hi"',
    "two\nlines",
    "\n\n",
    '"\r\n",',
    "}",
    '\\"}, {',
    "é北\\",
    "]",
]


@pytest.fixture
def tiny_parts(configure):
    """Lower the split sizes so kilobyte-sized files exercise the multi-gigabyte code path."""
    configure({"spark.sql.files.maxPartitionBytes": 16_384, settings.PART_BYTES: 150})
    configure({"spark.sql.files.openCostInBytes": 1024})


def write_input_files(directory, contents):
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(directory)


def read_table(spark, directory, name):
    return spark.read.parquet(f"{directory}/{name}.parquet")


def test_comparison_is_unaffected_by_file_splits(spark, odd, tmp_path, tiny_parts):
    directories = [f"{tmp_path}/{name}" for name in ("history_files", "forecast_files")]
    for directory in directories:
        write_files(Tables(spark, odd)[directory.rpartition("/")[2]], directory, "")
    result = compare_history_forecast(spark, "unused", None, *directories)
    assert_same_rows(
        result.toArrow(), run_sql(odd, load_job_queries()["compare_history_forecast"])
    )

"""Test that the cost of replaying a call is independent of data volume. Responses are synthetic."""

import json
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from sunledger.plans.ingest.jobs import fetch_selected_hours
from sunledger.sources.recorded_days import RecordedDays, record_days
from tests.support import create_df, collect_tuples, write_tables


def day(offset):
    return date(2020, 1, 1) + timedelta(offset)


def responses(locations, day_offsets):
    """Build one response per location, with each day's temperature set to day offset + response ID."""

    def build_body(response_id):
        hours_by_day = {
            n: [{"datetime": "12:00:00", "temp": n + response_id}] for n in day_offsets
        }
        return json.dumps(
            {
                "days": [
                    {"datetime": str(day(n)), "hours": hours_by_day[n]}
                    for n in day_offsets
                ]
            }
        )

    success_fields = {"fetched_at": datetime(2024, 3, 1), "status": 200}
    return [
        {
            **success_fields,
            "response_id": response_id,
            "location": location,
            "body": build_body(response_id),
        }
        for response_id, location in enumerate(locations)
    ]


def fetch_temperatures(transport, location, start_date, end_date):
    _, body = transport(
        f"https://example.invalid/{location}/{start_date}/{end_date}?elements=temp", 1
    )
    return [
        hour["temp"]
        for day_record in json.loads(body)["days"]
        for hour in day_record["hours"]
    ]


def test_calls_for_same_location_reuse_cached_read(spark, tmp_path, monkeypatch):
    day_offsets = range(0, 3000, 7)
    responses_df = create_df(spark, "forecast_responses", responses("AB", day_offsets))
    transport = record_days(responses_df, f"{tmp_path}/days")
    real_read, read_paths = pq.read_table, []
    monkeypatch.setattr(
        pq,
        "read_table",
        lambda path, **kwargs: read_paths.append(path) or real_read(path, **kwargs),
    )

    def assert_temperatures(location, start_offset, end_offset):
        expected = [
            n + "AB".index(location)
            for n in day_offsets
            if start_offset <= n <= end_offset
        ]
        assert (
            fetch_temperatures(transport, location, day(start_offset), day(end_offset))
            == expected
        )

    for location in "AB":
        for start_offset in range(30, 420, 15):
            assert_temperatures(location, start_offset, start_offset + 14)
    assert len(read_paths) == 2

    for call in [("B", 0, 35), ("B", 1000, 1099), ("A", 1001, 1001), ("A", -5, 3005)]:
        assert_temperatures(*call)
    assert fetch_temperatures(transport, "A", day(2996), date.max) == [2996]
    assert fetch_temperatures(transport, "C", day(2996), date.max) == []


def test_bucket_size_stays_bounded_as_data_grows(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    locations = [f"Town{n}" for n in range(300)]
    responses_df = create_df(
        spark, "forecast_responses", responses(locations, range(60))
    )
    transport = record_days(responses_df, f"{tmp_path}/days")
    bucket_sizes = [
        len(pq.read_table(bucket)) for bucket in tmp_path.glob("days/bucket=*")
    ]
    assert sum(bucket_sizes) == 300 * 60
    assert max(bucket_sizes) < 4000
    temperatures = [
        fetch_temperatures(transport, location, day(5), day(5))
        for location in locations
    ]
    assert temperatures == [[5 + n] for n in range(300)]


def test_recorded_day_lookups_use_default_parallelism(spark, tmp_path, monkeypatch):
    sites = [{"location": location} for location in "ABC"]
    data_dir = write_tables(
        tmp_path, sites=sites, forecast_responses=responses("AB", [3, 2900])
    )
    real_as_service = RecordedDays.as_service
    task_counts = []
    monkeypatch.setattr(
        RecordedDays,
        "as_service",
        lambda self, n: task_counts.append(n) or real_as_service(self, n),
    )
    date_range = {"first_day": day(0), "last_day": day(2999)}
    output_dir = f"{tmp_path}/output"
    hours_df = fetch_selected_hours(
        spark, data_dir, output_dir, elements="temp", connections=1, **date_range
    )
    assert task_counts == [spark.sparkContext.defaultParallelism]
    assert collect_tuples(hours_df, "location", "temp") == [
        ("A", 3),
        ("A", 2900),
        ("B", 4),
        ("B", 2901),
    ]
    saved_rows = collect_tuples(
        spark.read.parquet(f"{output_dir}/days.parquet"), "location", "date", "status"
    )
    assert saved_rows == [
        (location, day(n), 200) for location in "ABC" for n in range(3000)
    ]
